"""Models learned from the archive with Spark ML: comment tags, post boards, topics.

Features are the search tokens (a JVM expression) hashed into a fixed-width
term space with IDF weighting, so feature size never depends on the
vocabulary.  Train/test splits are a deterministic hash of the row key, so a
rerun (or a retried task) sees the same split.  Each job returns its held-out
rows with the prediction, from which accuracy is read directly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.functions.text import tokens
from boardlake.operators.analytics import ARROW_TAG, BOO_TAG, PUSH_TAG

# Hashed term space.  Models keep one dense row of weights per class, so the
# board model (one class per board) uses a smaller space than the tag model.
FEATURES = 1 << 18
BOARD_FEATURES = 1 << 16
TEST_SHARE = 5  # one row in five is held out


def _held_out(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(TEST_SHARE)) == 0


def comment_tag_classifier(posts: DataFrame) -> DataFrame:
    """Predict push / boo / neutral from a comment's content; held-out rows with predictions.

    Multinomial naive Bayes: one aggregation pass, and it does not overfit the
    rare tag when content carries little signal.
    """
    comments = posts.select("source_url", F.posexplode("push").alias("pos", "c")).select(
        "source_url",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.push_tag").alias("push_tag"),
        tokens(F.col("c.push_content")).alias("toks"),
    ).where(F.col("push_tag").isin(PUSH_TAG, BOO_TAG, ARROW_TAG))
    test = _held_out(F.concat_ws("#", "source_url", F.col("pos").cast("string")))
    labels = StringIndexer(inputCol="push_tag", outputCol="label", handleInvalid="keep")
    model = Pipeline(
        stages=[labels, HashingTF(inputCol="toks", outputCol="features", numFeatures=FEATURES), NaiveBayes(smoothing=1.0)]
    ).fit(comments.where(~test))
    indexer = model.stages[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels)
    scored = back.transform(model.transform(comments.where(test)))
    return scored.select("source_url", "pos", "push_tag", "predicted_tag")


def post_board_classifier(posts: DataFrame) -> DataFrame:
    """Suggest a board from title and article tokens (multinomial naive Bayes)."""
    rows = posts.where(F.col("board").isNotNull()).select(
        "source_url",
        "board",
        F.concat(tokens(F.col("title")), tokens(F.col("article"))).alias("toks"),
    )
    test = _held_out(F.col("source_url"))
    labels = StringIndexer(inputCol="board", outputCol="label", handleInvalid="keep")
    model = Pipeline(
        stages=[labels, HashingTF(inputCol="toks", outputCol="features", numFeatures=BOARD_FEATURES), NaiveBayes(smoothing=1.0)]
    ).fit(rows.where(~test))
    back = IndexToString(inputCol="prediction", outputCol="predicted_board", labels=model.stages[0].labels)
    return back.transform(model.transform(rows.where(test))).select(
        "source_url", "board", "predicted_board"
    )


TOPIC_FEATURES = 1 << 14


def article_topic_clusters(posts: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group articles into k browseable topics.

    TF-IDF vectors, unit-normalised (so distance follows cosine similarity),
    split by bisecting k-means: the largest cluster is split each step, which
    keeps groups usable for browsing even when a board's prose has no strong
    topical structure and plain k-means would isolate outliers.
    """
    rows = posts.select("source_url", "board", tokens(F.col("article")).alias("toks"))
    model = Pipeline(
        stages=[
            HashingTF(inputCol="toks", outputCol="tf", numFeatures=TOPIC_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=1),
            Normalizer(inputCol="features", outputCol="unit"),
            BisectingKMeans(
                featuresCol="unit", predictionCol="topic", k=k, seed=seed, minDivisibleClusterSize=0.05
            ),
        ]
    ).fit(rows)
    return model.transform(rows).select("source_url", "board", F.col("topic").cast("int").alias("topic"))
