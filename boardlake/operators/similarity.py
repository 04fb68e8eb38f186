"""Near-duplicate articles by MinHash with LSH banding, verified exactly.

Shingles are runs of three consecutive tokens, hashed to 64-bit ints.  Each
post gets a MinHash signature (one min per hash function, by numpy in the tasks), bands
of the signature become bucket keys, and articles sharing a bucket are candidate pairs.
Candidates are then scored with their exact Jaccard similarity, so the
reported value is exact and no pair below the threshold survives.  Posts with
the same shingles count as one article until the result, so a repost meets the
other articles once however often it was posted.

The banding (BANDS x ROWS) makes a pair with J >= 0.9 a candidate with
probability 1 - (1 - 0.9^ROWS)^BANDS > 1 - 1e-9, one with J = 0.5 with 14%.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.functions.text import tokens
from boardlake.session import materialize

BANDS = 40
ROWS = 8
SHINGLE = 3
# Articles whose shingles are hashed in one numpy call, so that they stay in the processor's cache.
SIGNED_AT_ONCE = 64


def shingle_sets(posts: DataFrame) -> DataFrame:
    """(source_url, shingles): distinct hashed 3-token shingles of each article."""
    toks = posts.select("source_url", tokens(F.col("article")).alias("t"))
    n = F.size("t")
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n - SHINGLE, F.lit(-1))),
        lambda i: F.xxhash64(F.slice("t", i + 1, SHINGLE)),
    )
    return toks.where(n >= SHINGLE).select(
        "source_url", F.array_distinct(grams).alias("shingles")
    )


def signatures(articles: DataFrame) -> DataFrame:
    """(article, sig): for each of BANDS * ROWS hash functions, the least hash of the article's shingles.

    shingles must not be empty.  They are hashes already, so an XOR and an odd factor
    per function order them anew.
    """
    functions = np.random.RandomState(1).randint(0, 2**64, (BANDS * ROWS, 2), dtype=np.uint64)
    at_once = SIGNED_AT_ONCE

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), at_once):
                some = batch.slice(at, at_once)
                sets = some.column("shingles")
                starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
                shingles = sets.flatten().to_numpy().view(np.uint64)
                least = np.empty((len(some), len(functions)), np.uint64)
                for i, (mask, factor) in enumerate(functions):
                    least[:, i] = np.minimum.reduceat((shingles ^ mask) * (factor | np.uint64(1)), starts)
                ends = np.arange(len(some) + 1, dtype=np.int32) * len(functions)
                sig = pa.ListArray.from_arrays(pa.array(ends), pa.array(least.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([some.column("article"), sig], ["article", "sig"])

    return articles.select("article", "shingles").mapInArrow(sign, "article string, sig array<bigint>")


def near_duplicate_articles(posts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of posts whose shingle sets have a Jaccard similarity of at least threshold."""
    ordered = shingle_sets(posts).withColumn("shingles", F.array_sort("shingles"))
    key = F.concat_ws("-", F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))
    sets = materialize(ordered.withColumn("article", key), "shingle-sets")
    articles = materialize(sets.select("article", "shingles").dropDuplicates(["article"]), "shingle-articles")
    signed = materialize(signatures(articles), "signatures")
    buckets = signed.select(
        "article",
        F.posexplode(
            F.array(*[F.xxhash64(F.slice("sig", b * ROWS + 1, ROWS)) for b in range(BANDS)])
        ).alias("band", "bucket"),
    )
    a = buckets.select("band", "bucket", F.col("article").alias("a"))
    b = buckets.select("band", "bucket", F.col("article").alias("b"))
    cand = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = articles.select(F.col("article").alias("a"), F.col("shingles").alias("sa"))
    sb = articles.select(F.col("article").alias("b"), F.col("shingles").alias("sb"))
    jaccard = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    alike = cand.join(sa, "a").join(sb, "b").select("a", "b", jaccard.alias("jaccard_est")).where(F.col("jaccard_est") >= threshold)
    own = articles.select(F.col("article").alias("a"), F.col("article").alias("b"), F.lit(1.0).alias("jaccard_est"))
    first = sets.select(F.col("article").alias("a"), F.col("source_url").alias("x"))
    second = sets.select(F.col("article").alias("b"), F.col("source_url").alias("y"))
    pairs = alike.unionByName(own).join(first, "a").join(second, "b")
    pairs = pairs.where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
    return pairs.select(
        F.least("x", "y").alias("source_url_a"), F.greatest("x", "y").alias("source_url_b"), "jaccard_est"
    )
