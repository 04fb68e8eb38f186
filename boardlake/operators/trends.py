"""What boards talk about, and who acts together: weekly terms, topic labels, coordinated accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlake.functions.text import tokens
from boardlake.session import materialize

# Every two adjacent Han characters (pairs overlap), and runs of other letters and digits.
HAN_PAIR = r"(?=(\p{IsHan}{2}))"
OTHER_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"
MEETING_SECONDS = 300


def _terms(text: str) -> Column:
    low = F.lower(F.coalesce(text, F.lit("")))
    return F.concat(F.regexp_extract_all(low, F.lit(HAN_PAIR), F.lit(1)), F.regexp_extract_all(low, F.lit(OTHER_RUN), F.lit(0)))


def _ranked(rows: DataFrame, by: str, value: str, k: int) -> DataFrame:
    """The k rows of the highest value in each group, ties by term, with their rank."""
    order = Window.partitionBy(by).orderBy(F.desc(value), "term")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def trending_terms(posts: DataFrame, k: int = 10, least_posts: int = 3) -> DataFrame:
    """Per week, the k terms that its posts used far more than posts usually do."""
    weekly = materialize(
        posts.select(F.trunc(F.to_date("ts"), "week").alias("week"), F.array_distinct(F.concat(_terms("title"), _terms("article"))).alias("terms")),
        "weekly-terms",
    )
    held = weekly.select("week", F.explode("terms").alias("term")).groupBy("week", "term").agg(F.count("*").alias("posts"))
    held = materialize(held, "term-weeks")
    usual = held.groupBy("term").agg(F.sum("posts").alias("everywhere"))
    weeks = weekly.groupBy("week").agg(F.count("*").alias("week_posts"))
    p, q = F.col("posts") / F.col("week_posts"), F.col("everywhere") / F.lit(weekly.count())
    scored = (
        held.where(F.col("posts") >= least_posts).join(usual, "term").join(weeks, "week")
        .where(p > q).withColumn("score", (p - q) * p / q)
    )
    return _ranked(scored, "week", "score", k).select("week", "rank", "term", "posts", "score")


def topic_terms(posts: DataFrame, topics: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the k terms of the highest mean TF-IDF weight over its posts.

    topics holds the topic of every post by source_url.  A post's weights are
    scaled to length one.
    """
    total = posts.count()
    counts = posts.select("source_url", F.explode(tokens(F.col("article"))).alias("term")).groupBy("source_url", "term").agg(F.count("*").alias("tf"))
    counts = materialize(counts, "article-terms")
    spread = counts.groupBy("term").agg(F.count("*").alias("df"))
    weighed = counts.join(spread, "term").withColumn("w", F.col("tf") * F.log(F.lit(total + 1) / (F.col("df") + 1)))
    length = weighed.groupBy("source_url").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    sizes = topics.groupBy("topic").agg(F.count("*").alias("topic_posts"))
    means = (
        weighed.join(length.where("length > 0"), "source_url").join(topics.select("source_url", "topic"), "source_url")
        .groupBy("topic", "term").agg(F.sum(F.col("w") / F.col("length")).alias("sum")).join(sizes, "topic")
        .withColumn("weight", F.col("sum") / F.col("topic_posts")).where("weight > 0")
    )
    return _ranked(means, "topic", "weight", k).select("topic", "rank", "term", "weight", "topic_posts")


def coordinated_accounts(comments: DataFrame, least_posts: int = 3) -> DataFrame:
    """Pairs of accounts that commented within minutes of each other on several posts.

    comments holds source_url, push_userid and comment_ts.  Comments meet by post
    and time slot, so only those of neighbouring slots are ever compared.
    """
    at = F.expr("datediff(comment_ts, date'1970-01-01') * 86400L + hour(comment_ts) * 3600 + minute(comment_ts) * 60 + int(second(comment_ts))")
    acts = comments.where(F.col("comment_ts").isNotNull() & F.col("push_userid").isNotNull()).select(
        "source_url", F.col("push_userid").alias("user"), at.alias("at")
    )
    acts = materialize(acts.distinct().withColumn("slot", F.floor(F.col("at") / MEETING_SECONDS)), "account-acts")
    later = acts.select("source_url", F.col("user").alias("other"), F.col("at").alias("other_at"), F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"))
    met = acts.join(later, ["source_url", "slot"]).where(
        (F.col("user") != F.col("other")) & F.col("other_at").between(F.col("at"), F.col("at") + MEETING_SECONDS)
    )
    pairs = (
        met.select("source_url", F.least("user", "other").alias("user_a"), F.greatest("user", "other").alias("user_b")).distinct()
        .groupBy("user_a", "user_b").agg(F.count("*").alias("posts")).where(F.col("posts") >= least_posts)
    )
    active = acts.groupBy("user").agg(F.countDistinct("source_url").alias("n"))
    a, b = (active.select(F.col("user").alias(f"user_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return pairs.join(a, "user_a").join(b, "user_b").select(
        "user_a", "user_b", "posts", (F.col("posts") / F.least("n_a", "n_b")).alias("overlap")
    )
