"""Approximate dashboard aggregates: distinct counts, quantiles and heavy terms.

HyperLogLog++ (approx_count_distinct) and Greenwald-Khanna style quantiles
(percentile_approx) are mergeable sketches, so each map task builds a small
sketch per group and only sketches cross the shuffle.  Heavy title terms use
an exact hash aggregate with map-side combining: its state is bounded by the
vocabulary, not the rows, and an exact count trivially meets the error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlake.functions.text import tokens
from boardlake.operators.analytics import keyword
from boardlake.operators.topk import top_k_per_group

# Values that a sketch of frequent values keeps apart.
TRACKED = 10_000


def approx_distinct_commenters(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    comments = posts.select("board", "day", F.explode("push.push_userid").alias("user"))
    return comments.groupBy("board", "day").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("commenters_est")
    )


def approx_comments_per_post_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    sized = posts.where(F.col("board").isNotNull()).select("board", F.size("push").alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("board").agg(q.alias("q")).select(
        "board",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_title_terms(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Title terms holding at least `share` of their board's title tokens."""
    toks = posts.where(F.col("board").isNotNull()).select(
        "board", F.explode(tokens(F.col("title"))).alias("term")
    )
    counts = toks.groupBy("board", "term").agg(F.count("*").alias("n"))
    totals = counts.groupBy("board").agg(F.sum("n").alias("total"))
    return (
        counts.join(totals, "board")
        .where(F.col("n") >= F.lit(share * 0.95) * F.col("total"))
        .select("board", "term", F.col("n").cast("double").alias("count_est"))
    )


def daily_value_sketches(posts: DataFrame, field: str, tracked: int = TRACKED) -> DataFrame:
    """(day, sketch): a mergeable sketch of the most frequent values of a keyword field per day.

    A day may have several rows, so new posts are added without reading old ones.
    Null and too-long values are left out, as are posts without a day.
    """
    values = posts.select("day", keyword(F.col(field)).alias("value")).where("day is not null and value is not null")
    return values.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(value, {int(tracked)})").alias("sketch"))


def top_values(sketches: DataFrame, period: Column, k: int = 10, tracked: int = TRACKED) -> DataFrame:
    """(period, rank, value, posts): the k most frequent values of each period, from daily sketches alone.

    period is any expression over day; filter the sketches by day for a date range.
    Counts are exact while a period has at most `tracked` different values.  Beyond
    that they are too high by at most 3.5 / tracked of the period's posts.
    """
    merged = sketches.groupBy(period.alias("period")).agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    found = merged.select("period", F.expr(f"inline(approx_top_k_estimate(sketch, {int(tracked)}))").alias("value", "posts"))
    ranked = top_k_per_group(found, ["period"], [F.desc("posts"), F.asc("value")], k)
    return ranked.select("period", F.col("rank").cast("int").alias("rank"), "value", "posts")
