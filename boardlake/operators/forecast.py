"""Which posts to fetch again first: how many new comments each will have gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days between two captures at which another forecast begins to hold.
BANDS = (1, 2, 4, 8)
# The comments of a post are forecast from the posts of all other folds.
FOLDS = 10


def refetch_forecast(documents: DataFrame, ahead: str = "7 days") -> DataFrame:
    """One row per accepted capture: capture_id, source_url, added and expected.

    added is by how many comments the post's next capture differs, null for its
    last one.  expected is the median of what other posts gained over about the same
    time: until the next capture, or `ahead` after the last one.  A post's own later
    captures never count.  Where no other post tells, all of them do; 0 if none.
    """
    captured = documents.select("capture_id", "source_url", "fetched_at", F.size("push").cast("bigint").alias("comments"))
    in_order = Window.partitionBy("source_url").orderBy("fetched_at", "capture_id")
    gap = F.coalesce(F.lead("fetched_at").over(in_order) - F.col("fetched_at"), F.expr(f"interval {ahead}"))
    rows = captured.select(
        "capture_id", "source_url", (F.lead("comments").over(in_order) - F.col("comments")).alias("added"),
        sum([(gap >= F.expr(f"interval {days} days")).cast("int") for days in BANDS], F.lit(0)).alias("band"),
        F.pmod(F.xxhash64("source_url"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    # A histogram, so that medians without a fold are taken from counts, not from captures.
    gains = rows.where(F.col("added").isNotNull()).groupBy("band", "fold", "added").agg(F.count("*").alias("n"))
    others = gains.withColumnRenamed("fold", "own").withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where("fold != own")
    same_time = others.groupBy("band", "fold").agg(F.percentile("added", 0.5, F.col("n")).alias("usual"))
    any_time = others.groupBy("fold").agg(F.percentile("added", 0.5, F.col("n")).alias("overall"))
    return rows.join(same_time, ["band", "fold"], "left").join(any_time, "fold", "left").select(
        "capture_id", "source_url", "added", F.coalesce("usual", "overall", F.lit(0.0)).alias("expected")
    )


def refetch_list(forecast: DataFrame, documents: DataFrame) -> DataFrame:
    """Every post once, those with most comments to gain since their last capture first."""
    last = documents.groupBy("source_url").agg(F.max(F.struct("fetched_at", "capture_id"))["capture_id"].alias("capture_id"))
    return forecast.join(last, ["source_url", "capture_id"]).select("source_url", "expected").orderBy(F.desc("expected"), "source_url")
