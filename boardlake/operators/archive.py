"""One stored archive of the old daily stores and the new crawl, and dashboards over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.schema import POST_FIELDS
from boardlake.session import materialize
from boardlake.streaming.ingest import search_matches

ARCHIVE_FIELDS = [*POST_FIELDS, "day", "origin", "copies"]


def consolidated_archive(posts: DataFrame, stored: DataFrame) -> DataFrame:
    """Each post once: as crawled if it was, else its stored document with most comments.

    copies counts the rows of both sources that describe the post.  Stored
    documents without a source_url cannot be matched and stay as they are.
    """
    crawled = posts.select(*POST_FIELDS, F.lit("crawl").alias("origin"))
    documents = stored.select(*POST_FIELDS, F.lit("store").alias("origin"), "doc_key", F.col("day").alias("store_day"), "root")
    rows = crawled.unionByName(documents, allowMissingColumns=True)
    best = F.struct(F.col("origin") == "crawl", F.size("push"), "doc_key", "store_day", "root")
    kept = [c for c in [*POST_FIELDS, "origin"] if c != "source_url"]
    matched = rows.where(F.col("source_url").isNotNull()).groupBy("source_url").agg(
        *[F.max_by(c, best).alias(c) for c in kept], F.count("*").alias("copies")
    )
    alone = rows.where(F.col("source_url").isNull()).withColumn("copies", F.lit(1).cast("bigint"))
    found = matched.unionByName(alone.select(*matched.columns))
    return found.withColumn("day", F.to_date("ts")).select(*ARCHIVE_FIELDS)


def saved_search_trends(archive: DataFrame, searches: DataFrame) -> DataFrame:
    """Per saved search and month of the archive, the posts that match and their share of all."""
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    docs = materialize(
        archive.select("source_url", "title", "article", "author", "push", month)
        .withColumns({"capture_id": F.monotonically_increasing_id(), "fetched_at": F.lit(None).cast("timestamp_ntz")}),
        "archived-posts",
    )
    totals = docs.where("month is not null").groupBy("month").agg(F.count("*").alias("all_posts"))
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    asked = searches.select("search_id", F.explode(months).alias("month"))
    hits = search_matches(docs, searches).select("search_id", "capture_id").distinct()
    counts = hits.join(docs.select("capture_id", "month"), "capture_id").groupBy("search_id", "month").agg(F.count("*").alias("n"))
    posts = F.coalesce("n", F.lit(0)).cast("bigint")
    return asked.join(counts, ["search_id", "month"], "left").join(totals, "month", "left").select(
        "search_id", "month", posts.alias("posts"), (posts / F.col("all_posts")).alias("share")
    )
