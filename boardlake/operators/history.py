"""How posts change across captures and between the old store and the new crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlake.session import materialize
from boardlake.sources.captures import SITE, is_post_page_url


def comment_growth(documents: DataFrame) -> DataFrame:
    """Per accepted capture with a predecessor of the same URL: comment counts before and after.

    The window is keyed by source_url, so one partition holds the few captures
    of one post.
    """
    w = Window.partitionBy("source_url").orderBy("fetched_at", "capture_id")
    sized = documents.select(
        "capture_id", "source_url", "fetched_at", F.size("push").cast("bigint").alias("n")
    )
    with_prev = sized.select(
        "capture_id",
        "source_url",
        F.lag("capture_id").over(w).alias("prev_capture_id"),
        F.lag("n").over(w).alias("comments_before"),
        F.col("n").alias("comments_after"),
    )
    return with_prev.where(F.col("prev_capture_id").isNotNull()).withColumn(
        "added", F.col("comments_after") - F.col("comments_before")
    )


def post_history(captures: DataFrame, documents: DataFrame, site: str = SITE) -> DataFrame:
    """Every version of every post: when it was first seen, and how long it stood.

    documents are the accepted extractions of captures.  A capture without one
    shows the post deleted if its status is 404, and says nothing otherwise.
    Consecutive captures that show the same form one version.
    """
    content = [c for c in documents.columns if c not in ("capture_id", "fetched_at", "source_url")]
    live = materialize(
        documents.select(
            "capture_id", "source_url", "fetched_at", F.size("push").cast("bigint").alias("comments"),
            F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256).alias("shown"),
        ),
        "post-versions",
    )
    gone = (
        captures.where(is_post_page_url(F.col("url"), site) & (F.col("status") == 404))
        .select("capture_id", F.col("url").alias("source_url"), "fetched_at")
        .join(live.select("capture_id"), "capture_id", "left_anti")
    )
    seen = live.unionByName(gone, allowMissingColumns=True)
    in_order = Window.partitionBy("source_url").orderBy("fetched_at", "capture_id")
    changed = (F.row_number().over(in_order) == 1) | ~F.lag("shown").over(in_order).eqNullSafe(F.col("shown"))
    versions = (
        seen.withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(in_order).cast("int"))
        .groupBy("source_url", "version")
        .agg(
            F.when(F.max("shown").isNull(), "deleted").otherwise("live").alias("state"),
            F.min("fetched_at").alias("valid_from"), F.count("*").alias("captures"), F.max("comments").alias("comments"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("source_url").orderBy("version"))
    return versions.select("source_url", "version", "state", "valid_from", following.alias("valid_to"), "captures", "comments")


def deleted_posts(history: DataFrame) -> DataFrame:
    """(source_url, deleted_at) of posts whose last version is that they are gone."""
    last = history.groupBy("source_url").agg(F.max_by(F.struct("state", "valid_from"), "version").alias("last"))
    return last.where(F.col("last.state") == "deleted").select("source_url", F.col("last.valid_from").alias("deleted_at"))


# Accepted store documents in SQL (DuckDB dialect) over a view named
# doc_exports: the newest export per (index_name, doc_key), a JSON object with
# a valid second-precision @timestamp, in a store named root_yyyy-MM-dd.
_IMPORTED_SQL = r"""
WITH latest AS (
  SELECT index_name, doc_key, arg_max(source, exported_at) AS source
  FROM doc_exports GROUP BY index_name, doc_key
), parsed AS (
  SELECT index_name, doc_key,
         regexp_extract(index_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS root,
         TRY_CAST(regexp_extract(index_name, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$', 2) AS DATE) AS day,
         CASE WHEN json_valid(source) AND json_type(source::JSON) = 'OBJECT'
              THEN json_extract_string(source, '$."@timestamp"') END AS stamp,
         CASE WHEN json_valid(source) AND json_type(source::JSON) = 'OBJECT'
              THEN json_extract_string(source, '$.url') END AS url
  FROM latest
), imported AS (
  SELECT root, day, doc_key, url,
         TRY_CAST(replace(stamp, 'T', ' ') AS TIMESTAMP) AS ts
  FROM parsed
  WHERE regexp_full_match(index_name, '.*_[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day IS NOT NULL
    AND regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(replace(stamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
"""

# Stores holding one post under several keys, in SQL (tests duplicate_documents).
DUPLICATE_DOCUMENTS_SQL = _IMPORTED_SQL + r"""
SELECT root, url, count(DISTINCT doc_key) AS docs, count(DISTINCT day) AS days
FROM imported WHERE url IS NOT NULL
GROUP BY root, url HAVING count(DISTINCT doc_key) > 1
"""

# Documents stored under another day than their own, in SQL (tests misrouted_documents).
MISROUTED_DOCUMENTS_SQL = _IMPORTED_SQL + r"""
SELECT root, day, doc_key, CAST(ts AS DATE) AS ts_day
FROM imported WHERE day <> CAST(ts AS DATE)
"""


def duplicate_documents(imported: DataFrame) -> DataFrame:
    """Per (root, url) stored under more than one document key."""
    return (
        imported.where(F.col("url").isNotNull())
        .groupBy("root", "url")
        .agg(F.countDistinct("doc_key").alias("docs"), F.countDistinct("day").alias("days"))
        .where(F.col("docs") > 1)
    )


def misrouted_documents(imported: DataFrame) -> DataFrame:
    """Stored documents whose store day differs from their own timestamp's date."""
    ts_day = F.to_date("ts")
    return imported.where(F.col("day") != ts_day).select("root", "day", "doc_key", ts_day.alias("ts_day"))


def store_crawl_diff(imported: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post in both the old store and the crawl: comment counts and text equality."""
    stored = (
        imported.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.max_by(
                F.struct(F.size("push").alias("n"), "article", "title"),
                F.struct(F.size("push"), F.col("doc_key")),
            ).alias("s")
        )
    )
    crawl = posts.select(
        F.col("source_url").alias("url"),
        F.size("push").cast("bigint").alias("crawl_comments"),
        F.col("article").alias("c_article"),
        F.col("title").alias("c_title"),
    )
    return stored.join(crawl, "url").select(
        "url",
        F.col("s.n").cast("bigint").alias("store_comments"),
        "crawl_comments",
        F.col("s.article").eqNullSafe(F.col("c_article")).alias("same_article"),
        F.col("s.title").eqNullSafe(F.col("c_title")).alias("same_title"),
    )
