"""Capture classification and the current capture of every URL.

A capture is one fetch of one URL.  Its URL decides which extractor applies
(landing page, listing page, post page or something else), and of the many
fetches of one URL the newest one with a body stands for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The archived site's base URL; every job takes another one as `site`.
SITE = "https://forum.example"


def url_patterns(site: str = SITE) -> tuple[str, str, str]:
    """Java regexes for landing, listing and board-page URLs of a site.

    The board segment is group 1; a listing's page number and a page's name are
    group 2.  The base URL is matched literally.
    """
    base = "^\\Q" + site.replace("\\E", "\\E\\\\E\\Q") + "\\E/bbs/([^/?#]+)/"
    return (
        base + r"index\.html\z",
        base + r"index([0-9]+)\.html\z",
        base + r"([^/?#]+)\.html\z",
    )


LANDING_RE, LISTING_RE, POST_RE = url_patterns(SITE)


def url_kind(url: Column, site: str = SITE) -> Column:
    """'landing', 'listing', 'post' or 'other', from the URL alone."""
    landing, listing, post = url_patterns(site)
    return (
        F.when(F.regexp_like(url, F.lit(landing)), F.lit("landing"))
        .when(F.regexp_like(url, F.lit(listing)), F.lit("listing"))
        .when(F.regexp_like(url, F.lit(post)), F.lit("post"))
        .otherwise(F.lit("other"))
    )


def url_board(url: Column, site: str = SITE) -> Column:
    """Board segment of a board-page URL, null for other URLs."""
    post = url_patterns(site)[2]
    return F.when(F.regexp_like(url, F.lit(post)), F.regexp_extract(url, post, 1))


def listing_index(url: Column, site: str = SITE) -> Column:
    """Page number of a numbered listing URL, null for landing and other pages."""
    listing = url_patterns(site)[1]
    return F.when(
        F.regexp_like(url, F.lit(listing)),
        F.regexp_extract(url, listing, 2).try_cast("int"),
    )


def is_post_page_url(url: Column, site: str = SITE) -> Column:
    """/bbs/{B}/{name}.html where name does not start with 'index'."""
    post = url_patterns(site)[2]
    name = F.regexp_extract(url, post, 2)
    return F.regexp_like(url, F.lit(post)) & ~name.startswith("index")


def is_listing_page_url(url: Column, site: str = SITE) -> Column:
    landing, listing, _ = url_patterns(site)
    return F.regexp_like(url, F.lit(landing)) | F.regexp_like(url, F.lit(listing))


# The same classification in SQL over a view named captures (DuckDB dialect),
# used to test classify_captures.
CLASSIFY_CAPTURES_SQL = r"""
SELECT capture_id,
       CASE WHEN regexp_full_match(url, 'https://forum\.example/bbs/[^/?#]+/index\.html') THEN 'landing'
            WHEN regexp_full_match(url, 'https://forum\.example/bbs/[^/?#]+/index[0-9]+\.html') THEN 'listing'
            WHEN regexp_full_match(url, 'https://forum\.example/bbs/[^/?#]+/[^/?#]+\.html') THEN 'post'
            ELSE 'other' END AS kind,
       CASE WHEN regexp_full_match(url, 'https://forum\.example/bbs/[^/?#]+/[^/?#]+\.html')
            THEN regexp_extract(url, '^https://forum\.example/bbs/([^/?#]+)/', 1) END AS board_segment,
       html IS NOT NULL AS fetched
FROM captures
"""

# The current capture per URL in SQL (DuckDB dialect), used to test
# latest_capture_per_url.
LATEST_CAPTURE_PER_URL_SQL = r"""
WITH counted AS (SELECT url, count(*) AS captures FROM captures GROUP BY url),
ranked AS (
  SELECT url, capture_id, fetched_at, status,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rn
  FROM captures WHERE html IS NOT NULL
)
SELECT r.url, r.capture_id, r.fetched_at, r.status, c.captures
FROM ranked r JOIN counted c ON r.url = c.url
WHERE r.rn = 1
"""


def classify_captures(captures: DataFrame, site: str = SITE) -> DataFrame:
    """Page kind, board segment and fetch outcome of every capture (no shuffle)."""
    kind = url_kind(F.col("url"), site)
    return captures.select(
        "capture_id",
        kind.alias("kind"),
        F.when(kind != "other", url_board(F.col("url"), site)).alias("board_segment"),
        F.col("html").isNotNull().alias("fetched"),
    )


def bucket_fetches(captures: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store when and how every URL was fetched in buckets by URL, sorted, without the pages.

    The current capture of each URL, and joins on URLs, then need no shuffle of
    the fetches, however often they are asked for.
    """
    spark, name = captures.sparkSession, f"fetches_{uuid.uuid4().hex}"
    fetches = captures.select("url", "capture_id", "fetched_at", "status", F.col("html").isNotNull().alias("fetched"))
    fetches.repartition(buckets, "url").write.bucketBy(buckets, "url").sortBy("url").option("path", path).saveAsTable(name)
    return spark.table(name)


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """Per URL with a body: the newest capture with html (ties: larger capture_id).

    Takes captures, or fetches as bucket_fetches stores them.  One partial/final
    hash aggregate keyed by URL; html never enters the shuffle.
    """
    fetched = F.col("fetched") if "fetched" in captures.columns else F.col("html").isNotNull()
    pick = F.struct("fetched_at", "capture_id", "status")
    agg = captures.groupBy("url").agg(
        F.max(F.when(fetched, pick)).alias("cur"),
        F.count(F.lit(1)).alias("captures"),
    )
    return agg.where(F.col("cur").isNotNull()).select(
        "url",
        F.col("cur.capture_id").alias("capture_id"),
        F.col("cur.fetched_at").alias("fetched_at"),
        F.col("cur.status").alias("status"),
        "captures",
    )


# Session setting: over how many partitions to deal pages before they are walked.
# For small archives in a few large files; unset, pages stay in their input splits.
WALK_PARTITIONS = "spark.boardlake.walkPartitions"


def dealt(pages: DataFrame) -> DataFrame:
    """pages in as many partitions as the session's WALK_PARTITIONS asks for."""
    parts = pages.sparkSession.conf.get(WALK_PARTITIONS, None)
    return pages.repartition(int(parts)) if parts else pages


def post_page_captures(captures: DataFrame, site: str = SITE) -> DataFrame:
    """Every capture of a post page that has a body, with its board segment."""
    pages = captures.where(F.col("html").isNotNull() & is_post_page_url(F.col("url"), site))
    return dealt(pages).withColumn("board_segment", url_board(F.col("url"), site))
