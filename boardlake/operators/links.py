"""Outside links that posts and their comments share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.functions.html import content_links
from boardlake.functions.text import strip
from boardlake.sources.captures import SITE, dealt

LINK_RE = r"(?is)^https?://([^/?#]*)"


def shared_links(posts: DataFrame, captures: DataFrame, site: str = SITE) -> DataFrame:
    """One row per outside link: how many posts and boards carry it, and where it stood first.

    posts (source_url, capture_id, board, ts) name the capture whose page counts.
    Its links are the http and https targets anywhere in the main content, comments
    included, compared as text; those to the site itself are left out.
    """
    pages = captures.select("capture_id", "html").join(posts.select("source_url", "capture_id", "board", "ts"), "capture_id")
    links = F.array_distinct(F.transform(content_links(F.col("html")), strip))
    told = dealt(pages).select("source_url", "board", "ts", F.explode(links).alias("link"))
    outside = told.where(F.regexp_like("link", F.lit(LINK_RE))).withColumn("host", F.lower(F.regexp_extract("link", LINK_RE, 1)))
    return outside.where(F.col("host") != site.split("://")[1].lower()).groupBy("link", "host").agg(
        F.count("*").alias("posts"), F.countDistinct("board").alias("boards"), F.min("ts").alias("first_ts"),
        F.min(F.struct("ts", "source_url"))["source_url"].alias("first_source_url"), F.max("ts").alias("last_ts"),
    )
