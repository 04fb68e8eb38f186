"""Fixed schemas of the input tables and of the post record."""

from __future__ import annotations

from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

CRAWL_REQUESTS = T.StructType(
    [
        T.StructField("root", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("start_page", T.IntegerType()),
        T.StructField("end_page", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

DOC_EXPORTS = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_key", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

SAVED_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

TABLES = {
    "captures": CAPTURES,
    "crawl_requests": CRAWL_REQUESTS,
    "doc_exports": DOC_EXPORTS,
    "saved_searches": SAVED_SEARCHES,
    "pages": PAGES,
}

# One comment of a post, as the store keeps it.
COMMENT = T.StructType(
    [
        T.StructField("push_tag", T.StringType()),
        T.StructField("push_userid", T.StringType()),
        T.StructField("push_content", T.StringType()),
        T.StructField("push_ip", T.StringType()),
        T.StructField("push_datetime", T.StringType()),
    ]
)
COMMENT_FIELDS = [f.name for f in COMMENT.fields]

# The post record: the store template's fields, keyed by the fetched URL.
POST = T.StructType(
    [
        T.StructField("source_url", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("rauthor", T.StringType()),
        T.StructField("insite", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("push", T.ArrayType(COMMENT)),
    ]
)
POST_FIELDS = [f.name for f in POST.fields]

# Routed posts carry the store root and the post's own day.
ROUTED_POST = T.StructType(
    POST.fields + [T.StructField("root", T.StringType()), T.StructField("day", T.DateType())]
)
ROUTED_FIELDS = [f.name for f in ROUTED_POST.fields]

REJECT_FIELDS = ["source_url", "stage", "reason"]
