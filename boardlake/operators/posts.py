"""Post extraction: one HTML walk per post page, then Column expressions.

The page walk (``boardlake.functions.html``) returns raw fragments.  Header
pairing, time parsing, body cleaning, IP and permalink matching, comment
cleaning, the reject rules and document assembly are all JVM-side
expressions over those fragments, so extraction never shuffles: a post page
becomes a post row (or a reject row) in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlake.functions.html import post_fragments
from boardlake.functions.text import IPV4, MMDD, parse_ctime, single_id, strip
from boardlake.schema import COMMENT_FIELDS, POST_FIELDS
from boardlake.sources.captures import SITE, post_page_captures

# Header labels of a post page and the fields they fill, in header order:
# author, board, title, time, re-author, in-site.
HEADER_LABELS = {
    "作者": "author",
    "看板": "board",
    "標題": "title",
    "時間": "time_text",
    "R作者": "rauthor",
    "站內": "insite",
}
TIME_LABEL = "時間"
# Text marking the origin-station footer line.
ORIGIN_MARK = "發信站"

REJECT_ORDER = [
    "short_header",
    "unknown_tag",
    "bad_timestamp",
    "no_origin",
    "bad_comment",
    "no_timestamp",
]


def post_fragment_table(
    captures: DataFrame, with_main_text: bool = False, site: str = SITE
) -> DataFrame:
    """Post page captures with their fragments: the only Python step of extraction.

    URL and body filters run before the walk, so they still reach the scan.
    """
    pages = post_page_captures(captures, site)
    return pages.select(
        "capture_id",
        "url",
        "fetched_at",
        "board_segment",
        post_fragments(F.col("html"), with_main_text).alias("frag"),
    )


def _first4(c: Column) -> Column:
    return F.slice(c, 1, 4)


def header_value(frag: Column, label: str) -> Column:
    """Value paired with the first occurrence of label among the first four labels."""
    pos = F.array_position(_first4(frag["labels"]), F.lit(label)).cast("int")
    return F.get(_first4(frag["values"]), pos - 1)


def has_short_header(frag: Column) -> Column:
    return (F.size(frag["labels"]) < 4) | (F.size(frag["values"]) < 4)


def header_columns(frag: Column) -> list[Column]:
    return [header_value(frag, label).alias(name) for label, name in HEADER_LABELS.items()]


def clean_body_node(node: Column) -> Column:
    """Delete newlines, then each pair of spaces, then strip white space."""
    return strip(F.replace(F.replace(node, F.lit("\n"), F.lit("")), F.lit("  "), F.lit("")))


def article(frag: Column) -> Column:
    return F.array_join(F.transform(frag["body_nodes"], clean_body_node), "")


def origin_line(frag: Column) -> Column:
    return F.get(
        F.filter(frag["f2"], lambda s: s["sole_string"] & s["text"].contains(ORIGIN_MARK)), 0
    )


def origin_ip(frag: Column) -> Column:
    return F.regexp_substr(origin_line(frag)["text"], F.lit(IPV4))


def permalink(frag: Column) -> Column:
    """href of the first anchor of the first footer span holding an anchor."""
    return F.get(F.filter(frag["f2"], lambda s: s["has_anchor"]), 0)["href"]


def clean_comments(frag: Column) -> Column:
    """Comment boxes with stripped texts; ': ' removed from the content first."""
    return F.transform(
        frag["comments"],
        lambda c: F.struct(
            strip(c["tag"]).alias("push_tag"),
            strip(c["userid"]).alias("push_userid"),
            strip(F.replace(c["content"], F.lit(": "), F.lit(""))).alias("push_content"),
            strip(c["trailer"]).alias("trailer"),
            (
                c["tag"].isNotNull()
                & c["userid"].isNotNull()
                & c["content"].isNotNull()
                & c["trailer"].isNotNull()
            ).alias("complete"),
        ),
    )


def comment_ip(trailer: Column) -> Column:
    return F.regexp_substr(trailer, F.lit(IPV4))


def comment_time(trailer: Column) -> Column:
    return F.regexp_substr(trailer, F.lit(MMDD))


def push_list(frag: Column) -> Column:
    """The store's comment list: cleaned texts plus the trailer's IP and time."""
    return F.transform(
        clean_comments(frag),
        lambda c: F.struct(
            c["push_tag"].alias("push_tag"),
            c["push_userid"].alias("push_userid"),
            c["push_content"].alias("push_content"),
            comment_ip(c["trailer"]).alias("push_ip"),
            comment_time(c["trailer"]).alias("push_datetime"),
        ),
    )


def reject_reason(frag: Column) -> Column:
    """First failing rule of a post page, null when the page is accepted."""
    labels4 = _first4(frag["labels"])
    values4 = _first4(frag["values"])
    known = F.array(*[F.lit(k) for k in HEADER_LABELS])
    bad_time = F.exists(
        F.arrays_zip(labels4.alias("l"), values4.alias("v")),
        lambda p: (p["l"] == TIME_LABEL) & parse_ctime(p["v"]).isNull(),
    )
    incomplete = F.exists(
        frag["comments"],
        lambda c: c["tag"].isNull()
        | c["userid"].isNull()
        | c["content"].isNull()
        | c["trailer"].isNull(),
    )
    return (
        F.when(has_short_header(frag), F.lit("short_header"))
        .when(F.exists(labels4, lambda l: ~F.array_contains(known, l)), F.lit("unknown_tag"))
        .when(bad_time, F.lit("bad_timestamp"))
        .when(origin_line(frag).isNull(), F.lit("no_origin"))
        .when(incomplete, F.lit("bad_comment"))
        .when(~F.array_contains(labels4, F.lit(TIME_LABEL)), F.lit("no_timestamp"))
    )


def document_columns(frag: Column, board: Column) -> list[Column]:
    """The store document's fields; id is matched against the requested board."""
    link = permalink(frag)
    return [
        header_value(frag, "作者").alias("author"),
        header_value(frag, "看板").alias("board"),
        header_value(frag, "標題").alias("title"),
        parse_ctime(header_value(frag, TIME_LABEL)).alias("ts"),
        header_value(frag, "R作者").alias("rauthor"),
        header_value(frag, "站內").alias("insite"),
        article(frag).alias("article"),
        origin_ip(frag).alias("ip"),
        link.alias("url"),
        single_id(link, board).alias("id"),
        push_list(frag).alias("push"),
    ]


# ---------------------------------------------------------------------------
# Per-field jobs over the captures table


def post_header(captures: DataFrame, site: str = SITE) -> DataFrame:
    t = post_fragment_table(captures, site=site)
    return t.where(~has_short_header(F.col("frag"))).select(
        "capture_id", *header_columns(F.col("frag"))
    )


def post_timestamp(captures: DataFrame, site: str = SITE) -> DataFrame:
    return post_header(captures, site).select(
        "capture_id", "time_text", parse_ctime(F.col("time_text")).alias("ts")
    )


def post_body(captures: DataFrame, site: str = SITE) -> DataFrame:
    t = post_fragment_table(captures, site=site)
    return t.select("capture_id", article(F.col("frag")).alias("article"))


def post_origin_ip(captures: DataFrame, site: str = SITE) -> DataFrame:
    t = post_fragment_table(captures, site=site)
    return t.select(
        "capture_id",
        origin_line(F.col("frag")).isNotNull().alias("has_origin"),
        origin_ip(F.col("frag")).alias("ip"),
    )


def post_permalink(captures: DataFrame, site: str = SITE) -> DataFrame:
    t = post_fragment_table(captures, site=site)
    link = permalink(F.col("frag"))
    return t.select(
        "capture_id", link.alias("url"), single_id(link, F.col("board_segment")).alias("id")
    )


def comment_rows(captures: DataFrame, site: str = SITE) -> DataFrame:
    t = post_fragment_table(captures, site=site)
    return t.select(
        "capture_id", F.posexplode(clean_comments(F.col("frag"))).alias("pos", "c")
    ).select(
        "capture_id",
        F.col("pos").cast("int").alias("pos"),
        "c.push_tag",
        "c.push_userid",
        "c.push_content",
        "c.trailer",
        "c.complete",
    )


def comment_ip_time(captures: DataFrame, site: str = SITE) -> DataFrame:
    rows = comment_rows(captures, site).where(F.col("trailer").isNotNull())
    return rows.select(
        "capture_id",
        "pos",
        comment_ip(F.col("trailer")).alias("push_ip"),
        comment_time(F.col("trailer")).alias("push_datetime"),
    )


def judged_posts(frags: DataFrame) -> DataFrame:
    """Fragments plus their reject reason (null = accepted)."""
    return frags.withColumn("reason", reject_reason(F.col("frag")))


def post_rejects(captures: DataFrame, site: str = SITE) -> DataFrame:
    judged = judged_posts(post_fragment_table(captures, site=site))
    return judged.where(F.col("reason").isNotNull()).select(
        "capture_id", F.col("url").alias("source_url"), F.lit("post").alias("stage"), "reason"
    )


def documents_from_fragments(judged: DataFrame, board: Column) -> DataFrame:
    """Accepted rows of a judged fragment table as store documents."""
    return judged.where(F.col("reason").isNull()).select(
        "capture_id",
        "fetched_at",
        F.col("url").alias("source_url"),
        *document_columns(F.col("frag"), board),
    )


def post_documents(captures: DataFrame, site: str = SITE) -> DataFrame:
    judged = judged_posts(post_fragment_table(captures, site=site))
    return documents_from_fragments(judged, F.col("board_segment"))


def daily_route(documents: DataFrame, root: str = "arch") -> DataFrame:
    day = F.to_date(F.col("ts"))
    return documents.select(
        "capture_id",
        day.alias("day"),
        F.concat_ws("_", F.lit(root), F.date_format(day, "yyyy-MM-dd")).alias("index_name"),
    )


def latest_per_post(documents: DataFrame) -> DataFrame:
    """Per source_url, the document of the newest capture (ties: larger capture_id).

    A max_by per column, all by the same order: map-side aggregation leaves at
    most one document per URL and task, and columns that the caller does not use
    are pruned before the shuffle.
    """
    newest = F.struct("fetched_at", "capture_id")
    rest = [c for c in documents.columns if c != "source_url"]
    return documents.groupBy("source_url").agg(*[F.max_by(c, newest).alias(c) for c in rest])


def post_table(captures: DataFrame, site: str = SITE) -> DataFrame:
    """current_posts with each post's number of comments, counted before the shuffle."""
    documents = post_documents(captures, site).withColumn("comments", F.size("push"))
    return latest_per_post(documents).select(
        *POST_FIELDS, "capture_id", F.to_date("ts").alias("day"), "comments"
    )


def current_posts(captures: DataFrame, site: str = SITE) -> DataFrame:
    """One row per post URL: its latest accepted extraction, with its day."""
    return post_table(captures, site).drop("comments")


CURRENT_POST_COLUMNS = POST_FIELDS + ["capture_id", "day"]
COMMENT_COLUMNS = COMMENT_FIELDS
