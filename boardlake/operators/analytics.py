"""Aggregations over the post table (current_posts) and its comments.

All of them are declarative DataFrame plans: explode where a comment-level
view is needed, hash aggregates with map-side partial aggregation, and
window ranks with a per-group limit for top-k reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlake.functions.text import ascii_digits, strip, truncate_ntz
from boardlake.operators.topk import top_k, top_k_per_group
from boardlake.schema import COMMENT_FIELDS

# Comment tags: push (up-vote), boo (down-vote), arrow (neutral).
PUSH_TAG, BOO_TAG, ARROW_TAG = "推", "噓", "→"
# Keyword fields never match or aggregate values longer than this many characters.
KEYWORD_LIMIT = 256


def keyword(c: Column) -> Column:
    """A keyword field's value, or null when too long to be indexed as a keyword."""
    return F.when(F.length(c) <= KEYWORD_LIMIT, c)


def flatten_comments(posts: DataFrame) -> DataFrame:
    """One row per comment with its 0-based position; posts without comments give none."""
    return posts.select("source_url", "day", F.posexplode("push").alias("pos", "c")).select(
        "source_url",
        "day",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("c." + f).alias(f) for f in COMMENT_FIELDS],
    )


def nest_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Gather flat comment rows back into their post, ordered by position; [] if none.

    The list of one post is bounded by the comments on one page.
    """
    nested = comments.groupBy("source_url").agg(
        F.sort_array(F.collect_list(F.struct("pos", *COMMENT_FIELDS))).alias("items")
    )
    push = F.transform(
        F.col("items"), lambda c: F.struct(*[c[f].alias(f) for f in COMMENT_FIELDS])
    )
    empty = F.array().cast(posts.schema["push"].dataType)
    return (
        posts.select("source_url")
        .join(nested, "source_url", "left")
        .select("source_url", F.coalesce(push, empty).alias("push"))
    )


def top_terms(posts: DataFrame, field: str = "author", k: int = 10) -> DataFrame:
    value = keyword(F.col(field))
    counts = posts.where(value.isNotNull()).groupBy(F.col(field)).agg(F.count("*").alias("posts"))
    ranked = top_k(counts, [F.desc("posts"), F.asc(field)], k)
    return ranked.select(F.col("rank").cast("int"), field, "posts")


# Histogram buckets and the step between consecutive buckets.
BUCKET_STEPS = {
    "hour": "INTERVAL 1 HOUR",
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def date_histogram(posts: DataFrame, unit: str = "day") -> DataFrame:
    """Posts per calendar bucket from the first to the last bucket, empty buckets as 0.

    unit 'day' gives (day date, posts); other units give (bucket timestamp_ntz,
    posts) with buckets truncated to the unit.  The bucket calendar is generated
    from the two bounds, so its size depends on the time span, not the rows.
    """
    step = F.expr(BUCKET_STEPS[unit])
    if unit == "day":
        bucket = F.to_date("ts")
        name = "day"
    else:
        bucket = truncate_ntz(F.col("ts"), unit)
        name = "bucket"
    counts = (
        posts.where(F.col("ts").isNotNull())
        .select(bucket.alias(name))
        .groupBy(name)
        .agg(F.count("*").alias("posts"))
    )
    bounds = counts.agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", step)).alias(name)
    )
    return calendar.join(counts, name, "left").select(
        name, F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")
    )


def nested_terms(posts: DataFrame, field: str = "push_userid", k: int = 20) -> DataFrame:
    comments = posts.select("source_url", F.explode("push").alias("c")).select(
        "source_url", F.col("c." + field).alias(field)
    )
    counts = comments.groupBy(field).agg(
        F.count("*").alias("comments"), F.countDistinct("source_url").alias("posts")
    )
    ranked = top_k(counts, [F.desc("comments"), F.asc(field)], k)
    return ranked.select(F.col("rank").cast("int"), field, "comments", "posts")


def board_daily_activity(posts: DataFrame) -> DataFrame:
    """Posts and comments per board and day, from each post's number of `comments`."""
    return posts.groupBy("board", "day").agg(
        F.count("*").alias("posts"), F.sum("comments").cast("bigint").alias("comments")
    )


def _tag_count(push: Column, tag: str) -> Column:
    return F.size(F.filter(push, lambda c: c["push_tag"] == tag)).cast("bigint")


def post_reaction_counts(posts: DataFrame) -> DataFrame:
    pushes = _tag_count(F.col("push"), PUSH_TAG)
    boos = _tag_count(F.col("push"), BOO_TAG)
    return posts.select(
        "source_url",
        pushes.alias("pushes"),
        boos.alias("boos"),
        _tag_count(F.col("push"), ARROW_TAG).alias("arrows"),
        (pushes - boos).alias("net"),
    )


def top_commenters(posts: DataFrame, k: int = 5) -> DataFrame:
    comments = posts.where(F.col("board").isNotNull()).select(
        "board", F.explode("push.push_userid").alias("push_userid")
    )
    counts = comments.groupBy("board", "push_userid").agg(F.count("*").alias("comments"))
    ranked = top_k_per_group(counts, ["board"], [F.desc("comments"), F.asc("push_userid")], k)
    return ranked.select("board", F.col("rank").cast("int"), "push_userid", "comments")


def hot_posts(posts: DataFrame, k: int = 3) -> DataFrame:
    sized = posts.select("day", "source_url", F.size("push").cast("bigint").alias("comments"))
    ranked = top_k_per_group(sized, ["day"], [F.desc("comments"), F.asc("source_url")], k)
    return ranked.select("day", F.col("rank").cast("int"), "source_url", "comments")


# A bracketed category at the start of a title, after at most one reply or
# forward prefix.
CATEGORY_RE = r"^(?:Re: |Fw: )?\[([^\]]*)\]"


def title_category(title: Column) -> Column:
    return F.when(F.regexp_like(title, F.lit(CATEGORY_RE)), F.regexp_extract(title, CATEGORY_RE, 1))


def title_category_counts(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("board").isNotNull())
        .select(
            "board",
            title_category(F.col("title")).alias("category"),
            F.col("title").startswith("Re: ").alias("reply"),
        )
        .groupBy("board", "category")
        .agg(
            F.count("*").alias("posts"),
            F.count(F.when(F.col("reply"), 1)).alias("replies"),
        )
    )


def post_comment_stats(posts: DataFrame) -> DataFrame:
    push = F.col("push")
    users = F.filter(F.transform(push, lambda c: c["push_userid"]), lambda u: u.isNotNull())
    return posts.select(
        "source_url",
        F.size(push).cast("bigint").alias("comments"),
        F.size(F.array_distinct(users)).cast("bigint").alias("commenters"),
        F.size(F.filter(push, lambda c: c["push_ip"].isNull())).cast("bigint").alias("without_ip"),
        F.size(F.filter(push, lambda c: c["push_datetime"].isNull()))
        .cast("bigint")
        .alias("without_time"),
    )


def board_daily_sentiment(posts: DataFrame) -> DataFrame:
    comments = posts.select("board", "day", F.explode("push.push_tag").alias("tag"))
    return comments.groupBy("board", "day").agg(
        F.count(F.when(F.col("tag") == PUSH_TAG, 1)).alias("pushes"),
        F.count(F.when(F.col("tag") == BOO_TAG, 1)).alias("boos"),
        F.count(F.when(F.col("tag") == ARROW_TAG, 1)).alias("arrows"),
    )


# A comment's year-less time: month/day hour:minute.
COMMENT_TIME_RE = r"^([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})$"


def comment_timestamp(push_datetime: Column, post_ts: Column) -> Column:
    """Full timestamp of a MM/dd HH:mm comment time, in the post's year or the next."""
    t = ascii_digits(push_datetime)

    def part(i: int) -> Column:
        return F.regexp_extract(t, COMMENT_TIME_RE, i).cast("int")

    month, day, hour, minute = part(1), part(2), part(3), part(4)
    before = (month < F.month(post_ts)) | (
        (month == F.month(post_ts)) & (day < F.dayofmonth(post_ts))
    )
    year = F.year(post_ts) + F.when(before, 1).otherwise(0)
    ok = F.regexp_like(t, F.lit(COMMENT_TIME_RE)) & (hour <= 23) & (minute <= 59) & post_ts.isNotNull()
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def comment_timestamps(posts: DataFrame) -> DataFrame:
    flat = posts.select("source_url", "ts", F.posexplode("push").alias("pos", "c"))
    return flat.select(
        "source_url",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.push_userid").alias("push_userid"),
        comment_timestamp(F.col("c.push_datetime"), F.col("ts")).alias("comment_ts"),
    )


def hourly_comment_histogram(posts: DataFrame) -> DataFrame:
    stamped = comment_timestamps(posts).where(F.col("comment_ts").isNotNull())
    return stamped.groupBy(truncate_ntz(F.col("comment_ts"), "hour").alias("hour")).agg(
        F.count("*").alias("comments")
    )


def comment_floods(posts: DataFrame, at_least: int = 3) -> DataFrame:
    stamped = comment_timestamps(posts).where(F.col("comment_ts").isNotNull())
    return (
        stamped.groupBy("source_url", "push_userid", F.col("comment_ts").alias("minute"))
        .agg(F.count("*").alias("comments"))
        .where(F.col("comments") >= at_least)
    )


# Leading reply and forward prefixes of a title, any number of them.
THREAD_PREFIX_RE = r"^(?:Re: |Fw: )+"


def thread_groups(posts: DataFrame) -> DataFrame:
    base = posts.where(F.col("board").isNotNull() & F.col("title").isNotNull()).select(
        "board",
        "source_url",
        "ts",
        strip(F.regexp_replace("title", THREAD_PREFIX_RE, "")).alias("thread_title"),
        F.col("title").startswith("Re: ").alias("reply"),
        (~F.regexp_like("title", F.lit(THREAD_PREFIX_RE))).alias("plain"),
    )
    return base.groupBy("board", "thread_title").agg(
        F.count("*").alias("posts"),
        F.count(F.when(F.col("reply"), 1)).alias("replies"),
        F.min("ts").alias("first_ts"),
        F.min(F.when(F.col("plain"), F.struct("ts", "source_url")))["source_url"].alias("original"),
    )
