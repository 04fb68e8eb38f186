"""Stored forms of the post table that answer exact-value searches with little reading.

Keyword lookups: Parquet files with a Bloom filter per keyword field, so that a
search for a rare value opens only the row groups that may hold it.

Comment lookups: for every value of a comment field, a bitmap of the positions at
which a post's comments have it.  Several conditions on one and the same comment
are then an intersection of bitmaps, and no comment list is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlake.session import materialize

COMMENT_KEYS = ("push_tag", "push_userid", "push_ip")
COMMENT_BITMAPS = "value string, source_url string, word int, bits bigint, field string"
# Comments that one task turns into bitmaps, about.
TASK_COMMENTS = 1 << 18


def write_keyword_store(posts: DataFrame, path: str, fields: Sequence[str], mode: str = "append") -> None:
    """Write posts with a Bloom filter on each of the fields, as large as its row group needs."""
    writer = posts.write.mode(mode).option("parquet.bloom.filter.adaptive.enabled", "true")
    for field in fields:
        writer = writer.option(f"parquet.bloom.filter.enabled#{field}", "true")
    writer.parquet(path)


def comment_bitmaps(posts: DataFrame, fields: Sequence[str] = COMMENT_KEYS) -> DataFrame:
    """Where each value of the fields stands among a post's comments, 64 positions to a word.

    Bit i of word w is set if comment 64 * w + i has the value.  Posts need a
    source_url of their own; those without one, null values and posts without
    comments give no row.
    """
    comments = posts.where("source_url is not null").select("source_url", F.posexplode("push").alias("pos", "c"))
    held = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"c.{f}").alias("value")) for f in fields])
    values = comments.select("source_url", "pos", F.inline(held)).where("value is not null")
    word = F.floor(F.col("pos") / 64).cast("int").alias("word")
    bit = F.expr("shiftleft(1L, cast(pos % 64 as int))")
    return values.groupBy("value", "source_url", word, "field").agg(F.bit_or(bit).alias("bits")).select(
        "value", "source_url", "word", "bits", "field"
    )


def comment_tasks(posts: DataFrame) -> int:
    """Over how many tasks to deal posts, so that each turns about TASK_COMMENTS comments into bitmaps."""
    comments = posts.agg(F.sum(F.greatest(F.size("push"), F.lit(0)))).first()[0] or 0
    return 1 + comments // TASK_COMMENTS


def write_comment_index(posts: DataFrame, path: str, fields: Sequence[str] = COMMENT_KEYS) -> None:
    """Add posts to the index under path; each field's rows are sorted by value, so searches skip the others.

    Reads posts twice: first to count their comments.
    """
    lists = posts.where("source_url is not null").select("source_url", "push")
    tasks = comment_tasks(lists)
    # Bitmaps are gathered in memory, so a task's share must not grow with the posts.
    rows = comment_bitmaps(lists.repartition(tasks, "source_url"), fields).repartitionByRange(tasks, "field", "value", "source_url")
    rows.sortWithinPartitions("field", "value").write.mode("append").partitionBy("field").parquet(path)


def read_comment_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMENT_BITMAPS).parquet(path)


def match_comments(index: DataFrame, conditions: DataFrame) -> DataFrame:
    """(search_id, source_url, matching) for posts with comments that meet all conditions of a search.

    conditions has a row (search_id, field, value) for each; a null value is never
    met.  matching counts the comments that meet all of them at once.
    """
    asked = conditions.select("search_id", "field", "value").distinct()
    key = ["field", "value"]
    sizes = index.join(asked.select(*key), key, "left_semi").groupBy(*key).agg(F.count("*").alias("n"))
    search = Window.partitionBy("search_id")
    rarity = F.row_number().over(search.orderBy(F.coalesce("n", F.lit(0)), *key))
    asked = asked.join(sizes, key, "left").select("search_id", *key, rarity.alias("nth"), F.count("*").over(search).alias("needed"))
    asked = materialize(asked, "comment-conditions")
    # Only where a search's rarest condition is met can the others matter: a common value is
    # looked up there, not gathered from every post for each search that asks for it.
    found = ["search_id", "source_url", "word", "needed"]
    rarest = index.join(asked.where("nth = 1"), key).select(*found, "bits")
    later = asked.where("nth > 1").select("search_id", *key)
    others = index.join(later.select(*key), key, "left_semi").join(
        rarest.select(*found).join(later, "search_id"), [*key, "source_url", "word"]
    )
    met = rarest.unionByName(others.select(*found, "bits")).groupBy(*found).agg(F.bit_and("bits").alias("bits"), F.count("*").alias("met"))
    comments = F.sum(F.bit_count("bits")).cast("bigint").alias("matching")
    return met.where("met = needed and bits != 0").groupBy("search_id", "source_url").agg(comments)
