"""The daily store: Parquet partitioned by root and day.

Writes append (a rerun adds rows again) or upsert by key (a rerun changes
nothing).  Imports parse exported store documents against the store
template's fields and quarantine malformed ones; exports write one JSON
document per line with the store's field names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlake.schema import COMMENT, POST_FIELDS, ROUTED_FIELDS, ROUTED_POST
from boardlake.session import path_exists


def route(posts: DataFrame, root: str | Column) -> DataFrame:
    """Attach the store root and the post's own day (no zone shift)."""
    root_col = F.lit(root) if isinstance(root, str) else root
    return posts.withColumn("root", root_col).withColumn("day", F.to_date("ts"))


def _spread_by_day(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by partition for writing; AQE splits a hot day and merges small ones.

    The REBALANCE hint hash-partitions by the partition columns, then adaptive
    execution splits skewed partitions and coalesces tiny ones, so files stay
    near the advisory size however skewed the days are.
    """
    return df.hint("rebalance", *(cols or ("root", "day")))


def write_daily(posts: DataFrame, path: str, mode: str = "append") -> None:
    """Append routed posts under path, partitioned by root and day."""
    (
        _spread_by_day(posts.select(*ROUTED_FIELDS))
        .write.mode(mode)
        .partitionBy("root", "day")
        .parquet(path)
    )


def read_daily(spark, path: str) -> DataFrame:
    """Read a daily store back with the routed-post schema (partition values restored)."""
    return spark.read.schema(ROUTED_POST).parquet(path).select(*ROUTED_FIELDS)


def overwrite_days(df: DataFrame, path: str, partition_cols=("root", "day")) -> None:
    """Replace exactly the partitions present in df (dynamic partition overwrite)."""
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _spread_by_day(df, *partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def merge_posts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keyed merge: every batch row once, plus stored rows whose (root, day, source_url) the batch lacks.

    Stored rows with a null source_url are always kept.
    """
    batch_keys = batch.select("root", "day", F.col("source_url").alias("_k")).distinct()
    kept = stored.join(
        batch_keys,
        (stored["root"] == batch_keys["root"])
        & (stored["day"] == batch_keys["day"])
        & (stored["source_url"] == batch_keys["_k"]),
        "left_anti",
    )
    return batch.select(*ROUTED_FIELDS).unionByName(kept.select(*ROUTED_FIELDS))


def stage_days(rows: DataFrame, days: DataFrame, staging_path: str) -> None:
    """Write what the partitions `days` are to hold.  Does nothing if an earlier try has staged it all."""
    spark = rows.sparkSession
    if not path_exists(spark, f"{staging_path}/complete"):
        rows.write.mode("overwrite").parquet(f"{staging_path}/rows")
        days.write.mode("overwrite").parquet(f"{staging_path}/days")
        days.limit(0).write.parquet(f"{staging_path}/complete")


def swap_staged_days(spark, path: str, schema: T.StructType, partition_cols: Sequence[str], staging_path: str) -> None:
    """Put the staged rows in place of the staged days; days without a row become empty.

    Reads the staged copy alone, so a swap that was stopped part way is simply
    repeated.
    """
    cols = list(partition_cols)
    rows = spark.read.schema(schema).parquet(f"{staging_path}/rows")
    days = spark.read.schema(T.StructType([schema[c] for c in cols])).parquet(f"{staging_path}/days")
    overwrite_days(rows, path, cols)
    emptied = days.join(rows.select(*cols).distinct(), cols, "left_anti").collect()  # at most one row per day
    if emptied:
        table, no_row = f"store_{uuid.uuid4().hex}", ", ".join("NULL" for c in schema.names if c not in cols)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        for day in emptied:
            values = ", ".join(f"{c} = '{day[c]}'" for c in cols)
            spark.sql(f"INSERT OVERWRITE {table} PARTITION ({values}) SELECT {no_row} WHERE false")
        spark.sql(f"DROP TABLE {table}")  # the files stay


def upsert_posts(stored_path: str, batch: DataFrame, staging_path: str) -> None:
    """Upsert a batch into the store at stored_path, rewriting only touched days.

    The touched days are merged into a staging folder first (the store cannot be
    read and overwritten by one job), then swapped in.  An upsert that was stopped
    is repeated with the same staging folder; another batch takes a new one.
    """
    spark = batch.sparkSession
    days = batch.select("root", "day").distinct()
    touched = read_daily(spark, stored_path).join(days, ["root", "day"], "left_semi")
    stage_days(merge_posts(touched, batch), days, staging_path)
    swap_staged_days(spark, stored_path, ROUTED_POST, ("root", "day"), staging_path)


def remove_posts(stored_path: str, gone: DataFrame, schema: T.StructType, partition_cols: Sequence[str], staging_path: str) -> None:
    """Remove every stored copy of the posts whose source_url is in `gone`, rewriting only the days that hold one."""
    spark, cols = gone.sparkSession, list(partition_cols)
    stored, urls = spark.read.schema(schema).parquet(stored_path), gone.select("source_url").distinct()
    days = stored.join(urls, "source_url", "left_semi").select(*cols).distinct()
    kept = stored.join(days, cols, "left_semi").join(urls, "source_url", "left_anti").select(*schema.names)
    stage_days(kept, days, staging_path)
    swap_staged_days(spark, stored_path, schema, cols, staging_path)


# ---------------------------------------------------------------------------
# JSON export


def export_json(posts: DataFrame) -> DataFrame:
    """One JSON document per post with the store's field names; nulls written as null."""
    doc = F.struct(
        "author",
        "board",
        "title",
        F.replace(F.substring(F.col("ts").cast("string"), 1, 19), F.lit(" "), F.lit("T")).alias("@timestamp"),
        "article",
        "ip",
        "url",
        "id",
        F.coalesce("push", F.array().cast(T.ArrayType(COMMENT))).alias("push"),
    )
    return posts.select(
        "source_url", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc")
    )


def write_json_lines(docs: DataFrame, path: str) -> None:
    docs.select("doc").write.mode("overwrite").text(path)


# ---------------------------------------------------------------------------
# Import of exported store documents

DOC_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("@timestamp", T.StringType()),
        T.StructField("rauthor", T.StringType()),
        T.StructField("insite", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("push", T.ArrayType(COMMENT)),
    ]
)
ISO_SECONDS_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"
INDEX_RE = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$"

IMPORTED_FIELDS = POST_FIELDS + ["doc_key", "root", "day"]


def judge_exports(exports: DataFrame) -> DataFrame:
    """Parse every exported document; reason is null for a good one.

    The newest export of an (index_name, doc_key) pair wins, via a keyed
    max_by with partial aggregation.
    """
    latest = exports.groupBy("index_name", "doc_key").agg(
        F.max_by(F.struct("source", "exported_at"), F.col("exported_at")).alias("x")
    )
    is_object = F.regexp_like(F.col("x.source"), F.lit(r"(?s)^\s*\{.*\}\s*$"))
    d = F.from_json(F.col("x.source"), DOC_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = latest.select(
        "index_name",
        "doc_key",
        F.when(is_object, F.try_parse_json(F.col("x.source"))).alias("v"),
        d.alias("d"),
    )
    stamp = F.col("d.`@timestamp`")

    def part(i: int) -> Column:
        return F.regexp_extract(stamp, ISO_SECONDS_RE, i).cast("int")

    ts = F.when(
        F.regexp_like(stamp, F.lit(ISO_SECONDS_RE)),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )
    day_text = F.regexp_extract("index_name", INDEX_RE, 2)
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    reason = (
        F.when(F.col("v").isNull(), F.lit("bad_json"))
        .when(~F.regexp_like("index_name", F.lit(INDEX_RE)) | day.isNull(), F.lit("bad_index_name"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    return parsed.select(
        "index_name",
        "doc_key",
        reason.alias("reason"),
        F.col("d.url").alias("source_url"),
        F.col("d.author").alias("author"),
        F.col("d.board").alias("board"),
        F.col("d.title").alias("title"),
        ts.alias("ts"),
        F.col("d.rauthor").alias("rauthor"),
        F.col("d.insite").alias("insite"),
        F.col("d.article").alias("article"),
        F.col("d.ip").alias("ip"),
        F.col("d.url").alias("url"),
        F.col("d.id").alias("id"),
        F.coalesce(F.col("d.push"), F.array().cast(T.ArrayType(COMMENT))).alias("push"),
        F.regexp_extract("index_name", INDEX_RE, 1).alias("root"),
        day.alias("day"),
    )


def import_store_export(exports: DataFrame) -> DataFrame:
    judged = judge_exports(exports)
    return judged.where(F.col("reason").isNull()).select(*IMPORTED_FIELDS)


def export_rejects(exports: DataFrame) -> DataFrame:
    judged = judge_exports(exports)
    return judged.where(F.col("reason").isNotNull()).select("index_name", "doc_key", "reason")


def like_pattern(wildcard: str) -> str:
    """A store-name wildcard ('*' = any text) as a SQL LIKE pattern."""
    escaped = wildcard.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def scan_posts(imported: DataFrame, pattern: str) -> DataFrame:
    """Rows of every daily store whose name (root_yyyy-MM-dd) matches the wildcard."""
    name = F.concat_ws("_", F.col("root"), F.date_format("day", "yyyy-MM-dd"))
    return imported.where(name.like(like_pattern(pattern)))
