"""Streaming ingest: captures arrive as files; the post table stays current.

Each micro-batch extracts its post page captures (the same Column expressions
as the batch jobs) and writes its rejects and its accepted documents under the
batch id, where a replay writes them again.  Readers see, per post, the document
of the newest capture, so a restart neither loses nor duplicates posts, late
captures count like any other, and a post whose day changes leaves its old day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlake.operators import posts as P
from boardlake.operators import search as S
from boardlake.operators.batch_log import BatchLog, latest_per_key
from boardlake.schema import CAPTURES, POST, POST_FIELDS

POST_TABLE = T.StructType(
    POST.fields
    + [
        T.StructField("comments", T.IntegerType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
    ]
)
BOARD_COUNTS = "board string, day date, posts bigint, comments bigint"
ALERTS = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


@dataclass
class StreamOutputs:
    """Folders of a streaming job: tables, rejects and the stream checkpoint."""

    base: str

    @property
    def posts(self) -> str:
        return self.base + "/posts"

    @property
    def rejects(self) -> str:
        return self.base + "/rejects"

    @property
    def counts(self) -> str:
        return self.base + "/board_counts"

    @property
    def alerts(self) -> str:
        return self.base + "/alerts"

    @property
    def checkpoint(self) -> str:
        return self.base + "/_checkpoint"


def post_log(spark: SparkSession, out: StreamOutputs) -> BatchLog:
    return BatchLog(spark, out.posts, POST_TABLE, ["source_url"], ["fetched_at", "capture_id"], ["day"])


def alert_log(spark: SparkSession, out: StreamOutputs) -> BatchLog:
    return BatchLog(spark, out.alerts, ALERTS, ["search_id", "source_url"], ["fetched_at", "capture_id"], newest=False)


def capture_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The captures table as a stream of its Parquet files: one file, or a folder in which more land."""
    reader = spark.readStream.schema(CAPTURES).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern that only this path fits: Spark streams a single file by pattern only.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def batch_documents(batch: DataFrame) -> DataFrame:
    """Judged post documents of one micro-batch of captures (reason null = accepted)."""
    frags = P.post_fragment_table(batch)
    return P.judged_posts(frags)


def upsert_documents(spark: SparkSession, judged: DataFrame, out: StreamOutputs, batch_id: int) -> None:
    """Write the batch's rejects, and its accepted documents into the post table."""
    judged = judged.checkpoint(eager=True)
    judged.where(F.col("reason").isNotNull()).select(
        "capture_id", F.col("url").alias("source_url"), F.lit("post").alias("stage"), "reason"
    ).write.mode("overwrite").parquet(f"{out.rejects}/batch={batch_id}")
    docs = P.documents_from_fragments(judged, F.col("board_segment"))
    post_log(spark, out).write_batch(docs.withColumns({"comments": F.size("push"), "day": F.to_date("ts")}), batch_id)


def write_count_changes(spark: SparkSession, out: StreamOutputs, batch_id: int) -> None:
    """Write by how much the batch changes the posts and comments of each board and day.

    A post that the batch renews leaves its former board and day and enters the
    new ones.  Only earlier batches are consulted, so a replay writes the same.
    """
    log = post_log(spark, out)
    narrow = ["source_url", "fetched_at", "capture_id", "board", "day", "comments"]
    earlier = log.rows(before=batch_id).select(*narrow)
    new = log.rows(before=batch_id + 1).select(*narrow).join(
        spark.read.schema(POST_TABLE).parquet(log.batch_path(batch_id)).select("source_url"), "source_url", "left_semi"
    )
    was = latest_per_key(earlier.join(new.select("source_url").distinct(), "source_url", "left_semi"), log.keys, log.order)
    now = latest_per_key(new, log.keys, log.order)
    changes = now.withColumn("n", F.lit(1)).unionByName(was.withColumn("n", F.lit(-1)))
    changes.groupBy("board", "day").agg(
        F.sum("n").alias("posts"), F.sum(F.col("n") * F.col("comments")).alias("comments")
    ).write.mode("overwrite").parquet(f"{out.counts}/batch={batch_id}")


def continuous_ingest(
    spark: SparkSession, path: str, out: StreamOutputs, board_counts: bool = False,
    available_now: bool = True, max_files: int | None = None,
):
    """Start the streaming ingest of the captures table at path; returns the StreamingQuery."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_documents(spark, batch_documents(batch), out, batch_id)
        if board_counts:
            write_count_changes(spark, out, batch_id)

    writer = capture_stream(spark, path, max_files).writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", out.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_post_table(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    return post_log(spark, out).read().select(*POST_FIELDS, "day")


def read_board_counts(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Posts and comments per board and day: the sum of all batches' changes."""
    changes = spark.read.schema(BOARD_COUNTS).parquet(out.counts)
    counts = changes.groupBy("board", "day").agg(F.sum("posts").alias("posts"), F.sum("comments").alias("comments"))
    return counts.where("posts > 0")


# ---------------------------------------------------------------------------
# Alerts


def search_matches(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """(search_id, source_url, capture_id, fetched_at) for documents matching saved searches.

    Candidates come from an equi-join on (field, term) between the documents'
    field tokens and the searches' query tokens; the search's mode is then
    checked on the candidate's full token list.
    """
    q = (
        searches.where(F.col("field").isin(*S.SEARCH_FIELDS) & F.col("query").isNotNull())
        .select("search_id", "field", "mode", S.tokens(F.col("query")).alias("qtoks"))
        .where(F.size("qtoks") > 0)
    )
    fields = [
        docs.select(
            "source_url", "capture_id", "fetched_at", F.lit(f).alias("field"),
            S.tokens(S.field_text(f)).alias("toks"),
        )
        for f in S.SEARCH_FIELDS
    ]
    ft = fields[0]
    for part in fields[1:]:
        ft = ft.unionByName(part)
    terms = ft.select("capture_id", "field", F.explode(F.array_distinct("toks")).alias("term"))
    qterms = q.select("search_id", "field", F.explode(F.array_distinct("qtoks")).alias("term"))
    cand = terms.join(qterms, ["field", "term"]).select("search_id", "capture_id", "field").distinct()
    full = cand.join(ft, ["capture_id", "field"]).join(q, ["search_id", "field"])
    return full.where(S.token_match(F.col("toks"), F.col("qtoks"), F.col("mode"))).select(
        "search_id", "source_url", "capture_id", "fetched_at"
    )


def keyword_alerts(spark: SparkSession, path: str, searches: DataFrame, out: StreamOutputs, available_now: bool = True):
    """Start the alert stream: one alert per (search, post), its earliest matching capture."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        docs = P.documents_from_fragments(batch_documents(batch), F.col("board_segment")).checkpoint(eager=True)
        alert_log(spark, out).write_batch(search_matches(docs, searches), batch_id)

    writer = capture_stream(spark, path).writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", out.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    return alert_log(spark, out).read().select(
        "search_id", "source_url", F.col("capture_id").alias("first_capture_id")
    )
