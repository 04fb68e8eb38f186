"""Scheduled batch ingest with high-water marks.

Each run reads only captures fetched after the previous run's mark and up to
its own, extracts them, writes its rejects and accepted documents under the
run's mark and only then records the mark.  The post table keeps, per post, the
document of the newest capture, so a run repeated after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlake.functions.text import zoneless
from boardlake.session import path_exists
from boardlake.streaming.ingest import StreamOutputs, batch_documents, upsert_documents

MARKS = "marks"


def last_mark(spark: SparkSession, out: StreamOutputs) -> dt.datetime | None:
    path = f"{out.base}/{MARKS}"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("mark timestamp_ntz").parquet(path).agg(F.max("mark")).first()[0]


def run_once(spark: SparkSession, captures: DataFrame, out: StreamOutputs, upto: dt.datetime) -> None:
    """Ingest captures with previous mark < fetched_at <= upto, then store upto as the mark."""
    since = last_mark(spark, out)
    if since is not None and upto <= since:
        return
    window = captures.where(F.col("fetched_at") <= zoneless(upto))
    if since is not None:
        window = window.where(F.col("fetched_at") > zoneless(since))
    run_id = int(upto.timestamp() * 1_000_000) if upto.tzinfo else int(
        (upto - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000
    )
    upsert_documents(spark, batch_documents(window), out, run_id)
    spark.createDataFrame([(upto,)], "mark timestamp_ntz").write.mode("append").parquet(
        f"{out.base}/{MARKS}"
    )


def run_schedule(spark: SparkSession, captures: DataFrame, out: StreamOutputs, marks: list[dt.datetime]) -> None:
    for m in sorted(marks):
        run_once(spark, captures, out, m)
