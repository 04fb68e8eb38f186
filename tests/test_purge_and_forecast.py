"""Deleted posts leave the stores, also after a stop; forecasts beat the best single number."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardlake import jobs
from boardlake.operators import forecast as E
from boardlake.operators import store as K
from boardlake.operators.archive import ARCHIVE_FIELDS
from boardlake.session import new_output_dir


def bag(df, cols):
    return Counter(repr(tuple(r)) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_deleted_posts_leave_both_stores(spark, small_dir, folder):
    data_dir, base = small_dir.replace("sf0.001", folder), new_output_dir(spark, "test-purge")
    removed = jobs.purge(spark, data_dir, base).collect()
    last = {}
    for r in jobs.post_history(spark, data_dir).collect():
        last[r.source_url] = max(last.get(r.source_url, (0,)), (r.version, r.state, r.valid_from))
    gone = {url: at for url, (_, state, at) in last.items() if state == "deleted"}
    assert removed or folder == "odd"
    whole, stored = jobs.consolidated_archive(spark, data_dir), jobs.import_store_export(spark, data_dir)
    assert sorted((r.source_url, r.day, r.deleted_at, r.copies) for r in removed) == sorted(
        (r.source_url, r.day, gone[r.source_url], r.copies) for r in whole.collect() if r.source_url in gone)
    keep = F.col("source_url").isNull() | ~F.col("source_url").isin(list(gone))
    for path, before, cols in ((f"{base}/archive", whole, ARCHIVE_FIELDS), (f"{base}/import/store", stored, K.IMPORTED_FIELDS)):
        assert bag(spark.read.schema(before.schema).parquet(path), cols) == bag(before.where(keep), cols)


def test_removal_stopped_during_the_swap_is_finished_from_its_staged_copy(spark):
    base = new_output_dir(spark, "test-stop")
    rows = spark.range(40).select(
        F.concat(F.lit("u"), "id").alias("source_url"), F.when(F.col("id") < 5, "a:b c").otherwise("r").alias("root"),
        F.date_add(F.lit("2020-01-01"), (F.col("id") % 4).cast("int")).alias("day"))
    rows.write.partitionBy("root", "day").parquet(f"{base}/store")
    gone = rows.where("id < 5 or id = 7")
    kept = bag(rows.where("not (id < 5 or id = 7)"), rows.columns)
    K.remove_posts(f"{base}/store", gone, rows.schema, ["root", "day"], f"{base}/staging")
    assert bag(spark.read.schema(rows.schema).parquet(f"{base}/store"), rows.columns) == kept
    # As if the swap had stopped after it cleared a day: the store lacks rows that only the staged copy still has.
    day = rows.where("id = 11")
    K.overwrite_days(day, f"{base}/store")
    K.remove_posts(f"{base}/store", gone, rows.schema, ["root", "day"], f"{base}/staging")
    assert bag(spark.read.schema(rows.schema).parquet(f"{base}/store"), rows.columns) == kept


def test_forecast_beats_the_best_single_number(spark, small_dir):
    found = jobs.refetch_forecast(spark, small_dir.replace("sf0.001", "sf0.1")).collect()
    known = [r for r in found if r.added is not None]
    usual = statistics.median(r.added for r in known)
    assert len(known) >= 100
    assert sum(abs(r.expected - r.added) for r in known) < 0.9 * sum(abs(usual - r.added) for r in known)


def test_forecast_of_few_captures(spark):
    def captures(*rows):
        return spark.createDataFrame(rows, "capture_id bigint, source_url string, fetched_at string, push array<string>").withColumn(
            "fetched_at", F.to_timestamp_ntz("fetched_at"))

    once = E.refetch_forecast(captures((1, "a", "2020-01-01 00:00:00", ["x"])))
    assert [tuple(r) for r in once.collect()] == [(1, "a", None, 0.0)]
    documents = captures((1, "a", "2020-01-01 00:00:00", ["x"]), (2, "a", "2020-01-08 00:00:00", ["x"] * 4), *((n, f"b{n}", "2020-01-01 00:00:00", []) for n in range(3, 30)))
    forecast = E.refetch_forecast(documents)
    assert {r.capture_id: r.added for r in forecast.where("added is not null").collect()} == {1: 3}
    expected = {r.source_url: r.expected for r in E.refetch_list(forecast, documents).collect()}
    assert len(expected) == 28 and expected["a"] == 0.0  # its own growth does not count for itself
    assert set(expected.values()) == {0.0, 3.0}
