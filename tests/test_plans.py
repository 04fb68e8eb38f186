"""Plan shapes that matter at scale: one walk per page, pruning, partial limits."""

import datetime as dt

from boardlake import jobs
from boardlake.operators import store as K
from boardlake.operators.posts import post_documents
from boardlake.operators.search import time_range
from boardlake.plans import crawl as C
from boardlake.session import new_output_dir
from boardlake.sources.tables import read_captures


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_walk_each_page_once_without_key_shuffles(spark, small_dir):
    plan = physical(post_documents(read_captures(spark, small_dir)))
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan


def test_time_range_prunes_day_partitions(spark, small_dir):
    path = new_output_dir(spark, "test-pruning")
    K.write_daily(K.route(jobs.posts(spark, small_dir), "arch"), path)
    stored = K.read_daily(spark, path)
    df = time_range(stored, dt.datetime(2019, 12, 24), dt.datetime(2020, 1, 1))
    plan = physical(df)
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [" in scan and "day" in scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert df.count() == jobs.time_range(spark, small_dir).count()


def test_top_k_reports_limit_before_the_shuffle(spark, small_dir):
    for job in (jobs.top_commenters, jobs.hot_posts):
        plan = physical(job(spark, small_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_post_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(jobs.board_daily_activity(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "status" not in scan and "board#" not in scan.split("]", 1)[0]


def test_store_wildcard_lists_only_matching_days(spark, small_dir):
    found = jobs.scan_posts(spark, small_dir.replace("sf0.001", "sf0.01"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [StartsWith(concat_ws(_, root" in plan


def test_crawls_walk_pages_where_they_are_read_however_many_they_need(spark, small_dir):
    captures = read_captures(spark, small_dir)
    needed = captures.where("html is not null and capture_id % 3 = 0").select("capture_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too many to send to every task
    try:
        docs = C.judged_documents(captures, needed).select("capture_id")
        assert "SortMergeJoin" not in physical(docs)
        found = {r.capture_id for r in docs.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found >= {r.capture_id for r in needed.collect()}


def test_likely_captures_hold_all_that_were_asked_for_and_few_others(spark):
    captures = spark.range(-100_000, 100_000).withColumnRenamed("id", "capture_id")
    asked = captures.where("capture_id % 4 = 0")
    found = C.likely_among(captures, asked)
    assert asked.join(found, "capture_id", "left_anti").count() == 0
    assert found.count() < 1.1 * 50_000 + 150_000 / 10
    assert C.likely_among(captures, asked.limit(0)).count() == 0
