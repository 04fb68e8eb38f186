"""Restarted, repeated and reordered runs end with the same tables as one clean run."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boardlake import jobs
from boardlake.operators.posts import current_posts
from boardlake.plans import crawl as C
from boardlake.plans.incremental import run_once
from boardlake.schema import POST_FIELDS
from boardlake.session import new_output_dir
from boardlake.sources.tables import read_captures, read_crawl_requests
from boardlake.streaming import ingest as ST


def keyed(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def split_captures(data_dir, parts):
    """Copy the captures table into `parts` files, newest fetches first (arrival out of order)."""
    table = pq.read_table(os.path.join(data_dir, "captures.parquet"))
    table = table.sort_by([("fetched_at", "descending")])
    folder = tempfile.mkdtemp(prefix="captures-stream-")
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"captures-{i}.parquet.part")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def publish(path):
    os.rename(path, path[: -len(".part")])


def test_stream_restart_and_arrival_order(spark, small_dir):
    folder, files = split_captures(small_dir, 3)
    out = ST.StreamOutputs(new_output_dir(spark, "test-stream"))
    publish(files[0])
    publish(files[1])
    ST.continuous_ingest(spark, folder, out, board_counts=True, max_files=1).awaitTermination()
    publish(files[2])
    ST.continuous_ingest(spark, folder, out, board_counts=True, max_files=1).awaitTermination()
    want = current_posts(read_captures(spark, small_dir))
    assert keyed(ST.read_post_table(spark, out), POST_FIELDS) == keyed(want, POST_FIELDS)
    counts = ST.read_board_counts(spark, out)
    cols = ["board", "day", "posts", "comments"]
    assert keyed(counts, cols) == keyed(jobs.board_daily_activity(spark, small_dir), cols)


def test_scheduled_run_repeated_changes_nothing(spark, small_dir):
    captures = read_captures(spark, small_dir)
    lo, hi = captures.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    mid = lo + (hi - lo) / 2
    out = ST.StreamOutputs(new_output_dir(spark, "test-incremental"))
    run_once(spark, captures, out, mid)
    run_once(spark, captures, out, mid)
    run_once(spark, captures, out, hi)
    run_once(spark, captures, out, hi)
    assert keyed(ST.read_post_table(spark, out), POST_FIELDS) == keyed(
        current_posts(captures), POST_FIELDS
    )


def test_backfill_rerun_gives_the_same_table(spark, small_dir):
    small_dir = small_dir.replace("sf0.001", "sf0.01")
    base = new_output_dir(spark, "test-backfill")
    out = C.CrawlOutputs(posts=base + "/posts", rejects=base + "/rejects")
    requests, captures = read_crawl_requests(spark, small_dir), read_captures(spark, small_dir)
    C.backfill_board(requests, captures, out)
    first = keyed(C.read_backfill(spark, out.posts), C.BACKFILL_FIELDS)
    C.backfill_board(requests, captures, out)
    assert keyed(C.read_backfill(spark, out.posts), C.BACKFILL_FIELDS) == first


def test_alerts_equal_batch_matches(spark, small_dir):
    got = jobs.keyword_alerts(spark, small_dir)
    from boardlake.operators.posts import post_documents
    from boardlake.sources.tables import read_saved_searches

    docs = post_documents(read_captures(spark, small_dir))
    hits = ST.search_matches(docs, read_saved_searches(spark, small_dir))
    first = hits.groupBy("search_id", "source_url").agg(
        F.min(F.struct("fetched_at", "capture_id"))["capture_id"].alias("first_capture_id")
    )
    cols = ["search_id", "source_url", "first_capture_id"]
    assert keyed(got, cols) == keyed(first, cols)
