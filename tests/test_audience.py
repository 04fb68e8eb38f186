"""Archive dashboards on boards and their users, shared links and digests, against plain Python."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boardlake import jobs
from boardlake.operators import audience as U
from boardlake.operators.links import shared_links
from boardlake.operators.search import bm25_search
from boardlake.plans import crawl as C
from boardlake.schema import CAPTURES
from boardlake.session import new_output_dir
from boardlake.sources.tables import read_captures, read_crawl_requests, read_saved_searches

from pages import SITE, post_page


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(request, spark, small_dir):
    rows = jobs.consolidated_archive(spark, small_dir.replace("sf0.001", request.param))
    return rows, rows.collect()


def test_rollup_equals_counts_by_hand(spark, archive):
    stored, posts = archive
    want = defaultdict(lambda: [0, 0, set()])
    for p in posts:
        for grain, start in (("day", p.day), ("month", p.day.replace(day=1)), ("all", None)):
            for every, board in ((True, None), (False, p.board)):
                held = want[grain, start, every, board]
                held[0] += 1
                held[1] += len(p.push)
                held[2] |= {c.push_userid for c in p.push} - {None}
    path = new_output_dir(spark, "test-rollup")
    middle = sorted(p.day for p in posts)[len(posts) // 2]
    U.add_activity(stored.where(F.col("day") <= F.lit(middle)), path)
    U.add_activity(stored, path)  # only the days after are new
    U.add_activity(stored, path)
    found = U.activity_rollup(U.stored_activity(spark, path)).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == {k: (n, c, len(u)) for k, (n, c, u) in want.items()}
    assert len(found) == len(want)


def members(posts):
    """(board, account, time or None), as the archive tells them."""
    for p in posts:
        if p.board is None:
            continue
        known = re.fullmatch(r"(\S+) \(.*\)", p.author or "", re.S)
        yield p.board, known[1] if known else (p.author or "").strip(), p.ts
        for c in p.push:
            yield p.board, c.push_userid, c.push_datetime and (p.ts, c.push_datetime)


def test_overlap_equals_sets_by_hand(archive):
    stored, posts = archive
    on = defaultdict(set)
    for board, account, _ in members(posts):
        if account:
            on[board].add(account)
    want = {(a, b): (len(on[a] & on[b]), len(on[a]), len(on[b])) for a in on for b in on if a < b and on[a] & on[b]}
    found = U.audience_overlap(stored).collect()
    assert {tuple(r[:2]): tuple(r[2:5]) for r in found} == want and len(found) == len(want)
    assert all(abs(r.jaccard - r.shared / len(on[r.board_a] | on[r.board_b])) < 1e-12 for r in found)


def test_retention_of_made_up_accounts(spark):
    def post(board, author, ts, *comments):
        return (board, author, ts, [(u, t) for u, t in comments])

    rows = [
        post("B", "a (x)", dt.datetime(2020, 1, 5), ("b", "01/06 10:00"), ("c", None), ("", "01/06 10:00"), (None, "01/06 10:00")),
        post("B", "b", dt.datetime(2020, 3, 1), ("a", "03/02 00:00"), ("A", "03/02 00:00"), ("b", "04/01 00:00")),
        post("C", "a (y)", dt.datetime(2020, 2, 1)),
        post(None, "a", dt.datetime(2020, 2, 1)),
    ]
    posts = spark.createDataFrame(rows, "board string, author string, ts timestamp_ntz, push array<struct<push_userid: string, push_datetime: string>>")
    jan, feb, mar, apr = (dt.date(2020, m, 1) for m in (1, 2, 3, 4))
    assert sorted(map(tuple, U.account_retention(posts).collect())) == [
        ("B", jan, jan, 2, 2), ("B", jan, mar, 2, 2), ("B", jan, apr, 1, 2), ("B", mar, mar, 1, 1), ("C", feb, feb, 1, 1)]


def test_links_anywhere_in_the_content_count_once_per_post(spark):
    link = '<a href="{}">x</a>'.format
    bodies = [
        link("https://a.example/1?x=1&amp;y=2") * 2 + link(" HTTP://B.example#top　") + link("ftp://c.example") + link("/local") + "<a>none</a>",
        f'<b><i>{link("https://a.example/1?x=1&y=2")}</i></b>' + link("https://Forum.example/bbs/x") + link(""),
    ]
    at = [dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1)]
    pages = [(n, f"{SITE}/u{n}", "B", at[n], 200, post_page(body=b) + link("https://outside.example")) for n, b in enumerate(bodies)]
    posts = spark.createDataFrame([(f"u{n}", n, "BC"[n], at[n]) for n in (0, 1)], "source_url string, capture_id bigint, board string, ts timestamp_ntz")
    found = {r.link: tuple(r[1:]) for r in shared_links(posts, spark.createDataFrame(pages, CAPTURES)).collect()}
    assert found == {
        "https://a.example/1?x=1&y=2": ("a.example", 2, 2, at[1], "u1", at[0]),
        "HTTP://B.example#top": ("b.example", 1, 1, at[0], "u0", at[0]),
    }


def test_digest_holds_the_best_posts_that_each_run_brought(spark, small_dir):
    requests, captures = read_crawl_requests(spark, small_dir), read_captures(spark, small_dir)
    searches = read_saved_searches(spark, small_dir)
    wanted = {s.search_id: s.k for s in searches.collect()}
    requests = requests.withColumn("month", F.trunc("submitted_at", "month"))
    known, want = None, []
    for (month,) in requests.select("month").distinct().orderBy("month").collect():
        base = new_output_dir(spark, "test-run")
        run = C.ingest_range(requests.where(F.col("month") == F.lit(month)).drop("month"), captures, C.CrawlOutputs(f"{base}/posts", f"{base}/rejects"))
        before = {r.source_url for r in known.select("source_url").collect()} if known else set()
        known = (known.unionByName(run) if known else run).dropDuplicates(["source_url"]).checkpoint()
        new = [r for r in bm25_search(known, searches.withColumn("k", F.lit(100_000))).collect() if r.source_url not in before]
        for search, k in wanted.items():
            mine = sorted((-round(r.score, 9), r.source_url) for r in new if r.search_id == search)
            want += [(month, search, n, url, round(-score, 7)) for n, (score, url) in enumerate(mine[:k], 1)]
    found = jobs.crawl_search_digest(spark, small_dir).collect()
    assert sorted((r.month, r.search_id, r.rank, r.source_url, round(r.score, 7)) for r in found) == sorted(want) and want


def test_throughput_counts_the_posts_that_a_crawl_stores(spark, small_dir):
    (row,) = jobs.crawl_throughput(spark, small_dir).collect()
    assert row.captures == read_captures(spark, small_dir).count() and row.posts == jobs.ingest_range(spark, small_dir).count()
    assert row.posts_per_core_second == pytest.approx(row.posts / (row.seconds * row.cores))


def test_streams_read_a_table_of_several_files(spark, small_dir):
    data_dir = new_output_dir(spark, "test-folder").removeprefix("file:")
    table = pq.read_table(os.path.join(small_dir, "captures.parquet"))
    os.makedirs(f"{data_dir}/captures.parquet")
    for n in range(3):
        pq.write_table(table.slice(n * table.num_rows // 3, (n + 1) * table.num_rows // 3 - n * table.num_rows // 3), f"{data_dir}/captures.parquet/part-{n}.parquet")
    pq.write_table(pq.read_table(os.path.join(small_dir, "saved_searches.parquet")), f"{data_dir}/saved_searches.parquet")
    for job in (jobs.continuous_ingest, jobs.streaming_board_counts, jobs.keyword_alerts):
        found, want = (Counter(map(repr, job(spark, d).collect())) for d in (data_dir, small_dir))
        assert found == want and want
