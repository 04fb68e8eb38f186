"""Odd pages, stopped and repeated runs, long chains, and plans that must stay cheap."""

import datetime as dt
import time

import pyarrow as pa
from pages import SITE, post_page
from pyspark.sql import functions as F

from boardlake import jobs
from boardlake.functions import html
from boardlake.functions.html import extract_post, parse_html
from boardlake.operators import listings as L
from boardlake.operators import store as K
from boardlake.operators.components import connected_components
from boardlake.operators.history import post_history
from boardlake.operators.posts import post_documents
from boardlake.operators.similarity import BANDS, ROWS, near_duplicate_articles, signatures
from boardlake.plans import crawl as C
from boardlake.schema import CAPTURES, CRAWL_REQUESTS, ROUTED_POST
from boardlake.session import new_output_dir
from boardlake.sources.captures import is_post_page_url
from boardlake.sources.tables import read_captures, read_crawl_requests
from boardlake.streaming import ingest as ST


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def keyed(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_attribute_values_may_hold_any_number_of_brackets():
    (x, a, y) = parse_html('x<a title="1>2>3>4>5>6" href=\'u>\'>q</a>y').children
    assert (x, y, a.attrs, a.text()) == ("x", "y", {"title": "1>2>3>4>5>6", "href": "u>"}, "q")


def test_stray_markup_is_read_in_linear_time():
    started = time.monotonic()
    for page in ("<b " + "word  " * 40_000 + '"', "<" * 200_000, "<b a='" * 20_000 + ">", "<b" * 100_000, "<a b=" * 40_000, "<b" + " " * 200_000 + "x=", "<b a=\"" + ">" * 200_000):
        parse_html(page)
    assert time.monotonic() - started < 10


def test_letters_that_change_length_in_lower_case_keep_the_article():
    page = post_page(body="\n" + "İ" * 20 + "<script>var a;</SCRIPT>尾聲\n")
    assert "尾聲\n" in extract_post(page)["body_nodes"]


def test_urls_must_end_at_the_suffix(spark):
    urls = spark.createDataFrame([(f"{SITE}/bbs/B/M.1.html",), (f"{SITE}/bbs/B/M.1.html\n",)], "url string")
    assert [r[0] for r in urls.select(is_post_page_url(F.col("url"))).collect()] == [True, False]


def test_components_of_a_long_chain(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.unionByName(spark.createDataFrame([(9001, 9000), (7000, 7000)], "a bigint, b bigint")))
    assert {r[0]: r[1] for r in found.groupBy("component").count().collect()} == {0: 3001, 9000: 2}


def capture(capture_id, name, hour, day="Dec 31", comments=1, status=200, board="Demo"):
    """A made-up fetch of a post page."""
    page = post_page(header=(("作者", "u1"), ("看板", board), ("標題", "t"), ("時間", f"Tue {day} 23:58:09 2019")), comments=(
        '<div class="push"><span class="push-tag">推</span><span class="push-userid">u2</span><span class="push-content">: a</span>'
        '<span class="push-ipdatetime">01/01 00:02</span></div>',) * comments)
    html = page if status == 200 else None
    return (capture_id, f"{SITE}/bbs/{board}/{name}.html", board, dt.datetime(2020, 1, 1, hour), status, html)


def test_post_that_moves_to_another_day_replayed_without_success_markers(spark):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        out = ST.StreamOutputs(new_output_dir(spark, "test-log"))
        batches = [[capture(1, "M.1", 1), capture(2, "M.2", 1)], [capture(3, "M.1", 2, "Dec 30", 3)], [capture(4, "M.1", 0, "Dec 29")]]
        for i in (0, 1, 1, 2, 0):  # batches 1 and 0 are replayed, as after a stop
            rows = spark.createDataFrame(batches[i], CAPTURES)
            ST.upsert_documents(spark, ST.batch_documents(rows), out, i)
            ST.write_count_changes(spark, out, i)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    table = {r.source_url[-8:-5]: (str(r.day), len(r.push)) for r in ST.read_post_table(spark, out).collect()}
    assert table == {"M.1": ("2019-12-30", 3), "M.2": ("2019-12-31", 1)}
    counts = {(r.board, str(r.day)): (r.posts, r.comments) for r in ST.read_board_counts(spark, out).collect()}
    assert counts == {("Demo", "2019-12-30"): (1, 3), ("Demo", "2019-12-31"): (1, 1)}


def test_upsert_repeated_changes_nothing(spark):
    def post(source, url, title):
        return (source, "a", "B", title, dt.datetime(2020, 1, 2), None, None, "x", None, url, "i", [], "arch", dt.date(2020, 1, 2))

    base = new_output_dir(spark, "test-upsert")
    K.write_daily(spark.createDataFrame([post("u1", "u1", "old"), post("u3", "u3", "kept"), post(None, None, "kept")], ROUTED_POST), base)
    batch = spark.createDataFrame([post("u1", "other permalink", "new"), post("u2", None, "new")], ROUTED_POST)
    for i in range(3):
        K.upsert_posts(base, batch, f"{base}-staging-{i}")
        assert sorted((r.source_url or "", r.title) for r in K.read_daily(spark, base).collect()) == [("", "kept"), ("u1", "new"), ("u2", "new"), ("u3", "kept")]


def test_boards_backfilled_one_after_the_other_both_stay(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    captures, requests = read_captures(spark, data_dir), read_crawl_requests(spark, data_dir)
    base = new_output_dir(spark, "test-boards")
    both, apart = (C.CrawlOutputs(posts=f"{base}/{n}/posts", rejects=f"{base}/{n}/rejects") for n in ("both", "apart"))
    boards = [r[0] for r in jobs.backfill_board(spark, data_dir).groupBy("crawl_board").count().orderBy(F.desc("count")).limit(2).select("crawl_board").collect()]
    C.backfill_board(requests.where(F.col("board").isin(boards)), captures, both)
    for board in [*boards, boards[0]]:
        C.backfill_board(requests.where(F.col("board") == board), captures, apart)
    assert len(boards) == 2 and keyed(C.read_backfill(spark, apart.posts)) == keyed(C.read_backfill(spark, both.posts))


def test_exported_times_are_as_written_in_any_zone(spark):
    row = ("u", "a", "B", "t", dt.datetime(2020, 3, 8, 2, 30), None, None, "x", None, "u", "i", [], "arch", dt.date(2020, 3, 8))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (doc,) = K.export_json(spark.createDataFrame([row], ROUTED_POST)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert '"@timestamp":"2020-03-08T02:30:00"' in doc.doc


def test_huge_page_ranges_expand_in_blocks(spark):
    request = spark.createDataFrame([("arch", "B", 1, 250_000, dt.datetime(2020, 1, 1)), ("arch", "B", 5, 4, dt.datetime(2020, 1, 1))], CRAWL_REQUESTS)
    latest = spark.createDataFrame([("B", 3)], "board string, latest_page int")
    pages = L.page_frontier(request, latest)
    assert pages.agg(F.count("*"), F.min("page_index"), F.max("page_index")).first()[:] == (250_000, 1, 250_000)


def test_history_of_a_deleted_and_restored_post(spark):
    rows = [capture(1, "M.1", 1), capture(2, "M.1", 2), capture(3, "M.1", 3, comments=2), capture(4, "M.1", 4, status=500),
            capture(5, "M.1", 5, status=404), capture(6, "M.1", 6, status=404), capture(7, "M.1", 7)]
    captures = spark.createDataFrame(rows, CAPTURES)
    found = post_history(captures, post_documents(captures)).orderBy("version").collect()
    assert [(r.version, r.state, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.captures, r.comments) for r in found] == [
        (1, "live", 1, 3, 2, 1), (2, "live", 3, 5, 1, 2), (3, "deleted", 5, 7, 2, None), (4, "live", 7, None, 1, 1)]


def test_counting_posts_shuffles_no_article_or_comment(spark, small_dir):
    plan = jobs.board_daily_activity(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "max_by" in line)
    assert "article" not in aggregate and "push" not in aggregate


def test_jobs_walk_each_page_once(spark, small_dir):
    for job in (jobs.page_manifest, jobs.recrawl_list):
        assert physical(job(spark, small_dir)).count("ArrowEvalPython") == 0  # walked before, and saved


def test_building_a_plan_runs_no_job(spark, small_dir):
    spark.sparkContext.setJobGroup("plan-only", "")
    try:
        C.listing_state(read_captures(spark, small_dir))
        jobs.board_daily_activity(spark, small_dir)
        ran = [i for i in spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not ran


def test_many_copies_of_one_article_pair_up(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words)] * 20 + [" ".join([*words[:-1], "other"])] + [" ".join(f"x{i}" for i in range(60)), "a b", None]
    posts = spark.createDataFrame([(f"u{i:02d}", t) for i, t in enumerate(texts)], "source_url string, article string")
    found = {(r[0], r[1]): round(r[2], 3) for r in near_duplicate_articles(posts).collect()}
    same = {(f"u{i:02d}", f"u{j:02d}"): 1.0 for i in range(20) for j in range(i + 1, 20)}
    assert found == same | {(f"u{i:02d}", "u20"): round(57 / 59, 3) for i in range(20)}


def test_pages_of_a_large_batch_are_walked_a_few_at_a_time():
    page = post_page()  # a made-up page
    walked = html._post_udf.func(iter([pa.array([page, None] * 500)]))
    first = next(walked)
    assert len(first) == html.PAGES_AT_ONCE
    rows = first.to_pylist() + [row for part in walked for row in part.to_pylist()]
    assert len(rows) == 1000 and rows[1] is None
    assert all(row == html.extract_post(page) for row in rows[::2])


def test_signatures_agree_as_often_as_shingle_sets_overlap(spark):
    sets = {"a": range(0, 3000), "b": range(1000, 4000), "c": range(9000, 9001)}
    rows = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "article string, s array<bigint>")
    hashed = rows.select("article", F.transform("s", lambda x: F.xxhash64(x)).alias("shingles"))
    found = {r.article: r.sig for r in signatures(hashed.union(hashed.where("article = 'a'").select(F.lit("d"), "shingles"))).collect()}
    assert {len(sig) for sig in found.values()} == {BANDS * ROWS}
    assert found["a"] == found["d"]
    assert abs(sum(x == y for x, y in zip(found["a"], found["b"])) / (BANDS * ROWS) - 0.5) < 0.15
    assert not set(found["a"]) & set(found["c"])
