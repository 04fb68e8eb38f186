import datetime as dt

from boardlake.operators import listings as L
from boardlake.plans import crawl as C
from boardlake.schema import CAPTURES, CRAWL_REQUESTS
from boardlake.session import new_output_dir
from boardlake.sources.captures import bucket_fetches

from pages import SITE, listing_page, post_page

T = dt.datetime(2020, 3, 1)


def caps(spark, pages):
    return spark.createDataFrame(
        [(i, u, "Demo", T + dt.timedelta(minutes=i), 200, h) for i, (u, h) in enumerate(pages)], CAPTURES
    )


def test_latest_page_and_entries(spark):
    df = caps(spark, [(SITE + "/bbs/Demo/index.html", listing_page())])
    assert [tuple(r) for r in L.latest_page(df).collect()] == [("Demo", 42)]
    ranked = L.newest_first(L.judged_listings(L.listing_fragment_table(df))).orderBy("rank").collect()
    assert [(r.pos, r.rank, r.title, r.id) for r in ranked] == [
        (2, 1, "乙 & 丙", None),
        (0, 2, "[問卦] 甲", "M.1.A"),
    ]
    cross = L.cross_board_links(L.newest_first(L.judged_listings(L.listing_fragment_table(df)))).collect()
    assert [(r.pos, r.link_board) for r in cross] == [(2, "Other")]


def test_first_page_has_no_latest_page(spark):
    df = caps(spark, [(SITE + "/bbs/Demo/index.html", listing_page(prev=None))])
    assert [tuple(r) for r in L.latest_page(df).collect()] == [("Demo", None)]


def test_whole_page_rejects(spark):
    no_date = listing_page(entries=[('<a href="/bbs/Demo/M.1.A.html">x</a>', "1/1")]).replace(
        '<div class="date">1/1</div>', ""
    )
    no_title = listing_page(entries=[("x", "1/1")]).replace('<div class="title"> x </div>', "")
    df = caps(spark, [(SITE + "/bbs/Demo/index1.html", no_date), (SITE + "/bbs/Demo/index2.html", no_title)])
    got = {r.url: r.reason for r in L.listing_rejects(L.judged_listings(L.listing_fragment_table(df))).collect()}
    assert got == {SITE + "/bbs/Demo/index1.html": "no_date", SITE + "/bbs/Demo/index2.html": "no_title"}


def test_every_followed_entry_is_accounted_for(spark):
    pages = [
        (SITE + "/bbs/Demo/index.html", listing_page(prev=1)),
        (SITE + "/bbs/Demo/index1.html", listing_page(prev=None)),
        (SITE + "/bbs/Demo/M.1.A.html", post_page()),
        (SITE + "/bbs/Other/M.3.A.html", "<html>error</html>"),
    ]
    df = caps(spark, pages)
    req = spark.createDataFrame(
        [("arch", "Demo", 1, None, T), ("arch", "Demo", 1, None, T), ("arch", "Nope", 0, 0, T)], CRAWL_REQUESTS
    )
    latest = L.latest_page(df)
    outcomes, listing_rejects, _ = C.crawl_outcomes(C.page_rows(req, latest), df)
    rows = outcomes.collect()
    # Two identical requests, one page each, two surviving entries per page.
    assert len(rows) == 4
    assert sorted(r.reason or "ok" for r in rows) == ["ok", "ok", "short_header", "short_header"]
    assert C.accepted_posts(outcomes).count() == 2
    acc = C.entry_accounting(req, df).collect()
    assert all(r.followed == r.accepted + r.rejected for r in acc)
    rej = C.request_rejects(req, latest).collect()
    assert [(r.board, r.reason) for r in rej] == [("Nope", "no_latest_page")]


def test_another_site_base(spark):
    mirror = "https://mirror.example/forum"
    df = spark.createDataFrame(
        [
            (1, mirror + "/bbs/Demo/index.html", "Demo", T, 200, listing_page(prev=1)),
            (2, mirror + "/bbs/Demo/index1.html", "Demo", T, 200, listing_page(prev=None)),
            (3, mirror + "/bbs/Demo/M.1.A.html", "Demo", T, 200, post_page()),
            (4, SITE + "/bbs/Demo/index.html", "Demo", T, 200, listing_page(prev=5)),
        ],
        CAPTURES,
    )
    assert [tuple(r) for r in L.latest_page(df, site=mirror).collect()] == [("Demo", 2)]
    req = spark.createDataFrame([("arch", "Demo", 1, None, T)], CRAWL_REQUESTS)
    latest = L.latest_page(df, site=mirror)
    outcomes, _, _ = C.crawl_outcomes(C.page_rows(req, latest, site=mirror), df, site=mirror)
    got = sorted((r.post_url, r.reason) for r in outcomes.collect())
    assert got == [
        (mirror + "/bbs/Demo/M.1.A.html", None),
        (mirror + "/bbs/Other/M.3.A.html", "not_fetched"),
    ]


def test_latest_page_beyond_the_largest_number_is_unknown(spark):
    df = caps(spark, [(SITE + "/bbs/Demo/index.html", listing_page(prev=2147483647))])
    assert [tuple(r) for r in L.latest_page(df).collect()] == [("Demo", None)]


def test_entries_and_what_is_dropped_from_them(spark):
    df = caps(spark, [(SITE + "/bbs/Demo/index7.html", listing_page())])
    entries = L.listing_entries(L.listing_fragment_table(df))
    assert [tuple(r)[1:] for r in entries.orderBy("pos").collect()] == [
        ("Demo", 7, 0, "[問卦] 甲", "/bbs/Demo/M.1.A.html", "12/31"), ("Demo", 7, 1, "(本文已被刪除)", None, "12/31"),
        ("Demo", 7, 2, "乙 & 丙", "/bbs/Other/M.3.A.html", "1/01"), ("Demo", 7, 3, "Re: 看到公告了", "/bbs/Demo/M.4.A.html", "1/01"),
        ("Demo", 7, 4, "[協尋] 貓", "/bbs/Demo/M.5.A.html", "1/01"),
    ]
    assert {r.pos for r in L.drop_notices(entries).collect()} == {0, 1, 2}
    assert {r.pos for r in L.drop_deleted(entries).collect()} == {0, 2, 3, 4}


def test_frontier_pages_and_links_get_their_current_capture(spark):
    index, post = SITE + "/bbs/Demo/index1.html", SITE + "/bbs/Demo/M.1.A.html"
    df = caps(spark, [(index, listing_page()), (index, listing_page()), (index, None), (post, "old"), (post, "new"), (SITE + "/bbs/Other/M.3.A.html", None)])
    frontier = spark.createDataFrame([("arch", "Demo", n, f"{SITE}/bbs/Demo/index{n}.html") for n in (1, 2)], "root string, board string, page_index int, url string")
    assert sorted((r.page_index, r.capture_id, r.found) for r in L.resolve_listings(frontier, df).collect()) == [(1, 1, True), (2, None, False)]

    ranked = L.newest_first(L.judged_listings(L.listing_fragment_table(df.where("capture_id = 1"))))
    fetches = bucket_fetches(df, new_output_dir(spark, "test-fetches"), 4)
    for source in (df, fetches):
        found = L.follow_links(ranked, source)
        assert {r.post_url: r.capture_id for r in found.collect()} == {post: 4, SITE + "/bbs/Other/M.3.A.html": None}


def test_links_join_stored_fetches_without_shuffling_them(spark):
    df = caps(spark, [(f"{SITE}/bbs/Demo/M.{n}.A.html", "x") for n in range(50)])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fetches = bucket_fetches(df, new_output_dir(spark, "test-fetches"), buckets)
    ranked = spark.createDataFrame([(f"/bbs/Demo/M.{n}.A.html",) for n in range(9)], "link string").hint("merge")
    plan = L.follow_links(ranked, fetches)._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("Scan parquet")
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert "Exchange" not in plan[plan.rindex("SortMergeJoin", 0, scan) : scan].split("LocalTableScan")[-1].split("Scan ExistingRDD")[-1]
