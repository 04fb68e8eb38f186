import datetime as dt

import pytest
from pyspark.sql import functions as F

from boardlake.functions.text import parse_ctime
from boardlake.operators import posts as P
from boardlake.schema import CAPTURES

from pages import SITE, post_page

NOW = dt.datetime(2020, 1, 2, 3, 4, 5)


def captures(spark, pages):
    rows = [(i, url, "Demo", NOW, 200, html) for i, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, CAPTURES)


def one(spark, html, url=SITE + "/bbs/Demo/M.1.A.html"):
    return captures(spark, [(url, html)])


def test_document_fields_follow_the_quirks(spark):
    doc = P.post_documents(one(spark, post_page())).first()
    assert doc.author == "u1 (小明)" and doc.board == "Demo" and doc.title == "[問卦] 甲"
    assert doc.ts == dt.datetime(2019, 12, 31, 23, 58, 9)
    # Pairs of spaces are deleted, lines run together, nested span text is left out.
    assert doc.article == "第一行ab c &尾聲--"
    # An unanchored dotted quad inside a longer digit run.
    assert doc.ip == "234.5.6.789"
    assert doc.url == "https://forum.example/bbs/Demo/M.1.A.html" and doc.id == "M.1.A"
    (c,) = doc.push
    assert (c.push_tag, c.push_userid, c.push_content) == ("推", "u2", "重點好用")
    assert (c.push_ip, c.push_datetime) == ("198.51.100.7", "01/01 00:02")


def test_quoted_link_wins_and_gives_null_id(spark):
    quoted = '<span class="f2">引述 <a href="https://elsewhere.example/x">x</a></span>'
    html = post_page(origin=quoted + '<span class="f2">※ 發信站: demo, 來自: 10.0.0.1\n</span>')
    doc = P.post_documents(one(spark, html)).first()
    assert doc.url == "https://elsewhere.example/x" and doc.id is None


@pytest.mark.parametrize(
    "html, reason",
    [
        ("<html><body>404 not found</body></html>", "short_header"),
        (post_page(header=(("作者", "a"), ("看板", "b"), ("標題", "c"))), "short_header"),
        (post_page(header=(("作者", "a"), ("看板", "b"), ("標題", "c"), ("日期", "d"))), "unknown_tag"),
        (post_page(header=(("作者", "a"), ("看板", "b"), ("標題", "c"), ("時間", "Tue Dec 31 23:58:09 2019 "))), "bad_timestamp"),
        (post_page(origin=""), "no_origin"),
        (post_page(comments=('<div class="push"><span class="push-tag">推</span></div>',)), "bad_comment"),
        (post_page(header=(("作者", "a"), ("看板", "b"), ("標題", "c"), ("站內", "d"))), "no_timestamp"),
    ],
)
def test_reject_rules_in_order(spark, html, reason):
    got = P.post_rejects(one(spark, html)).collect()
    assert [r.reason for r in got] == [reason]


def test_origin_span_with_child_element_is_not_an_origin(spark):
    html = post_page(origin='<span class="f2">※ 發信站: <b>demo</b> 10.0.0.1</span>')
    row = P.post_origin_ip(one(spark, html)).first()
    assert row.has_origin is False and row.ip is None


def test_only_post_urls_are_post_pages(spark):
    df = captures(
        spark,
        [
            (SITE + "/bbs/Demo/M.1.A.html", post_page()),
            (SITE + "/bbs/Demo/index3.html", post_page()),
            (SITE + "/bbs/Demo/M.2.A.html?x=1", post_page()),
            (SITE + "/about/faq.html", post_page()),
        ],
    )
    assert P.post_body(df).count() == 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Tue Dec 31 23:58:09 2019", dt.datetime(2019, 12, 31, 23, 58, 9)),
        ("Mon Jul  1 17:35:00 2019", dt.datetime(2019, 7, 1, 17, 35)),
        ("wed JAN 1 0:0:0 2020", dt.datetime(2020, 1, 1)),
        ("Tue Dec ３１ 23:58:09 ２０１９", dt.datetime(2019, 12, 31, 23, 58, 9)),
        ("Sun Feb 30 10:00:00 2020", None),
        ("Sun Feb 20 10:00:60 2020", None),
        ("Sun Feb 20 24:00:00 2020", None),
        ("Sun Feb 20 10:00:00 2020 ", None),
        (" Sun Feb 20 10:00:00 2020", None),
        ("Sun Feb 20 10:00:00", None),
        (None, None),
    ],
)
def test_header_time_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_ctime(F.col("t"))).first()[0]
    assert got == expected


def test_current_posts_ignore_later_rejected_capture(spark):
    url = SITE + "/bbs/Demo/M.1.A.html"
    rows = [
        (1, url, "Demo", dt.datetime(2020, 1, 1), 200, post_page()),
        (2, url, "Demo", dt.datetime(2020, 2, 1), 404, "<html>gone</html>"),
        (3, url, "Demo", dt.datetime(2020, 1, 1), 200, post_page(comments=())),
    ]
    cur = P.current_posts(spark.createDataFrame(rows, CAPTURES)).collect()
    # capture 3 ties capture 1 on time and wins on the larger id; 2 is rejected.
    assert [(r.capture_id, len(r.push)) for r in cur] == [(3, 0)]


def test_zoneless_helpers_ignore_session_and_process_zones(spark):
    from boardlake.functions.text import truncate_ntz, zoneless

    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on a day the New York clock skips 02:00-03:00.
        df = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 30),)], "ts timestamp_ntz")
        row = df.select(
            truncate_ntz(F.col("ts"), "hour").alias("h"),
            truncate_ntz(F.col("ts"), "month").alias("m"),
            zoneless(dt.datetime(2019, 12, 24)).alias("z"),
        ).first()
        assert row.h == dt.datetime(2020, 3, 8, 2, 0)
        assert row.m == dt.datetime(2020, 3, 1)
        assert row.z == dt.datetime(2019, 12, 24)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_description_keeps_nested_text_and_cuts_at_the_link_line(spark):
    from boardlake.operators.description import post_description

    url = SITE + "/bbs/Demo/M.1.A.html"
    link = f'<span class="f2">※ 文章網址: <a href="{url}">{url}</a>\n</span>'
    row = post_description(one(spark, post_page(link=link))).first()
    assert (row.author, row.title) == ("u1 (小明)", "[問卦] 甲")
    assert row.description == (
        "\n第一行\na  b   c &\n: quoted\n　尾聲\n\n--\n※ 發信站: demo, 來自: 1234.5.6.7890\n"
    )
    # No footer line holds the page's own URL: no row.
    other = one(spark, post_page(link=link), url=SITE + "/bbs/Demo/M.9.A.html")
    assert post_description(other).count() == 0


@pytest.mark.parametrize(
    "ts, text, expected",
    [
        (dt.datetime(2019, 12, 31, 23, 58), "01/01 00:02", dt.datetime(2020, 1, 1, 0, 2)),
        (dt.datetime(2019, 12, 31, 23, 58), "12/31 23:59", dt.datetime(2019, 12, 31, 23, 59)),
        (dt.datetime(2019, 3, 1, 10, 0), "02/29 10:00", dt.datetime(2020, 2, 29, 10, 0)),
        (dt.datetime(2020, 3, 1, 10, 0), "02/29 10:00", None),
        (dt.datetime(2020, 1, 1), "02/30 10:00", None),
        (dt.datetime(2020, 1, 1), "01/02 24:00", None),
        (dt.datetime(2020, 1, 1), "01/02 10:60", None),
        (None, "01/02 10:00", None),
        (dt.datetime(2020, 1, 1), None, None),
    ],
)
def test_comment_timestamps(spark, ts, text, expected):
    from boardlake.operators.analytics import comment_timestamp

    df = spark.createDataFrame([(ts, text)], "ts timestamp_ntz, t string")
    assert df.select(comment_timestamp(F.col("t"), F.col("ts"))).first()[0] == expected
