"""Keyword store, comment bitmaps and daily sketches against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from metrics import counted
from pyspark.sql import functions as F

from boardlake import jobs
from boardlake.operators import lookup as I
from boardlake.operators import search as S
from boardlake.operators import sketches as Q
from boardlake.session import new_output_dir


DATA_ROOT = os.environ["TEST_DATA_DIR"]
POST = "source_url string, push array<struct<push_tag: string, push_userid: string, push_ip: string>>"


def rows_scanned(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_rare_values_skip_row_groups(spark):
    posts = spark.range(8000).select(F.sha2(F.col("id").cast("string"), 256).alias("author"), "id").repartition(8)
    rare = [posts.where("id = 77").first().author, "x" * 300, None, *(f"nobody{i}" for i in range(25))]
    path = new_output_dir(spark, "test-keyword-store")
    I.write_keyword_store(posts, path, ["author"])
    found = S.keyword_filter(spark.read.parquet(path), "author", rare)
    assert [r.id for r in found.collect()] == [77]
    assert rows_scanned(found) <= 3000  # of 8000: one row group, and few by mistake
    assert S.keyword_filter(posts, "author", [None]).count() == 0


def test_comment_bitmaps_equal_single_comment_matches(spark):
    comments = [("up" if i % 3 else "down", f"u{i % 7}", None if i % 5 else "1.1.1.1") for i in range(200)]
    posts = [("a", comments), ("b", comments[:1]), ("c", []), ("d", None), (None, comments), ("e", [(None, "u0", None)] * 65 + [("down", "u0", None)])]
    path = new_output_dir(spark, "test-comment-index")
    df = spark.createDataFrame(posts, POST)
    I.write_comment_index(df.where("source_url < 'b'"), path)
    I.write_comment_index(df.where("source_url >= 'b'"), path)
    index = I.read_comment_index(spark, path)
    searches = {
        1: {"push_tag": "down", "push_userid": "u0"}, 2: {"push_userid": "u3"}, 3: {"push_tag": "down", "push_userid": None},
        4: {"push_tag": "up", "push_userid": "u1", "push_ip": "1.1.1.1"}, 5: {"push_tag": "sideways"},
    }
    asked = [(i, f, v) for i, s in searches.items() for f, v in s.items()]
    found = I.match_comments(index, spark.createDataFrame(asked + asked[:1], "search_id int, field string, value string")).collect()
    want = {(i, r.source_url, r.matching) for i, s in searches.items() for r in S.nested_match(df.where("source_url is not null"), s).collect()}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {i for i, _, _ in want} == {1, 2, 4}


def test_bitmaps_of_many_posts_are_gathered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(I, "TASK_COMMENTS", 1000)
    gathered, bitmaps = [], I.comment_bitmaps
    monkeypatch.setattr(I, "comment_bitmaps", lambda posts, fields: gathered.append(bitmaps(posts, fields)) or gathered[0])
    posts = [(f"p{i}", [("up", f"u{j}", None) for j in range(50)]) for i in range(400)]
    I.write_comment_index(spark.createDataFrame([*posts, ("q", None), (None, posts[0][1])], POST).coalesce(1), new_output_dir(spark, "test-comment-index"))
    tasks = gathered[0].where("field = 'push_userid'").groupBy(F.spark_partition_id()).agg(F.count("*").alias("comments")).collect()
    assert sum(r.comments for r in tasks) == 20_000
    assert max(r.comments for r in tasks) <= 3000


def test_a_common_value_is_not_gathered_for_every_search(spark):
    posts = spark.createDataFrame([(f"p{i:04d}", [("up", f"u{i % 500}", None)]) for i in range(2000)], POST)
    path = new_output_dir(spark, "test-comment-index")
    I.write_comment_index(posts, path)
    asked = [(i, *condition) for i in range(40) for condition in (("push_userid", f"u{i}"), ("push_tag", "up"))]
    found = I.match_comments(I.read_comment_index(spark, path), spark.createDataFrame(asked, "search_id int, field string, value string"))
    assert max(counted(found, "numOutputRows")) <= 8000  # rows of the index; 40 searches for "up" would give 80,000
    assert found.count() == 160


def test_sketches_count_exactly_or_within_their_bound(spark):
    days = [dt.date(2020, 1, 31), dt.date(2020, 2, 1), dt.date(2020, 2, 2), None]
    names = [f"n{int(i**0.5)}" for i in range(3000)] + [None, "x" * 300]
    posts = spark.createDataFrame([(days[i % 4], n) for i, n in enumerate(names)], "day date, author string")
    kept = [(d, n) for d, n in ((days[i % 4], n) for i, n in enumerate(names)) if d and n and len(n) <= 256]
    halves = [Q.daily_value_sketches(posts.where(F.hash("author") % 2 == i), "author") for i in (0, 1, -1)]
    sketches = halves[0].union(halves[1]).union(halves[2])
    for period, of in ((F.trunc("day", "month"), lambda d: d.replace(day=1)), (F.lit("all"), lambda d: "all")):
        counts = defaultdict(Counter)
        for d, n in kept:
            counts[of(d)][n] += 1
        want = {(p, i, *x) for p, c in counts.items() for i, x in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
        assert {tuple(r) for r in Q.top_values(sketches, period, 5).collect()} == want
    true = Counter(n for _, n in kept)
    small = Q.top_values(Q.daily_value_sketches(posts, "author", 20), F.lit("all"), 5, 20).collect()
    assert all(0 <= r.posts - true[r.value] <= 3.5 / 20 * len(kept) for r in small)
    assert Q.top_values(sketches.limit(0), F.col("day")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_over_the_archive(spark, folder):
    data = os.path.join(DATA_ROOT, folder)
    posts = jobs.consolidated_archive(spark, data).collect()
    months, votes, busiest = defaultdict(Counter), Counter(), Counter()
    for p in posts:
        if p.day and p.author is not None and len(p.author) <= 256:
            months[p.day.replace(day=1)][p.author] += 1
        if p.source_url is not None:
            busiest.update(c.push_userid for c in p.push or [] if c.push_userid is not None)
            votes.update((c.push_userid, c.push_tag, p.source_url) for c in p.push or [] if c.push_tag in ("推", "噓"))
    want = {(m, i, *x) for m, c in months.items() for i, x in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    assert {tuple(r) for r in jobs.monthly_top_authors(spark, data).collect()} == want
    top = {u for u, _ in sorted(busiest.items(), key=lambda x: (-x[1], x[0]))[:20]}
    assert {tuple(r) for r in jobs.commenter_reactions(spark, data).collect()} == {(*k, n) for k, n in votes.items() if k[0] in top}
    newest = sorted((p for p in posts if p.ts), key=lambda p: (p.source_url is not None, p.source_url or ""))
    names = {p.author for p in sorted(newest, key=lambda p: p.ts, reverse=True)[:100]} - {None}
    found = jobs.newest_authors_history(spark, data).collect()
    assert Counter((r.author, r.source_url) for r in found) == Counter(
        (p.author, p.source_url) for p in posts if p.author in names and len(p.author) <= 256
    )
