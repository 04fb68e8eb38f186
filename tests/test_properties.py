"""Laws that tie the jobs together, checked on the smallest archive."""


import pytest

from boardlake import jobs
from boardlake.operators import analytics as N
from boardlake.operators import store as K
from boardlake.schema import POST_FIELDS, ROUTED_FIELDS
from boardlake.session import new_output_dir
from boardlake.sources.tables import read_captures


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def as_key(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def posts(spark, small_dir):
    return jobs.posts(spark, small_dir).checkpoint(eager=True)


def test_nest_undoes_flatten(spark, posts):
    nested = N.nest_comments(posts, N.flatten_comments(posts))
    assert as_key(nested, ["source_url", "push"]) == as_key(posts, ["source_url", "push"])


def test_append_twice_doubles_and_upsert_twice_does_not(spark, posts):
    path = new_output_dir(spark, "test-store")
    routed = K.route(posts, "arch").select(*ROUTED_FIELDS)
    K.write_daily(routed, path)
    once = K.read_daily(spark, path).count()
    K.write_daily(routed, path)
    assert K.read_daily(spark, path).count() == 2 * once == 2 * posts.count()
    up = new_output_dir(spark, "test-upsert")
    K.write_daily(routed, up)
    K.upsert_posts(up, routed, up + "-staging-1")
    K.upsert_posts(up, routed, up + "-staging-2")
    assert as_key(K.read_daily(spark, up), ["source_url", "day"]) == as_key(routed, ["source_url", "day"])


def test_scheduled_and_streaming_ingest_equal_the_post_table(spark, small_dir, posts):
    want = as_key(posts, POST_FIELDS)
    assert as_key(jobs.incremental_ingest(spark, small_dir), POST_FIELDS) == want
    assert as_key(jobs.continuous_ingest(spark, small_dir), POST_FIELDS) == want


def test_streaming_counts_equal_batch_counts(spark, small_dir, posts):
    got = jobs.streaming_board_counts(spark, small_dir)
    cols = ["board", "day", "posts", "comments"]
    assert as_key(got, cols) == as_key(N.board_daily_activity(posts), cols)


def test_entry_accounting_law(spark, small_dir):
    acc = jobs.entry_accounting(spark, small_dir).collect()
    assert acc and all(r.followed == r.accepted + r.rejected for r in acc)


def test_foreign_pages_reject_without_failing(spark, small_dir):
    got = jobs.reject_foreign_pages(spark, small_dir).collect()
    assert got and all(not r.accepted for r in got)
    assert {r.reason for r in got} <= {"short_header", "not_fetched"}


def test_partition_count_does_not_change_results(spark, small_dir):
    caps = read_captures(spark, small_dir)
    from boardlake.operators.posts import current_posts

    a = as_key(current_posts(caps), POST_FIELDS)
    b = as_key(current_posts(caps.repartition(7)), POST_FIELDS)
    assert a == b
