"""The stored search index against ranked searches over the posts themselves."""

import random
import re

import pytest
from metrics import counted
from pyspark.sql import functions as F

from boardlake import jobs
from boardlake.operators.search import bm25_search
from boardlake.operators.search_index import SearchIndex
from boardlake.session import new_output_dir
from boardlake.sources.tables import read_saved_searches


SEARCHES = "search_id bigint, field string, query string, mode string, k int"
POSTS = "source_url string, title string, article string, author string, push array<struct<push_content: string>>"


def rounded(rows):
    return sorted((r.search_id, r.rank, r.source_url, round(r.score, 8)) for r in rows.collect())


def made_up_posts(spark, n, seed=1):
    """Posts of random words, some of which are common, and repeated texts, which tie."""
    rng = random.Random(seed)

    def text(longest):
        return " ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(longest)))

    rows = []
    for i in range(n):
        title = rng.choice(rows)[1] if rows and rng.random() < 0.3 else text(30)
        rows.append((f"u{i:05d}", title, rng.choice([None, text(60)]), "A. 甲乙", [(text(5),), (None,)] if i % 3 else None))
    return spark.createDataFrame(rows, POSTS)


ASKED = [
    (1, "title", "w1 w2", "any", 5), (2, "title", "w1 w2 w1", "phrase", 7), (3, "article", "W3 w4", "all", 4), (4, "push_content", "w1", "any", 3),
    (5, "title", "", "any", 5), (6, "title", None, "all", 5), (7, "body", "w1", "any", 5), (8, "title", "w1", "none", 5), (9, "title", "w1", "any", 0),
    (10, "author", "甲乙", "phrase", 6), (11, "title", "w1 nowhere", "any", 2), (12, "title", "w1 nowhere", "all", 2), (13, "title", "w59 w58 w57", "any", 1),
]


def test_index_ranks_as_a_search_over_the_posts(spark):
    posts, searches = made_up_posts(spark, 1500), spark.createDataFrame(ASKED, SEARCHES)
    index = SearchIndex(spark, new_output_dir(spark, "test-index"))
    index.add(posts)
    valid = searches.where("mode != 'none'")
    assert rounded(index.search(searches)) == rounded(bm25_search(posts, valid))


def test_search_opens_only_blocks_that_can_reach_its_last_rank(spark):
    posts = made_up_posts(spark, 3000, 2)
    searches = spark.createDataFrame([(1, "title", "w1 w50", "any", 5)], SEARCHES)
    index = SearchIndex(spark, new_output_dir(spark, "test-index"), ["title"])
    index.add(posts)
    _, blocks = index.bounds(searches)
    _, _, left = index.chosen(searches)
    assert left.count() + 4 < blocks.count() / 2
    assert rounded(index.search(searches)) == rounded(bm25_search(posts, searches))


def test_postings_of_other_terms_are_not_shuffled(spark):
    index = SearchIndex(spark, new_output_dir(spark, "test-index"), ["title"])
    index.add(made_up_posts(spark, 3000, 4))
    terms, blocks = index.bounds(spark.createDataFrame([(1, "title", "w50", "any", 5)], SEARCHES))
    held = index.postings().where("term = 'w50'").count()
    assert held < index.postings().count() / 10
    assert sum(counted(index.matches(terms, blocks).select("doc"), "shuffleRecordsWritten")) < 10 * held + 500


def test_batches_add_up_and_a_repeated_one_changes_nothing(spark):
    posts, searches = made_up_posts(spark, 900, 3), spark.createDataFrame(ASKED, SEARCHES).where("mode != 'none'")
    parts = [posts.where(F.substring("source_url", -1, 1).isin(*digits)) for digits in ("012", "3456", "789")]
    index = SearchIndex(spark, new_output_dir(spark, "test-index"))
    for batch in (0, 1, 1, 2):
        index.add(parts[batch], batch)
    assert rounded(index.search(searches)) == rounded(bm25_search(posts, searches))
    # What a batch brought, by the statistics of that time.
    so_far = parts[0].unionByName(parts[1])
    every = bm25_search(so_far, searches.withColumn("k", F.lit(10_000)))
    new = {(r.search_id, r.source_url): round(r.score, 8) for r in every.collect() if r.source_url[-1] in "3456"}
    wanted = {r.search_id: r.k for r in searches.collect()}
    want = []
    for search, k in wanted.items():
        mine = sorted((-score, url) for (s, url), score in new.items() if s == search)
        want += [(search, rank, url, -score) for rank, (score, url) in enumerate(mine[:k], 1)]
    assert rounded(index.search(searches, 1)) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_searches_over_the_archive(spark, small_dir, folder):
    data_dir = small_dir.replace("sf0.001", folder)
    posts = jobs.posts_once(spark, data_dir)
    index = SearchIndex(spark, new_output_dir(spark, "test-index"))
    index.add(posts)
    searches = read_saved_searches(spark, data_dir)
    assert rounded(index.search(searches)) == rounded(bm25_search(posts, searches))


def test_a_search_of_one_batch_opens_no_postings_of_earlier_ones(spark):
    index = SearchIndex(spark, new_output_dir(spark, "test-index"), ["title"])
    posts = made_up_posts(spark, 60)
    for batch, half in enumerate(posts.randomSplit([0.5, 0.5], seed=3), 1):
        index.add(half, batch)
    terms, blocks = index.bounds(spark.createDataFrame(ASKED, SEARCHES), 2)
    plan = index.matches(terms, blocks, 2)._jdf.queryExecution().executedPlan().toString()
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line and "postings:array" in line]
    assert re.search(r"PartitionFilters: \[[^]]*\(batch#\d+L? = 2\)", scan)
