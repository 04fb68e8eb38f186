"""Learned jobs: held-out accuracy against the majority baseline, and coverage."""

import pytest
from pyspark.sql import functions as F

from boardlake import jobs


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def accuracy_and_baseline(df, truth, guess):
    n = df.count()
    acc = df.where(F.col(truth) == F.col(guess)).count() / n
    majority = df.groupBy(truth).count().agg(F.max("count")).first()[0] / n
    return acc, majority


def test_comment_tags_at_least_majority(spark, data_dir):
    got = jobs.comment_tag_classifier(spark, data_dir)
    acc, majority = accuracy_and_baseline(got, "push_tag", "predicted_tag")
    assert acc >= majority - 0.02


def test_board_suggestions_cover_held_out_posts(spark, data_dir):
    got = jobs.post_board_classifier(spark, data_dir)
    posts = jobs.posts(spark, data_dir).where(F.col("board").isNotNull())
    # About one post in five is held out, each once.
    assert 0.1 * posts.count() <= got.count() <= 0.3 * posts.count()
    assert got.select("source_url").distinct().count() == got.count()
    trained = {r.board for r in posts.select("board").distinct().collect()}
    assert {r.predicted_board for r in got.collect()} <= trained


def test_every_post_gets_one_topic(spark, data_dir):
    got = jobs.article_topic_clusters(spark, data_dir)
    posts = jobs.posts(spark, data_dir)
    assert got.count() == posts.count() == got.select("source_url").distinct().count()
    topics = {r.topic for r in got.select("topic").distinct().collect()}
    assert len(topics) >= 2 and all(0 <= t < 8 for t in topics)
