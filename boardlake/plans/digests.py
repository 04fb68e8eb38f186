"""Digests of saved searches: the best new posts after every crawl run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.operators.search_index import FOUND, SearchIndex
from boardlake.plans.crawl import CrawlOutputs, ingest_range
from boardlake.sources.captures import SITE


def crawl_with_digests(
    requests: DataFrame, captures: DataFrame, searches: DataFrame, out: CrawlOutputs, index: SearchIndex, site: str = SITE
) -> DataFrame:
    """Run each calendar month's requests in turn, and answer every saved search after each run.

    Runs add their posts to the store at out and, if no earlier run brought them, to
    the index, under the run's month.  A digest holds the k best matches among the
    posts that its run brought, by the statistics of all posts known by then, so no
    search reports a post twice and later runs change no earlier digest.  A run that
    was stopped is indexed again in the same place.
    """
    requests = requests.withColumn("month", F.trunc("submitted_at", "month"))
    digests = [requests.sparkSession.createDataFrame([], f"month date, {FOUND}")]
    for (month,) in requests.select("month").distinct().orderBy("month").collect():
        run = ingest_range(requests.where(F.col("month") == F.lit(month)).drop("month"), captures, out, site=site)
        batch = month.year * 100 + month.month
        known = index.posts(batch - 1).select("source_url")
        index.add(run.dropDuplicates(["source_url"]).join(known, "source_url", "left_anti"), batch)
        digests.append(index.search(searches, batch).select(F.lit(month).alias("month"), "*"))
    return reduce(DataFrame.unionByName, digests)
