"""Filters and full-text search over the post table.

Exact-value (keyword) filters, time ranges that also bound the day partition
column, token matching (any / all / phrase), nested versus flattened comment
conditions, an inverted index (term postings) and BM25 ranking.

Ranking runs on the inverted index: query terms are semi-joined to the exploded
field tokens, so only postings of query terms are aggregated and scored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlake.functions.text import tokens, zoneless
from boardlake.operators.analytics import KEYWORD_LIMIT

# BM25 parameters of the store's default similarity.
BM25_K1 = 1.2
BM25_B = 0.75
# Longer lists reach the Parquet reader only as their smallest and largest value
# (spark.sql.parquet.pushdown.inFilterThreshold).
PUSHED_VALUES = 10
# Fields a saved search may name; push_content searches all comments of a post.
SEARCH_FIELDS = ("title", "article", "author", "push_content")


def keyword_filter(posts: DataFrame, field: str, values: Sequence[str]) -> DataFrame:
    """Posts whose keyword field equals one of values exactly (too-long values never match).

    The values are compared in groups that Spark hands to the Parquet reader, which
    then skips row groups by their dictionaries and Bloom filters.
    """
    usable = sorted({v for v in values if v is not None and len(v) <= KEYWORD_LIMIT})
    groups = [usable[at : at + PUSHED_VALUES] for at in range(0, len(usable), PUSHED_VALUES)]
    return posts.where(reduce(or_, [F.col(field).isin(g) for g in groups], F.lit(False)))


def time_range(posts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Posts with start <= ts < end; the implied day bounds let a day-partitioned store prune."""
    lo, hi = zoneless(start), zoneless(end)
    day_bounds = (F.col("day") >= F.lit(start.date())) & (F.col("day") <= F.lit(end.date()))
    return posts.where(day_bounds & (F.col("ts") >= lo) & (F.col("ts") < hi))


def field_text(field: str) -> Column:
    """The searchable text of a field; push_content joins all comment contents."""
    if field == "push_content":
        return F.array_join(F.col("push.push_content"), " ")
    return F.col(field)


def phrase_contains(toks: Column, q: Column) -> Column:
    """The token sequence q occurs contiguously in toks (tokens hold no spaces)."""
    padded = F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" "))
    return padded.contains(F.concat(F.lit(" "), F.array_join(q, " "), F.lit(" ")))


def token_match(toks: Column, q: Column, mode: str | Column) -> Column:
    """any / all / phrase match of query tokens q in field tokens toks; empty q never matches."""
    some = F.size(q) > 0
    any_ = F.arrays_overlap(toks, q)
    all_ = F.size(F.array_except(q, toks)) == 0
    phrase = phrase_contains(toks, q)
    if isinstance(mode, str):
        chosen = {"any": any_, "all": all_, "phrase": phrase}[mode]
        return some & F.coalesce(chosen, F.lit(False))
    return some & F.coalesce(
        F.when(mode == "any", any_).when(mode == "all", all_).when(mode == "phrase", phrase),
        F.lit(False),
    )


def text_match(posts: DataFrame, field: str, query: str, mode: str) -> DataFrame:
    q = tokens(F.lit(query))
    return posts.where(token_match(tokens(field_text(field)), q, mode))


def nested_match(posts: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Posts where one single comment meets every condition; matching = such comments."""

    def meets(c: Column) -> Column:
        out = F.lit(True)
        for f, v in conditions.items():
            out = out & (c[f] == F.lit(v))
        return F.coalesce(out, F.lit(False))

    matching = F.size(F.filter("push", meets)).cast("bigint")
    return posts.select("source_url", matching.alias("matching")).where(F.col("matching") > 0)


def flattened_match(posts: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Posts where each condition is met by some comment, possibly a different one."""

    def some_comment(f: str, v: str) -> Column:
        return F.exists("push", lambda c: F.coalesce(c[f] == F.lit(v), F.lit(False)))

    cond = F.lit(True)
    for f, v in conditions.items():
        cond = cond & some_comment(f, v)
    return posts.where(cond)


def term_postings(posts: DataFrame, field: str = "article") -> DataFrame:
    """Inverted index of a field: tf per (term, post), df per term, dl per post.

    df comes from a grouped count joined back on term; a very common term is a
    skewed join key, which AQE's skew-join handling splits.
    """
    toks = posts.select("source_url", tokens(field_text(field)).alias("toks"))
    occ = toks.select("source_url", F.size("toks").cast("bigint").alias("dl"), F.explode("toks").alias("term"))
    tf = occ.groupBy("term", "source_url", "dl").agg(F.count("*").alias("tf"))
    df = tf.groupBy("term").agg(F.count("*").alias("df"))
    return tf.join(df, "term").select("term", "source_url", "tf", "df", "dl")


def _field_tokens(posts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Long format (field, source_url, toks, dl): one row per post and searchable field."""
    parts = [
        posts.select(F.lit(f).alias("field"), "source_url", tokens(field_text(f)).alias("toks"))
        for f in fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("dl", F.size("toks"))


def bm25_search(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Top-k posts per search by BM25 over the search's field.

    searches: (search_id, field, query, mode, k).  Statistics (N, df, avgdl)
    are exact over all posts.  Returns (search_id, rank, source_url, score).
    """
    q = (
        searches.where(F.col("field").isin(*SEARCH_FIELDS) & F.col("query").isNotNull())
        .select("search_id", "field", "mode", "k", tokens(F.col("query")).alias("qtoks"))
        .where(F.size("qtoks") > 0)
        .withColumn("qterms", F.array_distinct("qtoks"))
    )
    fields = [r[0] for r in q.select("field").distinct().collect()]
    if not fields:
        return posts.sparkSession.createDataFrame(
            [], "search_id bigint, rank int, source_url string, score double"
        )
    ft = _field_tokens(posts, fields)
    n_posts = posts.select(F.count("*")).scalar()
    avgdl = ft.groupBy("field").agg(F.avg("dl").alias("avgdl"))
    qterms = q.select("field", F.explode("qterms").alias("term")).distinct()
    occ = ft.select("field", "source_url", "dl", F.explode("toks").alias("term"))
    hits = occ.join(qterms, ["field", "term"], "left_semi")
    tf = hits.groupBy("field", "term", "source_url", "dl").agg(F.count("*").alias("tf"))
    df = tf.groupBy("field", "term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (n_posts - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("dl") / F.col("avgdl"))
    term_score = idf * F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + norm)
    scored = tf.join(df, ["field", "term"]).join(avgdl, "field").select(
        "field", "term", "source_url", term_score.alias("s")
    )
    per_search = (
        q.select("search_id", "field", F.explode("qterms").alias("term"))
        .join(scored, ["field", "term"])
        .groupBy("search_id", "source_url")
        .agg(F.sum("s").alias("score"), F.count("*").alias("matched"))
    )
    cand = per_search.join(q.select("search_id", "field", "mode", "k", "qtoks", "qterms"), "search_id")
    simple = cand.where(
        (F.col("mode") == "any")
        | ((F.col("mode") == "all") & (F.col("matched") == F.size("qterms")))
    )
    phrase_cand = cand.where((F.col("mode") == "phrase") & (F.col("matched") == F.size("qterms")))
    phrase = phrase_cand.join(ft.select("field", "source_url", "toks"), ["field", "source_url"]).where(
        phrase_contains(F.col("toks"), F.col("qtoks"))
    )
    cols = ["search_id", "source_url", "score", "k"]
    matched = simple.select(*cols).unionByName(phrase.select(*cols))
    # A literal bound (the largest k of any search) lets Spark keep only that
    # many rows per search in each task before the shuffle, so a search that
    # matches most posts never sorts them all in one task; each search's own
    # k is applied after.
    k_max = q.agg(F.max("k")).first()[0] or 0
    w = Window.partitionBy("search_id").orderBy(F.desc(F.round("score", 9)), F.asc("source_url"))
    return (
        matched.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k_max))
        .where(F.col("rank") <= F.col("k"))
        .select("search_id", F.col("rank").cast("int"), "source_url", "score")
    )


def ranked_search(posts: DataFrame, query: str, k: int = 10, field: str = "title") -> DataFrame:
    """Top-k posts for one query by BM25 over one field (posts with score > 0)."""
    spark = posts.sparkSession
    one = spark.createDataFrame(
        [(0, field, query, "any", k)], "search_id bigint, field string, query string, mode string, k int"
    )
    return bm25_search(posts, one).select("rank", "source_url", "score")
