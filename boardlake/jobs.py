"""Named jobs over an archive folder: each takes (spark, data_dir) and returns a DataFrame.

data_dir holds the archive's tables as Parquet (captures, crawl_requests,
doc_exports, saved_searches, pages).  Jobs that write (stores, indexes, crawl
outputs) write under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boardlake.operators import accounts as A
from boardlake.operators import analytics as N
from boardlake.operators import archive as R
from boardlake.operators import audience as U
from boardlake.operators import forecast as E
from boardlake.operators import history as H
from boardlake.operators import listings as L
from boardlake.operators import lookup as I
from boardlake.operators import posts as P
from boardlake.operators import search as S
from boardlake.operators import sketches as Q
from boardlake.operators import store as K
from boardlake.operators import trends as T
from boardlake.operators.search_index import SearchIndex
from boardlake.operators.topk import top_k
from boardlake.plans import crawl as C
from boardlake.plans.digests import crawl_with_digests
from boardlake.schema import COMMENT_FIELDS, POST_FIELDS, ROUTED_FIELDS, SAVED_SEARCHES
from boardlake.session import materialize, new_output_dir, shared_dir
from boardlake.sources import captures as CAP
from boardlake.sources.tables import (
    read_captures,
    read_crawl_requests,
    read_doc_exports,
    read_pages,
    read_saved_searches,
    table_path,
)

# The store root that crawl output and the post table are routed under.
DEFAULT_ROOT = "arch"


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table: latest accepted extraction per post URL, and its number of comments.

    Columns that a job does not use are pruned before the shuffle.
    """
    return P.post_table(read_captures(spark, data_dir))


def posts_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of the post table (all by default), materialized once in the shared folder.

    The page walk is a nondeterministic UDF, so Spark never reuses its
    exchanges across branches of one plan; jobs that read the post table in
    several branches (self-joins, scalar statistics, index + scores) use this
    so every page is walked once.
    """
    return posts(spark, data_dir).select(*(columns or ["*"])).checkpoint(eager=True)


ACCOUNT_COLUMNS = ("source_url", "author", "board", "ip", "push")


# ---------------------------------------------------------------------------
# Captures and post extraction


def classify_captures(spark, data_dir):
    return CAP.classify_captures(read_captures(spark, data_dir))


def latest_capture_per_url(spark, data_dir):
    return CAP.latest_capture_per_url(read_captures(spark, data_dir))


def post_header(spark, data_dir):
    return P.post_header(read_captures(spark, data_dir))


def post_timestamp(spark, data_dir):
    return P.post_timestamp(read_captures(spark, data_dir))


def post_body(spark, data_dir):
    return P.post_body(read_captures(spark, data_dir))


def post_origin_ip(spark, data_dir):
    return P.post_origin_ip(read_captures(spark, data_dir))


def post_permalink(spark, data_dir):
    return P.post_permalink(read_captures(spark, data_dir))


def comment_rows(spark, data_dir):
    return P.comment_rows(read_captures(spark, data_dir))


def comment_ip_time(spark, data_dir):
    return P.comment_ip_time(read_captures(spark, data_dir))


def post_rejects(spark, data_dir):
    return P.post_rejects(read_captures(spark, data_dir))


def post_documents(spark, data_dir):
    return P.post_documents(read_captures(spark, data_dir))


def daily_route(spark, data_dir):
    return P.daily_route(P.post_documents(read_captures(spark, data_dir)), DEFAULT_ROOT)


def current_posts(spark, data_dir):
    return P.current_posts(read_captures(spark, data_dir))


def post_description(spark, data_dir):
    from boardlake.operators.description import post_description as describe

    return describe(read_captures(spark, data_dir))


def reject_foreign_pages(spark, data_dir):
    from boardlake.operators.description import judge_foreign_pages

    return judge_foreign_pages(read_pages(spark, data_dir))


def new_comments_between_captures(spark, data_dir):
    from boardlake.operators.history import comment_growth

    return comment_growth(P.post_documents(read_captures(spark, data_dir)))


# ---------------------------------------------------------------------------
# Listings and the crawl


def _latest(spark, data_dir):
    return L.latest_page(read_captures(spark, data_dir))


def latest_page(spark, data_dir):
    return _latest(spark, data_dir)


def page_frontier(spark, data_dir):
    return L.page_frontier(read_crawl_requests(spark, data_dir), _latest(spark, data_dir))


def request_rejects(spark, data_dir):
    return L.request_rejects(read_crawl_requests(spark, data_dir), _latest(spark, data_dir))


def resolve_listings(spark, data_dir):
    captures = read_captures(spark, data_dir)
    frontier = L.page_frontier(read_crawl_requests(spark, data_dir), L.latest_page(captures))
    return L.resolve_listings(frontier, captures)


def _judged_listings(spark, data_dir):
    return C.listing_state(read_captures(spark, data_dir))


def listing_entries(spark, data_dir):
    return L.listing_entries(L.listing_fragment_table(read_captures(spark, data_dir)))


def entry_ids(spark, data_dir):
    return L.entry_ids(listing_entries(spark, data_dir))


def drop_notices(spark, data_dir):
    return L.drop_notices(listing_entries(spark, data_dir))


def drop_deleted(spark, data_dir):
    return L.drop_deleted(listing_entries(spark, data_dir))


def listing_rejects(spark, data_dir):
    return L.listing_rejects(_judged_listings(spark, data_dir))


def newest_first(spark, data_dir):
    return L.newest_first(_judged_listings(spark, data_dir)).drop("board", "page_index")


def follow_links(spark, data_dir):
    captures = read_captures(spark, data_dir)
    ranked = L.newest_first(C.listing_state(captures))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fetches = CAP.bucket_fetches(captures, new_output_dir(spark, "fetches"), buckets)
    return L.follow_links(ranked, fetches).select("url", "pos", "post_url", "capture_id")


def cross_board_links(spark, data_dir):
    return L.cross_board_links(L.newest_first(_judged_listings(spark, data_dir)))


def page_manifest(spark, data_dir):
    captures = read_captures(spark, data_dir)
    frontier = L.page_frontier(read_crawl_requests(spark, data_dir), L.latest_page(captures))
    frontier = frontier.checkpoint(eager=True)
    judged = C.listing_state(captures, frontier).checkpoint(eager=True)
    return L.page_manifest(frontier, L.newest_first(judged))


def _crawl(spark, data_dir, end_inclusive: bool, manifest: bool, job: str, counted: Observation | None = None) -> C.CrawlOutputs:
    base = new_output_dir(spark, job)
    out = C.CrawlOutputs(
        posts=f"{base}/posts", rejects=f"{base}/rejects", manifest=f"{base}/manifest" if manifest else None
    )
    C.ingest_range(
        read_crawl_requests(spark, data_dir), read_captures(spark, data_dir), out, end_inclusive, counted=counted
    )
    return out


def ingest_range(spark, data_dir):
    out = _crawl(spark, data_dir, True, False, "ingest_range")
    return K.read_daily(spark, out.posts)


def ingest_range_exclusive_end(spark, data_dir):
    out = _crawl(spark, data_dir, False, True, "ingest_range_exclusive_end")
    return K.read_daily(spark, out.posts)


def reject_summary(spark, data_dir):
    rejects = C.crawl_rejects(read_crawl_requests(spark, data_dir), read_captures(spark, data_dir))
    return rejects.groupBy("stage", "reason").agg(F.count("*").alias("rejects"))


def backfill_board(spark, data_dir):
    base = new_output_dir(spark, "backfill_board")
    out = C.CrawlOutputs(posts=f"{base}/posts", rejects=f"{base}/rejects")
    C.backfill_board(read_crawl_requests(spark, data_dir), read_captures(spark, data_dir), out)
    rows = C.read_backfill(spark, out.posts)
    return rows.orderBy("crawl_board", F.desc("page_index"), F.desc("pos"))


def entry_accounting(spark, data_dir):
    return C.entry_accounting(read_crawl_requests(spark, data_dir), read_captures(spark, data_dir))


def recrawl_list(spark, data_dir):
    return C.recrawl_list(read_crawl_requests(spark, data_dir), read_captures(spark, data_dir))


# ---------------------------------------------------------------------------
# The daily store


def _routed_posts(spark, data_dir):
    return K.route(posts(spark, data_dir), DEFAULT_ROOT).select(*ROUTED_FIELDS)


def write_daily(spark, data_dir):
    path = new_output_dir(spark, "write_daily")
    K.write_daily(_routed_posts(spark, data_dir), path)
    return K.read_daily(spark, path)


def export_json(spark, data_dir):
    path = new_output_dir(spark, "export_json")
    docs = K.export_json(posts(spark, data_dir))
    docs.write.mode("overwrite").parquet(path + "/by_url")
    written = spark.read.schema(docs.schema).parquet(path + "/by_url")
    K.write_json_lines(written, path + "/lines")
    return written


def _store_imports(spark, data_dir, path):
    """Write the exported documents as a store partitioned by root and day, malformed ones aside."""
    judged = K.judge_exports(read_doc_exports(spark, data_dir)).checkpoint(eager=True)
    judged.where(F.col("reason").isNotNull()).select("index_name", "doc_key", "reason").write.parquet(
        path + "/rejects"
    )
    good = judged.where(F.col("reason").isNull()).select(*K.IMPORTED_FIELDS)
    good.hint("rebalance", "root", "day").write.partitionBy("root", "day").parquet(path + "/store")
    return spark.read.schema(good.schema).parquet(path + "/store").select(*K.IMPORTED_FIELDS)


def import_store_export(spark, data_dir):
    return _store_imports(spark, data_dir, new_output_dir(spark, "import_store_export"))


def _imported(spark, data_dir):
    return K.import_store_export(read_doc_exports(spark, data_dir))


def scan_posts(spark, data_dir):
    """Stored documents of all daily stores whose name fits; other days are not even listed."""
    return K.scan_posts(import_store_export(spark, data_dir), "arch*")


def duplicate_documents(spark, data_dir):
    from boardlake.operators.history import duplicate_documents as dup

    return dup(_imported(spark, data_dir))


def misrouted_documents(spark, data_dir):
    from boardlake.operators.history import misrouted_documents as mis

    return mis(_imported(spark, data_dir))


def store_crawl_diff(spark, data_dir):
    from boardlake.operators.history import store_crawl_diff as diff

    return diff(_imported(spark, data_dir), posts(spark, data_dir))


def upsert_posts(spark, data_dir):
    base = new_output_dir(spark, "upsert_posts")
    stored = _imported(spark, data_dir).select(*ROUTED_FIELDS)
    K.write_daily(stored, base + "/store", mode="overwrite")
    batch = _routed_posts(spark, data_dir).checkpoint(eager=True)
    K.upsert_posts(base + "/store", batch, base + "/staging-1")
    return K.read_daily(spark, base + "/store")


# ---------------------------------------------------------------------------
# Comments


def flatten_comments(spark, data_dir):
    path = new_output_dir(spark, "flatten_comments")
    flat = N.flatten_comments(posts(spark, data_dir))
    flat.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(flat.schema).parquet(path).select("source_url", "pos", *COMMENT_FIELDS)


def nest_comments(spark, data_dir):
    p = posts_once(spark, data_dir, "source_url", "day", "push")
    return N.nest_comments(p, N.flatten_comments(p))


def comment_timestamps(spark, data_dir):
    return N.comment_timestamps(posts(spark, data_dir)).select("source_url", "pos", "comment_ts")


def hourly_comment_histogram(spark, data_dir):
    return N.hourly_comment_histogram(posts(spark, data_dir))


def comment_floods(spark, data_dir):
    return N.comment_floods(posts(spark, data_dir))


# ---------------------------------------------------------------------------
# Filters and search

# Boards a dashboard filter asks for: exact values, so only the first matches.
FILTER_BOARDS = ["Hearsay", "hearsay", "Kettle "]
# Dashboard conditions on a single comment: a boo by the board's bot account.
COMMENT_CONDITIONS = {"push_tag": "噓", "push_userid": "pushbot01"}


def keyword_filter(spark, data_dir):
    return S.keyword_filter(posts(spark, data_dir), "board", FILTER_BOARDS).select(
        "source_url", "board", "title", "ts"
    )


def time_range(spark, data_dir):
    return S.time_range(
        posts(spark, data_dir), dt.datetime(2019, 12, 24), dt.datetime(2020, 1, 1)
    ).select("source_url", "ts", "day")


def match_any_terms(spark, data_dir):
    return S.text_match(posts(spark, data_dir), "title", "FW 爆卦", "any").select("source_url", "title")


def match_all_terms(spark, data_dir):
    return S.text_match(posts(spark, data_dir), "article", "DON'T 3.5", "all").select("source_url")


def match_phrase(spark, data_dir):
    return S.text_match(posts(spark, data_dir), "title", "Re: 問卦", "phrase").select(
        "source_url", "title"
    )


def nested_match(spark, data_dir):
    return S.nested_match(posts(spark, data_dir), COMMENT_CONDITIONS)


def flattened_match(spark, data_dir):
    return S.flattened_match(posts(spark, data_dir), COMMENT_CONDITIONS).select("source_url")


def term_postings(spark, data_dir):
    path = new_output_dir(spark, "term_postings")
    postings = S.term_postings(posts_once(spark, data_dir, "source_url", "article"), "article")
    postings.repartitionByRange("term", "source_url").sortWithinPartitions(
        "term", "source_url"
    ).write.parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def ranked_search(spark, data_dir):
    """The ten posts whose titles fit a query best, by a stored index of titles."""
    index = SearchIndex(spark, new_output_dir(spark, "title-index"), ["title"])
    index.add(posts(spark, data_dir).select("source_url", "title"))
    query = spark.createDataFrame([(0, "title", "Re 問卦", "any", 10)], SAVED_SEARCHES)
    return index.search(query).drop("search_id")


def batch_ranked_search(spark, data_dir):
    return S.bm25_search(posts_once(spark, data_dir), read_saved_searches(spark, data_dir))


# ---------------------------------------------------------------------------
# Aggregations


def top_terms(spark, data_dir):
    return N.top_terms(posts(spark, data_dir), "author", 10)


def date_histogram(spark, data_dir):
    return N.date_histogram(posts_once(spark, data_dir, "ts"))


def nested_terms(spark, data_dir):
    return N.nested_terms(posts(spark, data_dir), "push_userid", 20)


def board_daily_activity(spark, data_dir):
    return N.board_daily_activity(posts(spark, data_dir))


def post_reaction_counts(spark, data_dir):
    return N.post_reaction_counts(posts(spark, data_dir))


def top_commenters(spark, data_dir):
    return N.top_commenters(posts(spark, data_dir), 5)


def hot_posts(spark, data_dir):
    return N.hot_posts(posts(spark, data_dir), 3)


def title_category_counts(spark, data_dir):
    return N.title_category_counts(posts(spark, data_dir))


def post_comment_stats(spark, data_dir):
    return N.post_comment_stats(posts(spark, data_dir))


def board_daily_sentiment(spark, data_dir):
    return N.board_daily_sentiment(posts(spark, data_dir))


def thread_groups(spark, data_dir):
    return N.thread_groups(posts(spark, data_dir))


# ---------------------------------------------------------------------------
# Accounts


def author_accounts(spark, data_dir):
    return A.author_accounts(posts(spark, data_dir))


def user_activity_profile(spark, data_dir):
    return A.user_activity_profile(posts_once(spark, data_dir, *ACCOUNT_COLUMNS))


def shared_ip_accounts(spark, data_dir):
    return A.shared_ip_accounts(posts_once(spark, data_dir, *ACCOUNT_COLUMNS))


def ip_account_clusters(spark, data_dir):
    return A.ip_account_clusters(posts_once(spark, data_dir, *ACCOUNT_COLUMNS))


def reply_graph_rank(spark, data_dir):
    return A.reply_graph_rank(posts_once(spark, data_dir, *ACCOUNT_COLUMNS))


# ---------------------------------------------------------------------------
# Sketches, similarity and learned models


def approx_distinct_commenters(spark, data_dir):
    from boardlake.operators.sketches import approx_distinct_commenters as est

    return est(posts(spark, data_dir))


def approx_comments_per_post_quantiles(spark, data_dir):
    from boardlake.operators.sketches import approx_comments_per_post_quantiles as est

    return est(posts(spark, data_dir))


def approx_heavy_title_terms(spark, data_dir):
    from boardlake.operators.sketches import approx_heavy_title_terms as est

    return est(posts_once(spark, data_dir))


def near_duplicate_articles(spark, data_dir):
    from boardlake.operators.similarity import near_duplicate_articles as near

    return near(posts(spark, data_dir))


def comment_tag_classifier(spark, data_dir):
    from boardlake.operators.learn import comment_tag_classifier as learn

    return learn(posts_once(spark, data_dir))


def post_board_classifier(spark, data_dir):
    from boardlake.operators.learn import post_board_classifier as learn

    return learn(posts_once(spark, data_dir))


def article_topic_clusters(spark, data_dir):
    from boardlake.operators.learn import article_topic_clusters as learn

    return learn(posts_once(spark, data_dir))


# ---------------------------------------------------------------------------
# Continuous and scheduled ingest


def _stream_outputs(spark, job):
    from boardlake.streaming.ingest import StreamOutputs

    return StreamOutputs(new_output_dir(spark, job))


def continuous_ingest(spark, data_dir):
    from boardlake.streaming import ingest as ST

    out = _stream_outputs(spark, "continuous_ingest")
    ST.continuous_ingest(spark, table_path(data_dir, "captures"), out).awaitTermination()
    return ST.read_post_table(spark, out)


def streaming_board_counts(spark, data_dir):
    from boardlake.streaming import ingest as ST

    out = _stream_outputs(spark, "streaming_board_counts")
    ST.continuous_ingest(spark, table_path(data_dir, "captures"), out, board_counts=True).awaitTermination()
    return ST.read_board_counts(spark, out)


def keyword_alerts(spark, data_dir):
    from boardlake.streaming import ingest as ST

    out = _stream_outputs(spark, "keyword_alerts")
    ST.keyword_alerts(spark, table_path(data_dir, "captures"), read_saved_searches(spark, data_dir), out).awaitTermination()
    return ST.read_alerts(spark, out)


def incremental_ingest(spark, data_dir, runs: int = 3):
    """Ingest in `runs` scheduled runs whose marks split the fetch times evenly."""
    from boardlake.plans.incremental import run_schedule
    from boardlake.streaming import ingest as ST

    captures = read_captures(spark, data_dir)
    lo, hi = captures.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    out = _stream_outputs(spark, "incremental_ingest")
    if lo is None:
        return posts(spark, data_dir).select(*POST_FIELDS, "day")
    step = (hi - lo) / runs
    marks = [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
    run_schedule(spark, captures, out, marks)
    return ST.read_post_table(spark, out)


# ---------------------------------------------------------------------------
# Lasting stores and what is read from them


def scheduled_crawl_store(spark, data_dir):
    base = new_output_dir(spark, "scheduled_crawl_store")
    out = C.CrawlOutputs(posts=f"{base}/posts", rejects=f"{base}/rejects")
    return C.scheduled_crawls(read_crawl_requests(spark, data_dir), read_captures(spark, data_dir), out)


def crawl_search_digest(spark, data_dir):
    """After every monthly crawl run, the best new posts for each saved search."""
    base = new_output_dir(spark, "crawl_search_digest")
    out = C.CrawlOutputs(posts=f"{base}/posts", rejects=f"{base}/rejects")
    searches = read_saved_searches(spark, data_dir)
    return crawl_with_digests(
        read_crawl_requests(spark, data_dir), read_captures(spark, data_dir), searches, out, SearchIndex(spark, f"{base}/index")
    )


def crawl_throughput(spark, data_dir):
    """Time one whole crawl and add the measurement to a lasting table in the shared folder.

    Posts are counted while they are written, not by reading the store again.
    """
    captures = read_captures(spark, data_dir)
    size, started = captures.count(), time.monotonic()
    counted = Observation("written posts")
    _crawl(spark, data_dir, True, False, "crawl_throughput", counted)
    seconds = time.monotonic() - started
    added, cores = counted.get["posts"], spark.sparkContext.defaultParallelism
    row = spark.createDataFrame(
        [(size, added, seconds, cores, added / (seconds * cores))],
        "captures bigint, posts bigint, seconds double, cores int, posts_per_core_second double",
    )
    row.write.mode("append").parquet(f"{shared_dir(spark)}/boardlake/crawl_measurements")
    return row


def _store_archive(stored, spark, data_dir, path):
    """Write one archive of the stored documents and the new crawl, by day, and read it back."""
    archive = R.consolidated_archive(posts(spark, data_dir), stored)
    archive.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(archive.schema).parquet(path).select(*R.ARCHIVE_FIELDS)


def consolidated_archive(spark, data_dir):
    """The old stores and the new crawl as one archive, written by day and read back."""
    return _store_archive(_imported(spark, data_dir), spark, data_dir, new_output_dir(spark, "archive"))


def purge_deleted_posts(spark, data_dir):
    """Remove posts that the site has deleted from the archive and the daily stores; tell which."""
    return purge(spark, data_dir, new_output_dir(spark, "purge"))


def purge(spark, data_dir, base):
    """As purge_deleted_posts, with both stores under base."""
    stored = _store_imports(spark, data_dir, f"{base}/import")
    archive = _store_archive(stored, spark, data_dir, f"{base}/archive")
    gone = materialize(H.deleted_posts(post_history(spark, data_dir)), "deleted-posts")
    removed = materialize(archive.join(gone, "source_url").select("source_url", "day", "deleted_at", "origin", "copies"), "removed-posts")
    K.remove_posts(f"{base}/archive", gone, archive.schema, ["day"], f"{base}/archive-staging")
    K.remove_posts(f"{base}/import/store", gone, stored.schema, ["root", "day"], f"{base}/import-staging")
    return removed


def refetch_forecast(spark, data_dir):
    """Expected new comments of every captured post; also writes the list of posts to fetch again."""
    documents = materialize(P.post_documents(read_captures(spark, data_dir)).select("capture_id", "source_url", "fetched_at", "push"), "captured-comments")
    forecast = materialize(E.refetch_forecast(documents), "forecast")
    E.refetch_list(forecast, documents).write.parquet(new_output_dir(spark, "refetch-list"))
    return forecast


def activity_rollup(spark, data_dir):
    """The archive's posts, comments and commenters by day, month and in all, from a lasting rollup."""
    path = new_output_dir(spark, "activity_rollup")
    U.add_activity(consolidated_archive(spark, data_dir), path)
    return U.activity_rollup(U.stored_activity(spark, path))


def account_retention(spark, data_dir):
    return U.account_retention(consolidated_archive(spark, data_dir))


def audience_overlap(spark, data_dir):
    return U.audience_overlap(consolidated_archive(spark, data_dir))


def monthly_top_authors(spark, data_dir):
    """The ten authors with most posts in each month of the archive, from a stored sketch per day."""
    archive = consolidated_archive(spark, data_dir)
    sketches = materialize(Q.daily_value_sketches(archive, "author"), "author-sketches")
    found = Q.top_values(sketches, F.trunc("day", "month"), 10)
    return found.select(F.col("period").alias("month"), "rank", F.col("value").alias("author"), "posts")


def commenter_reactions(spark, data_dir):
    """Posts that the archive's twenty busiest commenters voted up or down, and how often, from a comment index."""
    archive = consolidated_archive(spark, data_dir)
    path = new_output_dir(spark, "comment_index")
    I.write_comment_index(archive, path)
    index = I.read_comment_index(spark, path)
    comments = index.where("field = 'push_userid'").groupBy("value").agg(F.sum(F.bit_count("bits")).alias("n"))
    votes = F.explode(F.array(F.lit(N.PUSH_TAG), F.lit(N.BOO_TAG))).alias("push_tag")
    asked = materialize(
        top_k(comments, [F.desc("n"), F.asc("value")], 20)
        .select(F.col("value").alias("push_userid"), votes)
        .select(F.struct("push_userid", "push_tag").alias("search_id"), F.stack(F.lit(2), F.lit("push_userid"), "push_userid", F.lit("push_tag"), "push_tag").alias("field", "value")),
        "comment-searches",
    )
    return I.match_comments(index, asked).select("search_id.*", "source_url", "matching")


def newest_authors_history(spark, data_dir):
    """Everything in the archive by the authors of its hundred newest posts, from a keyword store."""
    path = new_output_dir(spark, "keyword_store")
    I.write_keyword_store(consolidated_archive(spark, data_dir), path, ["author"])
    stored = spark.read.parquet(path)
    newest = stored.where("ts is not null").orderBy(F.desc("ts"), "source_url").limit(100).select("author").collect()
    return S.keyword_filter(stored, "author", [r.author for r in newest]).select("author", "source_url", "board", "title", "ts")


def saved_search_trends(spark, data_dir):
    return R.saved_search_trends(consolidated_archive(spark, data_dir), read_saved_searches(spark, data_dir))


def shared_links(spark, data_dir):
    from boardlake.operators.links import shared_links as shared

    captures = read_captures(spark, data_dir)
    return shared(P.current_posts(captures), captures)


def post_history(spark, data_dir):
    from boardlake.operators.history import post_history as history

    captures = read_captures(spark, data_dir)
    return history(captures, P.post_documents(captures))


def trending_terms(spark, data_dir):
    return T.trending_terms(posts(spark, data_dir))


def topic_terms(spark, data_dir):
    from boardlake.operators.learn import article_topic_clusters as learn

    articles = posts_once(spark, data_dir, "source_url", "board", "article")
    return T.topic_terms(articles, materialize(learn(articles), "post-topics"))


def coordinated_accounts(spark, data_dir):
    return T.coordinated_accounts(N.comment_timestamps(posts(spark, data_dir)))
