"""Crawl jobs over captured pages: ingest page ranges, backfill boards, account for entries.

One plan per run: latest pages -> frontier -> listing pages -> entry filters
-> followed post pages -> post extraction -> routing.  Every followed entry
ends as exactly one accepted post row or one reject row.  The outcome table is
checkpointed once (reliable checkpoint in the shared folder), so posts and
rejects are written from a single page walk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlake.functions.text import single_id
from boardlake.operators import listings as L
from boardlake.operators import posts as P
from boardlake.operators import store
from boardlake.schema import ROUTED_FIELDS, ROUTED_POST
from boardlake.session import materialize
from boardlake.sources.captures import SITE, dealt, latest_capture_per_url

REJECT_COLUMNS = ["source_url", "stage", "reason", "root", "board"]
DOC_FIELDS = ["author", "board", "title", "ts", "rauthor", "insite", "article", "ip"]


@dataclass
class CrawlOutputs:
    """Folders a crawl run writes: posts (root/day partitioned), rejects, manifest."""

    posts: str
    rejects: str
    manifest: str | None = None


def listing_state(captures: DataFrame, urls: DataFrame | None = None, site: str = SITE) -> DataFrame:
    """Current listing and landing pages (optionally only urls), walked once, judged."""
    return L.judged_listings(L.listing_fragment_table(captures, urls=urls, site=site))


def page_rows(
    requests: DataFrame, latest: DataFrame, end_inclusive: bool = True, site: str = SITE
) -> DataFrame:
    """(root, board, page_index, url) per requested page; a request row's pages stay its own."""
    return L.expand_pages(L._bounds(requests, latest, end_inclusive), site).select(
        "root", "board", "page_index", "url"
    )


def follow(
    pages: DataFrame, judged: DataFrame, captures: DataFrame, site: str = SITE
) -> tuple[DataFrame, DataFrame]:
    """Page rows -> (listing rejects, followed entries with their post's current capture id)."""
    state = judged.select(
        "url", F.col("capture_id").alias("listing_capture"), F.col("reason").alias("page_reason")
    )
    paged = pages.join(state, "url", "left")
    listing_rejects = paged.where(
        F.col("listing_capture").isNull() | F.col("page_reason").isNotNull()
    ).select(
        F.col("url").alias("source_url"),
        F.lit("listing").alias("stage"),
        F.coalesce("page_reason", F.lit("not_fetched")).alias("reason"),
        "root",
        "board",
    )
    ranked = L.newest_first(judged).select("url", "pos", "rank", "link")
    entries = (
        paged.where(F.col("listing_capture").isNotNull() & F.col("page_reason").isNull())
        .select("root", "board", "page_index", F.col("url").alias("listing_url"))
        .join(ranked.withColumnRenamed("url", "listing_url"), "listing_url")
        .withColumn("post_url", L.post_link_url(F.col("link"), site))
    )
    # Without the pages themselves, which would be shuffled along.
    fetches = captures.select("url", "capture_id", "fetched_at", "status", F.col("html").isNotNull().alias("fetched"))
    linked = fetches.join(
        entries.select(F.col("post_url").alias("url")).distinct(), "url", "left_semi"
    )
    current = latest_capture_per_url(linked).select(F.col("url").alias("post_url"), "capture_id")
    followed = entries.join(current, "post_url", "left")
    return listing_rejects, followed


# Hashed capture ids are kept in bitmaps of BITMAP_BITS, as Spark makes them, with
# BITS_PER_ID for each id: of the other captures, about one in so many passes too.
BITMAP_BITS = 8 * 4096
BITS_PER_ID = 16


def likely_among(captures: DataFrame, ids: DataFrame) -> DataFrame:
    """The captures whose capture_id is in ids, and a few others.

    Every task gets the bitmaps, two bytes for each id, so pages stay where they are
    read.  A join with many ids would shuffle the pages.
    """
    bitmaps = 1 + ids.count() * BITS_PER_ID // BITMAP_BITS
    spot = F.pmod(F.xxhash64("capture_id"), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = F.floor(spot / BITMAP_BITS), spot % BITMAP_BITS
    held = ids.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.substring(F.col("bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return captures.join(F.broadcast(held), (bitmap == F.col("bitmap")) & is_set, "left_semi")


def judged_documents(captures: DataFrame, needed: DataFrame) -> DataFrame:
    """Documents of the captures some followed entry needs; they keep the raw permalink.

    A few captures that no entry needs are among them: join by capture_id.
    """
    needed = materialize(needed, "needed-captures")
    pages = dealt(likely_among(captures.where(F.col("html").isNotNull()), needed))
    frag = F.col("frag")
    judged = P.judged_posts(pages.select("capture_id", P.post_fragments(F.col("html")).alias("frag")))
    return judged.select(
        "capture_id",
        "reason",
        P.header_value(frag, "作者").alias("author"),
        P.header_value(frag, "看板").alias("doc_board"),
        P.header_value(frag, "標題").alias("title"),
        P.parse_ctime(P.header_value(frag, P.TIME_LABEL)).alias("ts"),
        P.header_value(frag, "R作者").alias("rauthor"),
        P.header_value(frag, "站內").alias("insite"),
        P.article(frag).alias("article"),
        P.origin_ip(frag).alias("ip"),
        P.permalink(frag).alias("doc_url"),
        P.push_list(frag).alias("push"),
    )


def crawl_outcomes(
    pages: DataFrame, captures: DataFrame, site: str = SITE
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(one outcome row per followed entry, listing rejects, judged listings) for the given page rows.

    The judged listing table feeds two branches, so it is checkpointed once
    (reliably, in the shared folder) instead of walking each page twice.
    """
    judged = listing_state(captures, pages, site).checkpoint(eager=True)
    listing_rejects, followed = follow(pages, judged, captures, site)
    needed = followed.where(F.col("capture_id").isNotNull()).select("capture_id").distinct()
    docs = judged_documents(captures, needed)
    outcomes = followed.join(docs, "capture_id", "left").withColumn(
        "reason",
        F.when(F.col("capture_id").isNull(), F.lit("not_fetched")).otherwise(F.col("reason")),
    )
    return outcomes, listing_rejects, judged


def accepted_posts(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes as routed posts; the id pattern uses the request's board."""
    return outcomes.where(F.col("reason").isNull()).select(
        F.col("post_url").alias("source_url"),
        "author",
        F.col("doc_board").alias("board"),
        "title",
        "ts",
        "rauthor",
        "insite",
        "article",
        "ip",
        F.col("doc_url").alias("url"),
        single_id(F.col("doc_url"), F.col("board")).alias("id"),
        "push",
        "root",
        F.to_date("ts").alias("day"),
    )


def post_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNotNull()).select(
        F.col("post_url").alias("source_url"), F.lit("post").alias("stage"), "reason", "root", "board"
    )


def landing_url(board, site: str = SITE):
    return F.format_string(site.replace("%", "%%") + "/bbs/%s/index.html", board)


def request_rejects(requests: DataFrame, latest: DataFrame, site: str = SITE) -> DataFrame:
    return L.request_rejects(requests, latest).select(
        landing_url(F.col("board"), site).alias("source_url"),
        "stage",
        "reason",
        "root",
        "board",
    )


def all_rejects(
    outcomes: DataFrame, listing_rejects: DataFrame, requests: DataFrame, latest: DataFrame, site: str = SITE
) -> DataFrame:
    return (
        request_rejects(requests, latest, site)
        .unionByName(listing_rejects.select(*REJECT_COLUMNS))
        .unionByName(post_rejects(outcomes))
    )


def ingest_range(
    requests: DataFrame,
    captures: DataFrame,
    out: CrawlOutputs,
    end_inclusive: bool = True,
    site: str = SITE,
    counted: Observation | None = None,
) -> DataFrame:
    """Run every crawl request (each row is one run); append posts and rejects under out.

    Returns the posts that this run added.  `counted`, if given, tells how many
    `posts` were written.

    end_inclusive=False is the parallel variant: a range leaves out its end page.
    With out.manifest set, the attempted entries of every page are written too.
    """
    latest = L.latest_page(captures, site).checkpoint(eager=True)
    pages = page_rows(requests, latest, end_inclusive, site)
    outcomes, listing_rejects, judged = crawl_outcomes(pages, captures, site)
    outcomes = outcomes.checkpoint(eager=True)
    accepted = accepted_posts(outcomes).select(*ROUTED_FIELDS)
    if counted is not None:
        accepted = accepted.observe(counted, F.count(F.lit(1)).alias("posts"))
    store.write_daily(accepted, out.posts, mode="append")
    rejects = all_rejects(outcomes, listing_rejects, requests, latest, site)
    rejects.write.mode("append").parquet(out.rejects)
    if out.manifest is not None:
        L.page_manifest(pages.distinct(), L.newest_first(judged)).write.mode("append").parquet(out.manifest)
    return accepted_posts(outcomes)


def crawl_rejects(requests: DataFrame, captures: DataFrame, site: str = SITE) -> DataFrame:
    """The rejects that ingest_range writes, without writing or shuffling any post."""
    latest = L.latest_page(captures, site).checkpoint(eager=True)
    outcomes, listing_rejects, _ = crawl_outcomes(page_rows(requests, latest, site=site), captures, site)
    return all_rejects(outcomes, listing_rejects, requests, latest, site)


def backfill_pages(requests: DataFrame, latest: DataFrame, site: str = SITE) -> DataFrame:
    """Every page latest..1 of each distinct (root, board) pair whose board has a latest page."""
    pairs = requests.select("root", "board").distinct().join(latest, "board")
    bounded = pairs.select("root", "board", F.lit(1).alias("lo"), F.col("latest_page").alias("hi"))
    return L.expand_pages(bounded, site).select("root", "board", "page_index", "url")


BACKFILL_FIELDS = ROUTED_FIELDS + ["crawl_board", "page_index", "pos"]
BACKFILL_SCHEMA = T.StructType(
    ROUTED_POST.fields
    + [
        T.StructField("crawl_board", T.StringType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def read_backfill(spark, path: str) -> DataFrame:
    """Backfilled posts read back with their schema (an empty run reads as no rows)."""
    return spark.read.schema(BACKFILL_SCHEMA).parquet(path).select(*BACKFILL_FIELDS)


def backfill_rows(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes with the crawl position (crawl_board, page_index, pos)."""
    acc = outcomes.where(F.col("reason").isNull())
    return acc.select(
        F.col("post_url").alias("source_url"),
        "author",
        F.col("doc_board").alias("board"),
        "title",
        "ts",
        "rauthor",
        "insite",
        "article",
        "ip",
        F.col("doc_url").alias("url"),
        single_id(F.col("doc_url"), F.col("board")).alias("id"),
        "push",
        "root",
        F.to_date("ts").alias("day"),
        F.col("board").alias("crawl_board"),
        "page_index",
        "pos",
    )


def backfill_board(requests: DataFrame, captures: DataFrame, out: CrawlOutputs, site: str = SITE) -> None:
    """Crawl whole boards newest page first; restart-safe.

    Posts (by root, day and crawled board) and rejects (by root and board) are
    written with dynamic partition overwrite: a run stopped part way and started
    again rewrites the same partitions with the same rows, so the final table
    equals one uninterrupted run, and boards crawled before stay.
    """
    latest = L.latest_page(captures, site).checkpoint(eager=True)
    pages = backfill_pages(requests, latest, site)
    outcomes, listing_rejects, _ = crawl_outcomes(pages, captures, site)
    outcomes = outcomes.checkpoint(eager=True)
    rows = backfill_rows(outcomes)
    store.overwrite_days(rows.select(*BACKFILL_FIELDS), out.posts, ("root", "day", "crawl_board"))
    unbounded = (
        requests.select("root", "board")
        .distinct()
        .join(latest.where(F.col("latest_page") >= 1).select("board"), "board", "left_anti")
        .select(
            landing_url(F.col("board"), site).alias("source_url"),
            F.lit("request").alias("stage"),
            F.lit("no_latest_page").alias("reason"),
            "root",
            "board",
        )
    )
    rejects = (
        post_rejects(outcomes)
        .unionByName(listing_rejects.select(*REJECT_COLUMNS))
        .unionByName(unbounded)
    )
    spark = requests.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rejects.write.mode("overwrite").partitionBy("root", "board").parquet(out.rejects)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def entry_accounting(requests: DataFrame, captures: DataFrame, site: str = SITE) -> DataFrame:
    """Per frontier page with a good capture: entries followed, posts accepted and rejected.

    Pages whose entries were all filtered out still appear, with zeros.
    """
    latest = L.latest_page(captures, site).checkpoint(eager=True)
    frontier = L.page_frontier(requests, latest, site=site)
    judged = listing_state(captures, frontier, site).checkpoint(eager=True)
    good = frontier.join(
        judged.where(F.col("reason").isNull()).select("url"), "url", "left_semi"
    ).select("root", "board", "page_index")
    _, followed = follow(frontier, judged, captures, site)
    needed = followed.where(F.col("capture_id").isNotNull()).select("capture_id").distinct()
    docs = judged_documents(captures, needed).select("capture_id", "reason")
    outcomes = followed.join(docs, "capture_id", "left").withColumn(
        "reason",
        F.when(F.col("capture_id").isNull(), F.lit("not_fetched")).otherwise(F.col("reason")),
    )
    counts = outcomes.groupBy("root", "board", "page_index").agg(
        F.count("*").alias("followed"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    zero = F.lit(0).cast("bigint")
    return good.join(counts, ["root", "board", "page_index"], "left").select(
        "root",
        "board",
        "page_index",
        *[F.coalesce(c, zero).alias(c) for c in ("followed", "accepted", "rejected")],
    )


def recrawl_list(requests: DataFrame, captures: DataFrame, site: str = SITE) -> DataFrame:
    """URLs needed but never captured with a body: missing listing pages, missing posts."""
    latest = L.latest_page(captures, site).checkpoint(eager=True)
    frontier = L.page_frontier(requests, latest, site=site)
    judged = listing_state(captures, frontier, site).checkpoint(eager=True)
    listing_rejects, followed = follow(frontier, judged, captures, site)
    missing_pages = listing_rejects.where(F.col("reason") == "not_fetched").select(
        F.col("source_url").alias("url"), F.lit("listing_missing").alias("reason")
    ).distinct()
    missing_posts = followed.where(F.col("capture_id").isNull()).select(
        F.col("post_url").alias("url"), F.lit("post_missing").alias("reason")
    ).distinct()
    return missing_pages.unionByName(missing_posts.join(missing_pages.select("url"), "url", "left_anti"))


def scheduled_crawls(requests: DataFrame, captures: DataFrame, out: CrawlOutputs, site: str = SITE) -> DataFrame:
    """Run each calendar month's requests in turn, all into one store, and report per month and root.

    posts = rows the run added, new_posts = posts among them that no earlier run
    had stored under the root, stored_posts = rows stored under it afterwards.
    """
    requests = requests.withColumn("month", F.trunc("submitted_at", "month"))
    asked = requests.select("month", "root").distinct()
    added = None
    for (month,) in asked.select("month").distinct().orderBy("month").collect():
        run = ingest_range(requests.where(F.col("month") == F.lit(month)).drop("month"), captures, out, site=site)
        run = run.select(F.lit(month).alias("month"), "root", "source_url")
        added = run if added is None else added.unionByName(run)
    zero = F.lit(0).cast("bigint")
    if added is None:
        return asked.select("month", "root", *[zero.alias(c) for c in ("posts", "new_posts", "stored_posts")])
    per_url = added.groupBy("root", "source_url", "month").agg(F.count("*").alias("n"))
    first = per_url.groupBy("root", "source_url").agg(F.min("month").alias("month"))
    posts = per_url.groupBy("month", "root").agg(F.sum("n").alias("posts"))
    new = first.groupBy("month", "root").agg(F.count("*").alias("new_posts"))
    so_far = Window.partitionBy("root").orderBy("month")
    counted = asked.join(posts, ["month", "root"], "left").join(new, ["month", "root"], "left")
    return counted.select(
        "month", "root", F.coalesce("posts", zero).alias("posts"), F.coalesce("new_posts", zero).alias("new_posts")
    ).withColumn("stored_posts", F.sum("posts").over(so_far))
