"""Listing pages: latest page numbers, the crawl frontier and listing entries.

A listing page is walked once (``listing_fragments``); entry cleaning, notice
and deleted-entry filters, whole-page rejects, id matching and newest-first
ordering are Column expressions and windows over the entry rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlake.functions.html import listing_fragments
from boardlake.functions.text import ascii_digits, single_id, strip
from boardlake.sources.captures import (
    SITE,
    dealt,
    is_listing_page_url,
    latest_capture_per_url,
    listing_index,
    url_board,
    url_patterns,
)

# Title words of entries that are not posts to crawl: announcements and
# search appeals.
NOTICE_WORDS = ("公告", "協尋")
# Text of the paging bar's link to the previous (older) listing page.
PREVIOUS_PAGE = "上頁"


def listing_fragment_table(
    captures: DataFrame,
    url_filter: Column | None = None,
    urls: DataFrame | None = None,
    site: str = SITE,
) -> DataFrame:
    """Current captures of landing and listing pages, walked once each.

    url_filter and urls (a one-column DataFrame of wanted URLs) narrow the
    pages before the walk, so a crawl of a few boards walks only their pages.
    The current capture of each URL is chosen on narrow columns and applied by
    a semi-join on capture_id before the walk.
    """
    wanted = is_listing_page_url(F.col("url"), site)
    if url_filter is not None:
        wanted = wanted & url_filter
    scope = captures.where(wanted)
    if urls is not None:
        scope = scope.join(urls.select("url").distinct(), "url", "left_semi")
    winners = latest_capture_per_url(scope)
    pages = dealt(scope.join(winners.select("capture_id"), "capture_id", "left_semi"))
    return pages.select(
        "capture_id",
        "url",
        url_board(F.col("url"), site).alias("board"),
        listing_index(F.col("url"), site).alias("page_index"),
        listing_fragments(F.col("html")).alias("frag"),
    )


def latest_page(captures: DataFrame, site: str = SITE) -> DataFrame:
    """Per board with a captured landing page: previous-page number + 1 (null if unreadable)."""
    landing_re = url_patterns(site)[0]
    landing = listing_fragment_table(captures, F.regexp_like("url", F.lit(landing_re)), site=site)
    prev = F.get(
        F.filter(F.col("frag.paging"), lambda a: a["markup"].contains(PREVIOUS_PAGE)), 0
    )["href"]
    digits = F.regexp_extract(ascii_digits(prev), r"index([0-9]*)", 1)
    number = F.when(F.regexp_like(ascii_digits(prev), F.lit("index")), digits).try_cast("int")
    return landing.select("board", F.try_add(number, F.lit(1)).alias("latest_page"))


def _bounds(requests: DataFrame, latest: DataFrame, end_inclusive: bool = True) -> DataFrame:
    """Request rows with lo/hi page bounds; hi null when the latest page is needed but unknown."""
    start = F.coalesce(F.col("start_page"), F.lit(0))
    end = F.coalesce(F.col("end_page"), F.lit(0))
    joined = requests.join(latest, "board", "left")
    lo = F.when(start > 0, start).otherwise(F.lit(1))
    hi = F.when(end > 0, end).otherwise(F.col("latest_page"))
    if not end_inclusive:
        hi = hi - 1
    return joined.withColumn("lo", lo).withColumn("hi", hi)


# Pages expanded at a time, so that a mistyped range builds no huge array.
PAGE_BLOCK = 1000


def expand_pages(bounded: DataFrame, site: str = SITE) -> DataFrame:
    """One row per page lo..hi of each request row (duplicates of a row kept)."""
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("hi") - F.col("lo")) / PAGE_BLOCK)))
    first = (F.col("lo") + F.col("block") * PAGE_BLOCK).cast("int")
    last = F.least(F.col("hi"), (first + PAGE_BLOCK - 1).cast("int"))
    blocks = bounded.where(F.col("lo") <= F.col("hi")).withColumn("block", block)
    return blocks.withColumn("page_index", F.explode(F.sequence(first, last))).drop("block").withColumn(
        "url", F.format_string(site.replace("%", "%%") + "/bbs/%s/index%d.html", F.col("board"), F.col("page_index"))
    )


def page_frontier(
    requests: DataFrame, latest: DataFrame, end_inclusive: bool = True, site: str = SITE
) -> DataFrame:
    pages = expand_pages(_bounds(requests, latest, end_inclusive), site)
    return pages.select("root", "board", "page_index", "url").distinct()


def request_rejects(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Requests needing the latest page (open end) whose board has none."""
    bounded = _bounds(requests, latest)
    open_end = F.col("end_page").isNull() | (F.col("end_page") <= 0)
    return bounded.where(open_end & F.col("latest_page").isNull()).select(
        "root",
        "board",
        "start_page",
        "end_page",
        F.lit("request").alias("stage"),
        F.lit("no_latest_page").alias("reason"),
    )


def resolve_listings(frontier: DataFrame, captures: DataFrame, site: str = SITE) -> DataFrame:
    """Attach the current capture id of each frontier URL; found = it has one."""
    scope = captures.where(is_listing_page_url(F.col("url"), site)).join(
        frontier.select("url").distinct(), "url", "left_semi"
    )
    cur = latest_capture_per_url(scope).select("url", "capture_id")
    return frontier.join(cur, "url", "left").select(
        "root", "board", "page_index", "url", "capture_id",
        F.col("capture_id").isNotNull().alias("found"),
    )


def _entry_struct(e: Column) -> Column:
    return F.struct(
        strip(e["title"]).alias("title"),
        strip(e["link"]).alias("link"),
        strip(e["date"]).alias("date"),
    )


def survives(title: Column, link: Column) -> Column:
    """An entry kept for crawling: a non-notice title and a link."""
    not_notice = F.lit(True)
    for w in NOTICE_WORDS:
        not_notice = not_notice & ~title.contains(w)
    return title.isNotNull() & not_notice & link.isNotNull()


def page_reject_reason(frag: Column) -> Column:
    entries = frag["entries"]
    no_title = F.exists(entries, lambda e: e["title"].isNull())
    no_date = F.exists(entries, lambda e: survives(e["title"], e["link"]) & e["date"].isNull())
    return F.when(no_title, F.lit("no_title")).when(no_date, F.lit("no_date"))


def judged_listings(listing_frags: DataFrame) -> DataFrame:
    return listing_frags.withColumn("reason", page_reject_reason(F.col("frag")))


def listing_entries(listing_frags: DataFrame) -> DataFrame:
    return listing_frags.select(
        "url", "board", "page_index",
        F.posexplode(F.transform("frag.entries", _entry_struct)).alias("pos", "e"),
    ).select(
        "url", "board", "page_index", F.col("pos").cast("int").alias("pos"),
        "e.title", "e.link", "e.date",
    )


def listing_rejects(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "url", "board", "page_index", F.lit("listing").alias("stage"), "reason"
    )


def drop_notices(entries: DataFrame) -> DataFrame:
    cond = F.col("title").isNotNull()
    for w in NOTICE_WORDS:
        cond = cond & ~F.col("title").contains(w)
    return entries.where(cond)


def drop_deleted(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("link").isNotNull())


def entry_ids(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("link").isNotNull()).select(
        "url", "pos", "link", single_id(F.col("link"), F.col("board")).alias("id")
    )


def newest_first(judged: DataFrame) -> DataFrame:
    """Surviving entries of non-rejected pages, ranked by position, highest first.

    A page's entries are filtered and reversed inside its own array, so the
    rank needs no window shuffle.
    """
    good = judged.where(F.col("reason").isNull())
    items = F.transform(
        "frag.entries",
        lambda e, i: F.struct(
            i.alias("pos"),
            strip(e["title"]).alias("title"),
            strip(e["link"]).alias("link"),
            strip(e["date"]).alias("date"),
        ),
    )
    kept = F.reverse(F.filter(items, lambda e: survives(e["title"], e["link"])))
    return good.select("url", "board", "page_index", F.posexplode(kept).alias("r", "e")).select(
        "url",
        "board",
        "page_index",
        F.col("e.pos").cast("int").alias("pos"),
        (F.col("r") + 1).cast("int").alias("rank"),
        "e.title",
        "e.link",
        "e.date",
        single_id(F.col("e.link"), F.col("board")).alias("id"),
    )


def post_link_url(link: Column, site: str = SITE) -> Column:
    return F.concat(F.lit(site), link)


def follow_links(ranked: DataFrame, captures: DataFrame, site: str = SITE) -> DataFrame:
    """Each surviving entry with the current capture of the post it links to, null if there is none.

    With fetches from bucket_fetches, only the entries are shuffled.
    """
    cur = latest_capture_per_url(captures).select(F.col("url").alias("post_url"), "capture_id")
    return ranked.withColumn("post_url", post_link_url(F.col("link"), site)).join(
        cur, "post_url", "left"
    )


# A link to a board page: /bbs/{board}/{name}.
LINK_BOARD_RE = r"^/bbs/([^/]+)/([^/]+)$"


def cross_board_links(ranked: DataFrame) -> DataFrame:
    link_board = F.regexp_extract("link", LINK_BOARD_RE, 1)
    return ranked.where(
        F.regexp_like("link", F.lit(LINK_BOARD_RE)) & (link_board != F.col("board"))
    ).select("url", "pos", "link", link_board.alias("link_board"))


ENTRY = "struct<title:string,link:string,date:string,id:string>"


def page_manifest(frontier: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per frontier page, its surviving entries newest first; [] when none were attempted.

    One entry list per page: bounded by the entries on one listing page.
    """
    lists = ranked.groupBy("url").agg(
        F.sort_array(F.collect_list(F.struct("rank", "title", "link", "date", "id"))).alias("items")
    )
    entries = F.transform(
        "items", lambda e: F.struct(e["title"].alias("title"), e["link"].alias("link"),
                                    e["date"].alias("date"), e["id"].alias("id"))
    )
    return (
        frontier.join(lists, "url", "left")
        .select("root", "board", "page_index", F.coalesce(entries, F.array().cast(f"array<{ENTRY}>")).alias("entries"))
    )
