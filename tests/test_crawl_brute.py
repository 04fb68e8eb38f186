"""The crawl jobs against a plain-Python crawl over the same tables."""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from boardlake import jobs
from boardlake.functions.html import extract_listing

SITE = "https://forum.example"
NOTICES = ("公告", "協尋")


def pystrip(s):
    return s.strip() if s is not None else None


@pytest.fixture(scope="module")
def world(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    caps = pq.read_table(os.path.join(data_dir, "captures.parquet")).to_pylist()
    reqs = pq.read_table(os.path.join(data_dir, "crawl_requests.parquet")).to_pylist()
    current = {}
    for c in caps:
        if c["html"] is None:
            continue
        best = current.get(c["url"])
        if best is None or (c["fetched_at"], c["capture_id"]) > (best["fetched_at"], best["capture_id"]):
            current[c["url"]] = c
    latest = {}
    for url, c in current.items():
        m = re.fullmatch(r"https://forum\.example/bbs/([^/?#]+)/index\.html", url)
        if not m:
            continue
        frag = extract_listing(c["html"])
        number = None
        for a in frag["paging"] or []:
            if "上頁" in a["markup"]:
                href = a["href"]
                d = re.search(r"index(\d*)", href) if href else None
                number = int(d.group(1)) + 1 if d and d.group(1) else None
                break
        latest[m.group(1)] = number
    posts_reason = {r.capture_id: r.reason for r in jobs.post_rejects(spark, data_dir).collect()}

    def page_state(url):
        c = current.get(url)
        if c is None:
            return "not_fetched", []
        entries = extract_listing(c["html"])["entries"]
        if any(e["title"] is None for e in entries):
            return "no_title", []
        kept = [
            (pos, e)
            for pos, e in enumerate(entries)
            if e["title"] is not None and not any(w in e["title"] for w in NOTICES) and e["link"] is not None
        ]
        if any(e["date"] is None for _, e in kept):
            return "no_date", []
        return None, list(reversed(kept))

    def post_outcome(link):
        c = current.get(SITE + pystrip(link))
        if c is None:
            return "not_fetched"
        return posts_reason.get(c["capture_id"])

    return dict(data_dir=data_dir, reqs=reqs, latest=latest, page_state=page_state, post_outcome=post_outcome)


def pages_of(req, latest, inclusive=True):
    start, end = req["start_page"] or 0, req["end_page"] or 0
    lo = start if start > 0 else 1
    hi = end if end > 0 else latest.get(req["board"])
    if hi is None:
        return []
    if not inclusive:
        hi -= 1
    return list(range(lo, hi + 1))


def test_frontier_and_request_rejects(spark, world):
    want = {
        (r["root"], r["board"], p) for r in world["reqs"] for p in pages_of(r, world["latest"])
    }
    got = {(r.root, r.board, r.page_index) for r in jobs.page_frontier(spark, world["data_dir"]).collect()}
    assert got == want
    rej = Counter(
        (r["root"], r["board"])
        for r in world["reqs"]
        if (r["end_page"] is None or r["end_page"] <= 0) and world["latest"].get(r["board"]) is None
    )
    got = Counter((r.root, r.board) for r in jobs.request_rejects(spark, world["data_dir"]).collect())
    assert got == rej


@pytest.mark.parametrize("inclusive", [True, False])
def test_ingest_rows_and_rejects(spark, world, inclusive):
    accepted, rejects = Counter(), Counter()
    for r in world["reqs"]:
        if (r["end_page"] is None or r["end_page"] <= 0) and world["latest"].get(r["board"]) is None:
            rejects[("request", "no_latest_page")] += 1
            continue
        for p in pages_of(r, world["latest"], inclusive):
            reason, kept = world["page_state"](f"{SITE}/bbs/{r['board']}/index{p}.html")
            if reason:
                rejects[("listing", reason)] += 1
                continue
            for _, e in kept:
                outcome = world["post_outcome"](e["link"])
                if outcome is None:
                    accepted[(r["root"], SITE + pystrip(e["link"]))] += 1
                else:
                    rejects[("post", outcome)] += 1
    job = jobs.ingest_range if inclusive else jobs.ingest_range_exclusive_end
    got = Counter((r.root, r.source_url) for r in job(spark, world["data_dir"]).collect())
    assert got == accepted
    if inclusive:
        summary = {(r.stage, r.reason): r.rejects for r in jobs.reject_summary(spark, world["data_dir"]).collect()}
        assert summary == dict(rejects)


def test_entry_accounting_and_manifest(spark, world):
    frontier = {(r["root"], r["board"], p) for r in world["reqs"] for p in pages_of(r, world["latest"])}
    want_acc, want_manifest = {}, {}
    for root, board, p in frontier:
        reason, kept = world["page_state"](f"{SITE}/bbs/{board}/index{p}.html")
        want_manifest[(root, board, p)] = [pystrip(e["link"]) for _, e in kept]
        if reason:
            continue
        outcomes = [world["post_outcome"](e["link"]) for _, e in kept]
        ok = sum(o is None for o in outcomes)
        want_acc[(root, board, p)] = (len(outcomes), ok, len(outcomes) - ok)
    got = {
        (r.root, r.board, r.page_index): (r.followed, r.accepted, r.rejected)
        for r in jobs.entry_accounting(spark, world["data_dir"]).collect()
    }
    assert got == want_acc
    got = {
        (r.root, r.board, r.page_index): [e.link for e in r.entries]
        for r in jobs.page_manifest(spark, world["data_dir"]).collect()
    }
    assert got == want_manifest


def test_recrawl_list(spark, world):
    want = {}
    frontier = {(r["board"], p) for r in world["reqs"] for p in pages_of(r, world["latest"])}
    for board, p in frontier:
        url = f"{SITE}/bbs/{board}/index{p}.html"
        reason, kept = world["page_state"](url)
        if reason == "not_fetched":
            want[url] = "listing_missing"
        for _, e in kept:
            if world["post_outcome"](e["link"]) == "not_fetched":
                want.setdefault(SITE + pystrip(e["link"]), "post_missing")
    got = {r.url: r.reason for r in jobs.recrawl_list(spark, world["data_dir"]).collect()}
    assert got == want


def test_backfill_positions(spark, world):
    want = []
    for root, board in {(r["root"], r["board"]) for r in world["reqs"]}:
        last = world["latest"].get(board)
        if not last:
            continue
        for p in range(last, 0, -1):
            reason, kept = world["page_state"](f"{SITE}/bbs/{board}/index{p}.html")
            if reason:
                continue
            for pos, e in kept:
                if world["post_outcome"](e["link"]) is None:
                    want.append((root, board, p, pos))
    got = [(r.root, r.crawl_board, r.page_index, r.pos) for r in jobs.backfill_board(spark, world["data_dir"]).collect()]
    assert sorted(got) == sorted(want)
    # Rows come ordered by board, then page and position descending.
    keys = [(b, -p, -pos) for _, b, p, pos in got]
    assert keys == sorted(keys)
