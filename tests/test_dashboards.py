"""Dashboard, filter and account jobs against plain Python over the current posts."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from boardlake import jobs

HAN = r"㐀-䶿一-鿿豈-﫿々〇"


@pytest.fixture(scope="module")
def world(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return data_dir, jobs.current_posts(spark, data_dir).collect()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want):
    got, want = rows(df), sorted(map(tuple, want), key=repr)
    assert got == want and got


def ranked(counts, k):
    """[(key, n)] of the k most frequent keys, ties by key."""
    return sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]


def by_tag(push):
    return tuple(sum(c.push_tag == tag for c in push) for tag in "推噓→")


def account(author):
    m = re.fullmatch(r"(\S+) \((.*)\)", author or "", re.S)
    return (m[1], m[2]) if m else ((author or "").strip() or None, None)


def test_filters(spark, world):
    d, posts = world
    same(jobs.keyword_filter(spark, d), [(p.source_url, p.board, p.title, p.ts) for p in posts if p.board == "Hearsay"])
    lo, hi = dt.datetime(2019, 12, 24), dt.datetime(2020, 1, 1)
    assert rows(jobs.time_range(spark, d)) == sorted(((p.source_url, p.ts, p.day) for p in posts if lo <= p.ts < hi), key=repr)
    hits = {p.source_url: sum(c.push_tag == "噓" and c.push_userid == "pushbot01" for c in p.push) for p in posts}
    assert rows(jobs.nested_match(spark, d)) == sorted(((u, n) for u, n in hits.items() if n), key=repr)
    either = [(p.source_url,) for p in posts if {"噓"} <= {c.push_tag for c in p.push} and "pushbot01" in {c.push_userid for c in p.push}]
    assert rows(jobs.flattened_match(spark, d)) == sorted(either, key=repr)


def test_counts_by_board_and_day(spark, world):
    d, posts = world
    days, activity, moods = Counter(p.day for p in posts), defaultdict(lambda: [0, 0]), defaultdict(lambda: (0, 0, 0))
    for p in posts:
        activity[p.board, p.day][0] += 1
        activity[p.board, p.day][1] += len(p.push)
        if p.push:
            moods[p.board, p.day] = tuple(map(sum, zip(moods[p.board, p.day], by_tag(p.push))))
    span = (max(days) - min(days)).days + 1
    same(jobs.date_histogram(spark, d), [(day, days[day]) for i in range(span) for day in [min(days) + dt.timedelta(i)]])
    same(jobs.board_daily_activity(spark, d), [(*k, *v) for k, v in activity.items()])
    same(jobs.board_daily_sentiment(spark, d), [(*k, *v) for k, v in moods.items()])


def test_counts_by_post(spark, world):
    d, posts = world
    same(jobs.post_reaction_counts(spark, d), [(p.source_url, *by_tag(p.push), by_tag(p.push)[0] - by_tag(p.push)[1]) for p in posts])
    same(jobs.post_comment_stats(spark, d), [
        (p.source_url, len(p.push), len({c.push_userid for c in p.push} - {None}), sum(c.push_ip is None for c in p.push), sum(c.push_datetime is None for c in p.push))
        for p in posts
    ])
    hot = defaultdict(dict)
    for p in posts:
        hot[p.day][p.source_url] = len(p.push)
    same(jobs.hot_posts(spark, d), [(day, i, u, n) for day, urls in hot.items() for i, (u, n) in enumerate(ranked(urls, 3), 1)])


def test_top_authors_and_commenters(spark, world):
    d, posts = world
    authors = Counter(p.author for p in posts if p.author is not None and len(p.author) <= 256)
    same(jobs.top_terms(spark, d), [(i, a, n) for i, (a, n) in enumerate(ranked(authors, 10), 1)])
    users, on, boards = Counter(), defaultdict(set), defaultdict(Counter)
    for p in posts:
        for c in p.push:
            users[c.push_userid] += 1
            on[c.push_userid].add(p.source_url)
            if p.board is not None:
                boards[p.board][c.push_userid] += 1
    same(jobs.nested_terms(spark, d), [(i, u, n, len(on[u])) for i, (u, n) in enumerate(ranked(users, 20), 1)])
    same(jobs.top_commenters(spark, d), [(b, i, u, n) for b, c in boards.items() for i, (u, n) in enumerate(ranked(c, 5), 1)])


def test_titles(spark, world):
    d, posts = world
    categories, threads = defaultdict(lambda: [0, 0]), defaultdict(list)
    for p in posts:
        if p.board is None:
            continue
        m = re.match(r"(?:Re: |Fw: )?\[(.*?)\]", p.title or "", re.S)
        categories[p.board, m and m[1]][0] += 1
        categories[p.board, m and m[1]][1] += (p.title or "").startswith("Re: ")
        if p.title is not None:
            threads[p.board, re.sub(r"^(?:Re: |Fw: )+", "", p.title).strip()].append(p)
    same(jobs.title_category_counts(spark, d), [(*k, *v) for k, v in categories.items()])
    want = []
    for key, group in threads.items():
        plain = [(p.ts, p.source_url) for p in group if not re.match("Re: |Fw: ", p.title)]
        want.append((*key, len(group), sum(p.title.startswith("Re: ") for p in group), min(p.ts for p in group), min(plain)[1] if plain else None))
    same(jobs.thread_groups(spark, d), want)


def test_accounts(spark, world):
    d, posts = world
    same(jobs.author_accounts(spark, d), [(p.source_url, *account(p.author)) for p in posts])
    wrote, said, boards, ips = Counter(), Counter(), defaultdict(set), defaultdict(set)
    for p in posts:
        who = account(p.author)[0]
        uses = [(who, p.ip)] + [(c.push_userid, c.push_ip) for c in p.push]
        wrote[who] += 1
        said.update(c.push_userid for c in p.push)
        for user, ip in uses:
            boards[user] |= {p.board} - {None}
            if user is not None and ip is not None:
                ips[ip].add(user)
    same(jobs.user_activity_profile(spark, d), [(u, wrote[u], said[u], len(b)) for u, b in boards.items() if u is not None])
    shared = Counter((a, b) for users in ips.values() for a in users for b in users if a < b)
    same(jobs.shared_ip_accounts(spark, d), [(*pair, n) for pair, n in shared.items()])


def test_comment_times(spark, world):
    d, _ = world
    stamped = [r for r in jobs.comment_timestamps(spark, d).collect() if r.comment_ts]
    hours = Counter(r.comment_ts.replace(minute=0) for r in stamped)
    same(jobs.hourly_comment_histogram(spark, d), hours.items())
    user = {(r.source_url, r.pos): r.push_userid for r in jobs.flatten_comments(spark, d).collect()}
    minutes = Counter((r.source_url, user[r.source_url, r.pos], r.comment_ts) for r in stamped)
    assert rows(jobs.comment_floods(spark, d)) == sorted(((*k, n) for k, n in minutes.items() if n >= 3), key=repr)
    at, on = defaultdict(list), defaultdict(set)
    for r in stamped:
        who = user[r.source_url, r.pos]
        at[r.source_url].append((who, r.comment_ts))
        on[who].add(r.source_url)
    met = defaultdict(set)
    for url, acts in at.items():
        for a, s in acts:
            for b, t in acts:
                if a < b and abs((s - t).total_seconds()) <= 300:
                    met[a, b].add(url)
    same(jobs.coordinated_accounts(spark, d), [(a, b, len(u), len(u) / min(len(on[a]), len(on[b]))) for (a, b), u in met.items() if len(u) >= 3])


def test_sketches_stay_within_their_bounds(spark, world):
    d, posts = world
    sizes, terms = defaultdict(list), defaultdict(Counter)
    for p in posts:
        if p.board is not None:
            sizes[p.board].append(len(p.push))
            terms[p.board].update(re.findall(rf"[{HAN}]|(?:(?![{HAN}_])\w)+", (p.title or "").lower()))
    for r in jobs.approx_comments_per_post_quantiles(spark, d).collect():
        x = sorted(sizes[r.board])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank, slack = math.ceil(q * len(x)), max(1, len(x) / 100)
            assert any(v == value and abs(i - rank) <= slack for i, v in enumerate(x, 1))
    heavy = {(r.board, r.term): r.count_est for r in jobs.approx_heavy_title_terms(spark, d).collect()}
    for board, counts in terms.items():
        total = sum(counts.values())
        assert {t for t, n in counts.items() if n >= 0.01 * total} <= {t for b, t in heavy if b == board}
    assert all(abs(n - terms[b][t]) <= 0.001 * sum(terms[b].values()) for (b, t), n in heavy.items())


def test_routes_and_growth(spark, world):
    d, _ = world
    docs = jobs.post_documents(spark, d).collect()
    same(jobs.daily_route(spark, d), [(r.capture_id, r.ts.date(), f"arch_{r.ts.date()}") for r in docs])
    seen, want = {}, []
    for r in sorted(docs, key=lambda r: (r.fetched_at, r.capture_id)):
        if old := seen.get(r.source_url):
            want.append((r.capture_id, r.source_url, old.capture_id, len(old.push), len(r.push), len(r.push) - len(old.push)))
        seen[r.source_url] = r
    same(jobs.new_comments_between_captures(spark, d), want)


def test_archive_and_old_store(spark, world):
    d, posts = world
    stored = jobs.import_store_export(spark, d).collect()
    crawled, best, copies = {p.source_url: p for p in posts}, {}, Counter(p.source_url for p in posts)
    for r in stored:
        copies[r.source_url] += 1
        if r.source_url is not None and (len(r.push), r.doc_key, r.day, r.root) > (best.get(r.source_url, (-1,))):
            best[r.source_url] = (len(r.push), r.doc_key, r.day, r.root, r)
    diff = [(u, b[0], len(crawled[u].push), b[4].article == crawled[u].article, b[4].title == crawled[u].title) for u, b in best.items() if u in crawled]
    same(jobs.store_crawl_diff(spark, d), diff)
    archive = jobs.consolidated_archive(spark, d).collect()
    assert sum(r.copies for r in archive) == len(posts) + len(stored)
    for r in archive:
        if r.source_url is not None:
            chosen = crawled.get(r.source_url) or best[r.source_url][4]
            assert (r.title, r.article, r.push, r.ts.date(), r.copies) == (chosen.title, chosen.article, chosen.push, r.day, copies[r.source_url])
            assert r.origin == ("crawl" if r.source_url in crawled else "store")
    months = Counter(r.ts.strftime("%Y-%m") for r in archive)
    trends = jobs.saved_search_trends(spark, d).collect()
    assert all(0 <= r.posts <= months[str(r.month)[:7]] for r in trends) and any(r.posts for r in trends)
    assert all(r.share is None or abs(r.share - r.posts / months[str(r.month)[:7]]) < 1e-12 for r in trends)


def test_trending_terms(spark, world):
    d, posts = world
    weeks, n = defaultdict(list), Counter()
    for p in posts:
        terms = set()
        for text in ((p.title or "").lower(), (p.article or "").lower()):
            terms |= {m[1] for m in re.finditer(rf"(?=([{HAN}]{{2}}))", text)} | set(re.findall(rf"(?:(?![{HAN}_])\w)+", text))
        weeks[p.day - dt.timedelta(p.day.weekday())].append(terms)
        n.update(terms)
    want = []
    for week, held in weeks.items():
        counts = Counter(t for terms in held for t in terms)
        scored = {t: (c / len(held) - n[t] / len(posts)) * (c / len(held)) / (n[t] / len(posts)) for t, c in counts.items() if c >= 3}
        top = sorted(((-round(s, 12), t) for t, s in scored.items() if s > 0))[:10]
        want += [(week, i, counts[t], -s) for i, (s, t) in enumerate(top, 1)]
    got = [(r.week, r.rank, r.posts, round(r.score, 12)) for r in jobs.trending_terms(spark, d).collect()]
    assert {(w, i): s for w, i, _, s in got} == pytest.approx({(w, i): s for w, i, _, s in want})


def test_topic_terms(spark, world):
    d, _ = world
    found = jobs.topic_terms(spark, d).collect()
    for topic in {r.topic for r in found}:
        own = sorted((r for r in found if r.topic == topic), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1)) and len(own) <= 10
        assert [(-r.weight, r.term) for r in own] == sorted((-r.weight, r.term) for r in own) and own[-1].weight > 0


def test_scheduled_crawls_add_up(spark, world):
    d, _ = world
    runs, once = jobs.scheduled_crawl_store(spark, d).collect(), jobs.ingest_range(spark, d).collect()
    assert sum(r.posts for r in runs) == len(once)
    assert sum(r.new_posts for r in runs) == len({(p.root, p.source_url) for p in once})
    for root in {r.root for r in runs}:
        total = 0
        for r in sorted((r for r in runs if r.root == root), key=lambda r: r.month):
            total += r.posts
            assert r.stored_posts == total
