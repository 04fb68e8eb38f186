"""Search, sketches and graph jobs against brute-force versions in plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
import regex

from boardlake import jobs
from boardlake.operators import search as S
from boardlake.operators import sketches as SK
from boardlake.sources.tables import read_saved_searches

TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", flags=regex.V1)


def toks(text):
    return TOKEN.findall(text.lower()) if text else []


@pytest.fixture(scope="module")
def posts(spark, small_dir):
    return jobs.posts(spark, small_dir).checkpoint(eager=True)


@pytest.fixture(scope="module")
def local(posts):
    return [r.asDict(recursive=True) for r in posts.collect()]


def bm25(local, field, query, k):
    docs = {p["source_url"]: toks(p[field]) for p in local}
    n = len(docs)
    avgdl = sum(len(t) for t in docs.values()) / n
    q = list(dict.fromkeys(toks(query)))
    df = {t: sum(1 for d in docs.values() if t in d) for t in q}
    scores = {}
    for url, d in docs.items():
        tf = Counter(d)
        s = 0.0
        for t in q:
            if tf[t]:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(d) / avgdl))
        if s > 0:
            scores[url] = s
    best = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:k]
    return [(i + 1, u, s) for i, (u, s) in enumerate(best)]


def test_ranked_search_matches_brute_force(posts, local):
    got = [tuple(r) for r in S.ranked_search(posts, "Re 問卦", 10).orderBy("rank").collect()]
    want = bm25(local, "title", "Re 問卦", 10)
    assert [(r, u) for r, u, _ in got] == [(r, u) for r, u, _ in want]
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(got, want))


def test_token_filters_match_brute_force(posts, local):
    q = toks("FW 爆卦")
    got = {r.source_url for r in S.text_match(posts, "title", "FW 爆卦", "any").collect()}
    assert got == {p["source_url"] for p in local if set(q) & set(toks(p["title"]))}
    q = toks("Re: 問卦")
    got = {r.source_url for r in S.text_match(posts, "title", "Re: 問卦", "phrase").collect()}
    want = {
        p["source_url"]
        for p in local
        if any(toks(p["title"])[i : i + len(q)] == q for i in range(len(toks(p["title"]))))
    }
    assert got == want


def test_term_postings_match_brute_force(posts, local):
    got = {(r.term, r.source_url): (r.tf, r.df, r.dl) for r in S.term_postings(posts).collect()}
    df = Counter(t for p in local for t in set(toks(p["article"])))
    want = {}
    for p in local:
        t = toks(p["article"])
        for term, n in Counter(t).items():
            want[(term, p["source_url"])] = (n, df[term], len(t))
    assert got == want


def test_sketches_meet_their_bounds(posts, local):
    est = {(r.board, r.day): r.commenters_est for r in SK.approx_distinct_commenters(posts).collect()}
    true = defaultdict(set)
    for p in local:
        for c in p["push"]:
            true[(p["board"], p["day"])].add(c["push_userid"])
    for key, users in true.items():
        n = len(users)
        assert abs(est[key] - n) <= max(5, 0.05 * n)


def test_near_duplicates_include_exact_copies(spark, small_dir, local):
    got = {(r.source_url_a, r.source_url_b) for r in jobs.near_duplicate_articles(spark, small_dir).collect()}

    def shingles(t):
        return {tuple(t[i : i + 3]) for i in range(len(t) - 2)}

    sets = {p["source_url"]: shingles(toks(p["article"])) for p in local}
    urls = sorted(u for u, s in sets.items() if s)
    want = set()
    for i, a in enumerate(urls):
        for b in urls[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                want.add((a, b))
            elif j < 0.7:
                assert (a, b) not in got
    assert want <= got


def field_text(post, field):
    if field == "push_content":
        return " ".join(c["push_content"] for c in post["push"])
    return post[field]


def contains_run(t, q):
    return any(t[i : i + len(q)] == q for i in range(len(t) - len(q) + 1))


def test_batch_ranked_search_matches_brute_force(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    local = [r.asDict(recursive=True) for r in jobs.posts(spark, data_dir).collect()]
    searches = [r.asDict() for r in read_saved_searches(spark, data_dir).collect()]
    got = sorted(
        (r.search_id, r.rank, r.source_url) for r in jobs.batch_ranked_search(spark, data_dir).collect()
    )
    want = []
    n = len(local)
    for s in searches:
        q = toks(s["query"]) if s["query"] is not None else []
        if not q or s["field"] not in ("title", "article", "author", "push_content"):
            continue
        docs = {p["source_url"]: toks(field_text(p, s["field"])) for p in local}
        avgdl = sum(len(t) for t in docs.values()) / n
        qd = list(dict.fromkeys(q))
        df = {t: sum(1 for d in docs.values() if t in d) for t in qd}
        scored = []
        for url, d in docs.items():
            mode = s["mode"]
            ok = (
                (mode == "any" and set(q) & set(d))
                or (mode == "all" and set(q) <= set(d))
                or (mode == "phrase" and contains_run(d, q))
            )
            if not ok:
                continue
            tf = Counter(d)
            score = 0.0
            for t in qd:
                if tf[t]:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    score += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(d) / avgdl))
            scored.append((url, score))
        scored.sort(key=lambda kv: (-round(kv[1], 9), kv[0]))
        want += [(s["search_id"], i + 1, u) for i, (u, _) in enumerate(scored[: s["k"]])]
    assert got == sorted(want)
