"""Repeated passages, ranked search and the filter audit against brute force, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from boardlake.llm.filter_audit import audit_filters
from boardlake.llm.lexical_search import rank_documents
from boardlake.llm.substring_dedup import remove_repeated_passages

DOCS = "doc_id bigint, text string, source string, words string, anchor int"


def texts(seed: int, n: int, vocabulary: int, longest: int) -> list[str]:
    """Random word sequences, some of which take over passages of others."""
    rng = random.Random(seed)
    made: list[str] = []
    for _ in range(n):
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(longest))]
        if made and rng.random() < 0.6:
            other = rng.choice(made).split()
            at = rng.randrange(len(other) + 1)
            words[len(words) // 2 : len(words) // 2] = other[at : at + rng.randrange(30)]
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    return made


def table(spark, rows):
    """Documents with more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], DOCS)


def removed_by_hand(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(ws[k : k + window]) for ws in split for k in range(len(ws) - window + 1))
    out = []
    for (doc, _), ws in zip(rows, split, strict=True):
        gone = {j for k in range(len(ws) - window + 1) if seen[tuple(ws[k : k + window])] > 1 for j in range(k, k + window)}
        left = " ".join(w for k, w in enumerate(ws) if k not in gone)
        out.append((doc, len(ws), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "common"), [(7, 10_000), (7, 3), (1, 10_000), (35, 2)])
def test_repeated_passages_go_wherever_they_occur(spark, window, common):
    made = texts(3, 60, 400, 60)
    made += [made[0]] * 5 + ["a b " * 40, "é x " * 20, "", " \n", None, None]  # a copied text, one that repeats itself, odd ones
    rows = [(n, t) for n, t in enumerate(made)] + [(None, made[1]), (7, made[7])]
    found = remove_repeated_passages(table(spark, [(*r, "s") for r in rows]), window, common)
    got = found.select("doc_id", "n_words", "n_removed", "kept_sha256", "kept", "spans").collect()
    assert sorted([tuple(r[:4]) for r in got], key=str) == removed_by_hand(rows, window)
    for r in got:
        assert r.n_removed == sum(s.end - s.start for s in r.spans)
        assert r.kept is None if not r.n_removed else hashlib.sha256(r.kept.encode()).hexdigest() == r.kept_sha256


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0


def ranked_by_hand(docs, items, k):
    def terms(text):
        return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    held = [(doc, Counter(terms(t))) for doc, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for (doc, c), size in zip(held, sizes, strict=True):
            m = 75 + 25 * size * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, r, None if none else doc, -s) for r, (s, none, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("most_words", [500_000, 50])
def test_ranked_documents_are_the_best_of_all(spark, most_words):
    made = texts(5, 150, 90, 40)
    docs = [(n, t) for n, t in enumerate(made)] + [(200, made[3]), (201, made[3]), (3, made[3]), (None, made[3]), (202, ""), (203, None), (204, "W1 É w1é")]
    items = [(1, "w1 W2 w3 w1"), (2, made[3]), (3, " ".join(f"w{n}" for n in range(90))), (4, "nowhere"), (5, None), (6, ""), (2, "w5"), (None, "w6 é w1é")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = rank_documents(table(spark, [(*d, "s") for d in docs]).repartition(3), benchmark, 9, most_words)
    assert sorted([tuple(r) for r in found.collect()], key=str) == ranked_by_hand(docs, items, 9)


def test_ranked_documents_of_empty_tables(spark):
    no_items = spark.createDataFrame([], "item_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert rank_documents(table(spark, [(1, "a", "s")]), no_items).count() == 0
    assert rank_documents(table(spark, []), items).count() == 0


def audited_by_hand(docs, labels):
    fails = []
    for doc, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        mask = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in docs),
        }
        mine = [x for x in labels if x[0] == doc]
        fails.append((source or "", {k for k, v in mask.items() if v}, any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    out = {}
    for part in {p for p, *_ in fails}:
        rows = [x[1:] for x in fails if x[0] == part]
        total, found = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                hit, failing = [x for x in left if f in x[0]], [x for x in rows if f in x[0]]
                left = [x for x in left if f not in x[0]]
                total[f] += len(hit)
                found[order, step] = (len(left), len(hit), len(failing) - len(hit), sum(x[0] == {f} for x in rows), sum(x[1] for x in hit), sum(x[2] for x in hit))
        out |= {(part, o, s): (*v, total[o[s - 1]]) for (o, s), v in found.items()}
    return out


def test_filter_audit_agrees_with_every_order_run_by_hand(spark):
    rng = random.Random(8)
    made = [" ".join(rng.choice(["Ab", "c", "d$", "EF", "é"]) + str(rng.randrange(30)) for _ in range(rng.randrange(90))) for _ in range(50)]
    made += [made[0], made[0], made[9], "", None, "A\x0bB\x0cC D", "lower words only " * 30]
    docs = [(n, t, rng.choice(["x", "y", "", None])) for n, t in enumerate(made)] + [(5, made[5], "x"), (None, made[5], "x")]
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 50, 2)] + [(4, 1, 1), (None, 1, 1)]
    found = audit_filters(table(spark, docs), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    # A null doc_id has no label: it joins nothing.
    expected = audited_by_hand(docs, [x for x in labels if x[0] is not None])
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected
    assert found.count() == len(expected)
    assert audit_filters(table(spark, []), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
