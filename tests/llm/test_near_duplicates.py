"""Near-duplicate groups against brute force over small made-up tables."""

import random

import numpy as np
import pytest
import xxhash

from boardlake.llm import embedding_dedup, simhash
from boardlake.llm.blocks import spanning_edges

DOCS = "doc_id bigint, text string, fp string, row int, group string"


def components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def plain_fingerprint(text, n=4):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).translate(dict.fromkeys([9, 10, 11, 12, 13], 32)).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "É a b"), (7, "é a b")]
    for i in range(10, 70):
        text = rng.choices(words, k=300)
        rows.append((i, " ".join(text)))
        for copy in range(i % 4):
            text[rng.randrange(300)] = "changed"
            rows.append((1000 + 10 * i + copy, "\n".join(text)))
    return rows


def test_simhash_groups_equal_brute_force(spark):
    rows = made_up_documents()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(prints, near)
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], DOCS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_simhash_of_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "p q r s t u")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_groups(docs).collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert sorted((r.doc_id or 0) for r in simhash.drop_near_duplicates(docs).collect()) == [0, 7]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shared", range(1, 8))
def test_covering_positions_meet_every_agreement(shared):
    from itertools import combinations

    chosen = simhash.covering_positions(shared)
    assert all(any(set(c) <= set(s) for c in chosen) for s in combinations(range(8), shared))


def test_spanning_edges_keep_components():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 300, 200), rng.integers(0, 300, 200)
    u, v = spanning_edges(a, b)
    ids = sorted({*a.tolist(), *b.tolist()})
    assert components(ids, zip(a.tolist(), b.tolist())) == components(ids, zip(u.tolist(), v.tolist()))
    assert len(u) < len(ids)


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)  # several blocks per label
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        v = rng.normal(size=24) if i % 5 or not rows else np.array(rows[-1][1]) + rng.normal(size=24) * 0.2
        rows.append((i, [float(x) for x in v], 0 if i % 3 else 1))
    rows += [(300 + i, rows[7][1], rows[7][2]) for i in range(5)]
    odd = [(400, None, 0), (401, [0.0] * 24, 0), (402, [float("nan")] + [1.0] * 23, 0), (403, [None] + [1.0] * 23, 0),
           (404, rows[7][1], None), (405, [float("inf")] + [1.0] * 23, 0), (406, [], 0), (407, rows[7][1][:12], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: g for i, _, g in rows}
    near = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    want = components([i for i, _, _ in rows + odd], near)
    links = {i: sum(i in pair for pair in near) for i in want}
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<double>, label int, node int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_groups(table).collect()}
    assert near and got == {i: (links[i], want[i], want[i] == i) for i in want}
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0
    assert embedding_dedup.embedding_groups(table.where("vec_id = 7")).collect()[0].n_links == 0
