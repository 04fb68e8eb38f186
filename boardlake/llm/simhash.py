"""SimHash near-duplicates, found through an inverted index over fingerprint bytes.

Two fingerprints that differ in at most k bits differ in at most k of their 8
bytes, so at least 8 - k byte positions agree.  The index posts every distinct
fingerprint under a small family of position triples, chosen so that any 8 - k
agreeing positions contain one of them.  Within a posting list the agreeing
positions of each pair are tallied, pairs below the guaranteed count are
dropped, and the rest are verified by their bit distance.  Only a spanning
forest of the links leaves a task, so a large group of copies adds rows in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.llm.blocks import forest, split_groups, whole_runs
from boardlake.llm.texts import map_rows, map_texts
from boardlake.operators.components import connected_components
from boardlake.session import materialize

# Shingles hashed at a time, which bounds the memory a very long text needs.
_CHUNK = 1 << 16
# Fingerprints of one posting list that a task compares with each other at once.
BLOCK = 2048


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash: a bit is set if more than half of the shingle hashes set it.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        pairs = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK], strict=True)
        h = np.array([hashed(joined[s:e], 42) for s, e in pairs], "<u8")
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def _fingerprint_all(shingle: int):
    return lambda: lambda texts: {"fp": [fingerprint(t, shingle) for t in texts]}


def covering_positions(shared: int) -> list[tuple[int, ...]]:
    """Position sets of up to three bytes, such that any `shared` of the 8 positions hold one."""
    size = min(3, shared)
    left = {frozenset(c) for c in combinations(range(8), shared)}
    chosen = []
    while left:
        best = max(combinations(range(8), size), key=lambda c: sum(s.issuperset(c) for s in left))
        chosen.append(best)
        left = {s for s in left if not s.issuperset(best)}
    return chosen


def _mask(positions: tuple[int, ...]) -> int:
    """The signed 64-bit number whose bits are set in these bytes."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - 2**64 if 7 in positions else mask


def _links(fp: np.ndarray, run: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs within runs of equal `run` values, which are adjacent."""
    at, step = np.arange(len(fp)), 1
    while len(at := at[at + step < len(fp)]) and len(at := at[run[at] == run[at + step]]):
        x = fp[at] ^ fp[at + step]
        tally = (x.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = at[(tally >= 8 - max_bits) & (np.bitwise_count(x.view(np.uint64)) <= max_bits)]
        if len(near):
            yield fp[near], fp[near + step]
        step += 1


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct values of `fp` within max_bits of each other."""
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be 1 to 7: beyond, no byte needs to agree")
    keys = [
        F.struct(
            F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(_mask(c))).alias("bytes")
        )
        for i, c in enumerate(covering_positions(8 - max_bits))
    ]
    postings = prints.select("fp").distinct().select("fp", F.inline(F.array(*keys)))
    tasks = split_groups(postings, ["positions", "bytes"], "fp", BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, "task"):
            fp = part.column("fp").to_numpy()
            for a, b in forest(_links(fp, part.column("task").to_numpy(), max_bits)):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return tasks.select("task", "fp").mapInArrow(run, "a bigint, b bigint")


def simhash_classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, group, component_id) for every distinct fingerprint.

    Fingerprints within max_bits are linked; group is the smallest fingerprint
    that links reach, component_id the smallest doc_id carrying one of the
    group's fingerprints (null if all of them are null).
    """
    own = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-classes")
    reached = connected_components(similar_fingerprints(own, max_bits))
    classes = own.join(reached.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group")
    )
    classes = materialize(classes, "simhash-groups")
    smallest = classes.groupBy("group").agg(F.min("first").alias("component_id"))
    return classes.join(smallest, "group").select("fp", "group", "component_id")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that can be reached over links of at
    most max_bits differing bits.  Null and blank texts have fingerprint zero,
    which links like any other; repeated rows come back repeated; an empty table
    gives an empty one.
    """
    prints = materialize(map_texts(docs, _fingerprint_all(shingle), "fp bigint"), "simhash")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return prints.join(simhash_classes(prints, max_bits), "fp").select("doc_id", hexed, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of docs with one document left of each group: that with the smallest doc_id."""
    prints = map_rows(docs, _fingerprint_all(shingle), "fp bigint").withColumns(
        {"doc_id": F.col("row.doc_id"), "at": F.monotonically_increasing_id()}
    )
    prints = materialize(prints, "simhash-rows")
    first = (
        prints.join(simhash_classes(prints, max_bits), "fp")
        .groupBy("group")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "at")).alias("first"))
    )
    return prints.join(first.select("first.at"), "at", "left_semi").select("row.*")
