"""Remove word passages that occur more than once in a corpus, with suffix automata.

A window is a run of `window` words.  Each window is represented by its anchor, the
short word sequence in it with the smallest hash, so equal windows have equal
anchors wherever they lie.  Windows that follow each other mostly share an anchor
and form one passage.  Passages whose anchor occurs nowhere else are unique and are
left alone.  All others are reference text, dealt into shards by anchor: a suffix
automaton of each shard counts where its passages continue each other's words, and
every window that it meets more than once is a repeat.

Each automaton goes to the passages that can match it instead of to all documents,
so the work grows with the corpus and not with its square.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.llm.blocks import whole_runs
from boardlake.llm.decontamination import Automaton, merged
from boardlake.llm.texts import map_texts
from boardlake.session import materialize

# Passages of a shard, which bounds its automaton to some 100,000 words.
SHARD = 2000
# An anchor that occurs more often is replaced by the windows themselves.
COMMON = 10_000
# Passages handed on at once, and bytes of a text hashed at once.
SLICE, CHUNK = 1 << 14, 1 << 20
# Odd, so that its powers have inverses modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(0xFFFFFFFF)


def split_words(text: str) -> tuple[bytes, np.ndarray]:
    """The words of a text joined by one blank, and where each starts; the last entry is past the end."""
    joined = b" ".join(text.encode().split())
    if not joined:
        return joined, np.zeros(1, np.int64)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], blanks + 1, [len(joined) + 1]))


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    return np.cumprod(np.full(n, _BASE, np.uint64)), np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))


def _run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values in each span, wherever it starts."""
    powers, inverse = _powers(1 << max(12, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    x = (sums[end] - sums[start]) * inverse[start]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sequence_hashes(joined: bytes, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive words."""
    hashes, first, n = [], 0, len(at) - 1
    while first < n:  # some words at a time, as every letter takes several whole numbers
        upto = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK)) - 1)
        letters = np.frombuffer(joined[at[first] : at[upto]], np.uint8).astype(np.uint64)
        hashes.append(_run_hashes(letters, at[first:upto] - at[first], at[first + 1 : upto + 1] - at[first] - 1))
        first = upto
    start = np.arange(n - size + 1)
    return _run_hashes(np.concatenate(hashes), start, start + size)


def anchors(joined: bytes, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and the first and last start of the windows that it represents."""
    if len(at) <= window:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    size = max(1, window // 3)
    hashes = _sequence_hashes(joined, at, size)
    # Hash above, place below: the least of a window is its smallest hash, the leftmost of equal ones.
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, window - size + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return hashes[place[first]].view(np.int64), first.astype(np.int32), last.astype(np.int32)


def _profile(texts: list[str], window: int) -> dict:
    made: dict[str, list] = defaultdict(list)
    for text in texts:
        joined, at = split_words(text)
        made["n_words"].append(len(at) - 1)
        made["whole"].append(hashlib.sha256(joined).hexdigest())
        for name, values in zip(("anchor", "first", "last"), anchors(joined, at, window), strict=True):
            made[name].append(values)
    return made


def _passages(likely: DataFrame, window: int) -> DataFrame:
    """One row per passage with a repeated anchor: id, text_hash, start, key (of its shard) and words.

    A common anchor can have more passages than an automaton should hold; each of
    its windows is a passage of its own, under the window's hash.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("marks")
            held = [marks.flatten().field(c).to_pylist() for c in ("anchor", "first", "last", "common")]
            ends = np.cumsum(marks.value_lengths().to_numpy()).tolist()
            rows: list[tuple] = []
            for n, text in enumerate(batch.column("text")):
                joined, places = split_words(text.as_py())
                at = places.tolist()
                for mark in range(ends[n - 1] if n else 0, ends[n]):
                    anchor, first, last, common = (c[mark] for c in held)
                    if common:
                        for start in range(first, last + 1):
                            part = joined[at[start] : at[start + window] - 1]
                            rows.append((n, start, xxhash.xxh3_64_intdigest(part) - (1 << 63), part))
                    else:
                        rows.append((n, first, anchor, joined[at[first] : at[last + window] - 1]))
                    if len(rows) >= SLICE:
                        yield _batch(batch, rows)
                        rows = []
            yield _batch(batch, rows)

    return likely.mapInArrow(cut, "id bigint, text_hash bigint, start int, key bigint, words binary")


def _batch(texts: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    row, start, key, words = zip(*rows, strict=True) if rows else [()] * 4
    ids = texts.select(["id", "text_hash"]).take(pa.array(row, pa.int32()))
    made = [pa.array(start, pa.int32()), pa.array(key, pa.int64()), pa.array(words, pa.binary())]
    return pa.RecordBatch.from_arrays([*ids.columns, *made], ["id", "text_hash", "start", "key", "words"])


class ShardAutomaton(Automaton):
    """Suffix automaton of passages that counts how often each window occurs in them."""

    def repeats(self, passages: list[bytes], copies: list[int]) -> list[list[int]]:
        """Per passage, the starts of its windows that occur more than once."""
        texts = [[self.words.setdefault(w, len(self.words)) for w in p.split()] for p in passages]
        for words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        seen: dict[int, int] = defaultdict(int)
        ends = []
        for words, n in zip(texts, copies, strict=True):
            states, at = [], 0
            for length, word in enumerate(words, 1):
                at = self.step[at][word]
                if length >= self.window:
                    while self.longest[self.link[at]] >= self.window:
                        at = self.link[at]
                    states.append(at)
                    seen[at] += n
            ends.append(states)
        return [[start for start, state in enumerate(states) if seen[state] > 1] for states in ends]


def _judge(passages: DataFrame, window: int) -> DataFrame:
    """key and digest of every passage that holds repeats, and the starts of these windows in it."""
    texts = passages.groupBy("key", "words").agg(F.count("*").alias("copies")).repartition("key").sortWithinPartitions("key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_runs(batches, "key", SHARD):
            found = ShardAutomaton(window).repeats(shard.column("words").to_pylist(), shard.column("copies").to_pylist())
            held = pa.array([bool(starts) for starts in found])
            kept = shard.select(["key", "words"]).append_column("repeats", pa.array(found, type=pa.list_(pa.int32())))
            yield from kept.filter(held).to_batches()

    found = texts.mapInArrow(search, "key bigint, words binary, repeats array<int>")
    return found.select("key", F.xxhash64("words").alias("digest"), "repeats")


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words that are left of each text, and the removed word spans."""
    for batch in batches:
        made: dict[str, list] = defaultdict(list)
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
            words, spans = text.encode().split(), merged([(s, s + window) for s in starts])
            ends = [0, *(e for _, e in spans)]
            left = [w for a, b in zip(ends, [*(s for s, _ in spans), len(words)], strict=True) for w in words[a:b]]
            kept = b" ".join(left)
            made["kept"].append(kept.decode())
            made["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            made["spans"].append([{"start": a, "end": b} for a, b in spans])
        columns = [batch.column("id"), batch.column("text_hash"), pa.array(made["kept"], pa.string()), pa.array(made["kept_sha256"], pa.string())]
        spans = pa.array(made["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([*columns, spans], ["id", "text_hash", "kept", "kept_sha256", "spans"])


def remove_repeated_passages(docs: DataFrame, window: int = 35, common: int = COMMON) -> DataFrame:
    """One row per document without the words of windows that occur again anywhere.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by a
    blank), spans (removed words, end exclusive) and kept (the words left; null if
    nothing was removed).  Words are runs of anything but ASCII white space and are
    compared as they are.  All places of a repeated window go, the first included,
    so exact copies of `window` words or more lose everything.  Null texts have no
    words; repeated rows come back repeated, as copies of each other.
    """
    # Rows are told apart by text; the id only spreads the copies of a text over partitions.
    keys = ["id", "text_hash"]
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    profile = materialize(map_texts(
        texts, lambda: lambda found: _profile(found, window),
        "n_words bigint, whole string, anchor array<bigint>, first array<int>, last array<int>", ("doc_id", *keys),
    ), "text-anchors")
    places = profile.select(*keys, F.inline(F.arrays_zip("anchor", "first", "last")))
    # Written first, so that adaptive execution can split the join at a very common anchor.
    repeated = materialize(places.groupBy("anchor").count().where("count > 1"), "repeated-anchors")
    mark = F.struct("first", "last", "anchor", (F.col("count") > common).alias("common"))
    marked = places.join(repeated, "anchor").groupBy(*keys).agg(F.collect_set(mark).alias("marks"))
    likely = materialize(texts.join(marked, keys).select(*keys, "text", "marks"), "repeating-texts")

    passages = _passages(likely, window)
    repeats = _judge(passages, window)
    starts = (
        passages.select(*keys, "start", "key", F.xxhash64("words").alias("digest")).join(repeats, ["key", "digest"])
        .select(*keys, F.explode(F.transform("repeats", lambda r: r + F.col("start"))).alias("start"))
        .groupBy(*keys).agg(F.collect_set("start").alias("starts"))
    )
    cut = likely.join(starts, keys).select(*keys, "text", "starts").mapInArrow(
        lambda batches: _without(batches, window),
        "id bigint, text_hash bigint, kept string, kept_sha256 string, spans array<struct<start: bigint, end: bigint>>",
    ).dropDuplicates(keys)
    gone = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return profile.join(cut, keys, "left").select(
        "doc_id", "n_words", F.coalesce(gone, F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")).alias("spans"), "kept",
    )
