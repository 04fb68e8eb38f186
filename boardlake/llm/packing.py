"""Pack documents into token sequences of one length with little padding.

Shortest-pack-first over the length histogram: documents are cut into pieces of
at most one sequence, and only the number of pieces per length goes to the
driver.  Lengths are placed longest first, each into the packs with most room
left, by moving whole groups of equal packs at once.  The resulting patterns say
where the n-th piece of each length belongs, and pieces find their place by
their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlake.llm.texts import map_texts
from boardlake.session import materialize

# Id put after each document.
END_OF_DOCUMENT = 1
# How byte-level tokenizers cut a text before they merge bytes.
_PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast library gives up on very long runs of white space.
_LONG_BLANK = re.compile(r"(?<!\s)\s{10000}")
# Beyond these characters, what counts as a letter can differ between libraries.
_NOT_LATIN = re.compile(r"[^\x00-\u024F\u2010-\u2027\u2030-\u205E]")


def byte_alphabet() -> dict[str, int]:
    """The bytes by the characters that byte-level vocabularies write for them: their own if visible."""
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_ranks(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Ids of all byte sequences and of the special tokens, if the merges' order is that of the ids."""
    told = json.loads(tokenizer)
    vocabulary, special = told["model"]["vocab"], {t["content"]: t["id"] for t in told["added_tokens"]}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in told["model"]["merges"]]
    ids = [vocabulary[m] for m in merged]
    if told["normalizer"] or told["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
        return None
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


def encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as little-endian 32-bit numbers.

    tokenizer is the JSON text of a tokenizer.  Where its rules allow, Latin text
    is merged by a library that does the same several times faster.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    exact, ranks = Tokenizer.from_str(tokenizer), merge_ranks(tokenizer)
    fast = ranks and Encoding("ranks", pat_str=_PRETOKENS, mergeable_ranks=ranks[0], special_tokens=ranks[1])

    def ids(text: str) -> list[int]:
        if not fast or _NOT_LATIN.search(text) or _LONG_BLANK.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return lambda texts: [np.array(ids(text), "<u4").tobytes() for text in texts]


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of packs, lengths in each) such that every length is placed as often as it counts."""
    open_packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        rooms = sorted((r for r in open_packs if r >= length), reverse=True)
        while left and rooms:
            room = rooms[0]
            n, lengths = open_packs[room].pop()
            if n > left:
                open_packs[room].append((n - left, lengths))
            moved = min(n, left)
            left -= moved
            if not open_packs[room]:
                del open_packs[room]
                rooms.pop(0)
            if room - length >= length and room - length not in open_packs:
                rooms = sorted([*rooms, room - length], reverse=True)
            open_packs[room - length].append((moved, [*lengths, length]))
        each = capacity // length
        for n, copies in ((left // each, each), (1, left % each)):
            if n and copies:
                open_packs[capacity - copies * length].append((n, [length] * copies))
    return [pack for packs in open_packs.values() for pack in packs]


def places(patterns: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For runs of ranks within a length: first rank, its sequence and the offset there."""
    rows, used, sequence = [], defaultdict(int), 0
    for n, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    length, rank, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return {"length": length, "rank": rank, "sequence": first, "offset": offset}


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), doc_tokens
    (ids of the document), sequence_id and offset, and with with_ids also ids.
    Every document ends with END_OF_DOCUMENT, so a null or empty text is that id
    alone.  Repeated rows are packed repeatedly; an empty table gives an empty one.
    """
    tokenizer = Path(tokenizer_file).read_text()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def start() -> Callable[[list[str]], dict]:
        encode, seen = encoder(tokenizer), defaultdict(int)
        part = TaskContext.get().partitionId()

        def cut(texts: list[str]) -> dict:
            pieces = []
            for data in encode(texts):
                data += end
                own = []
                for at in range(0, len(data), 4 * capacity):
                    piece = data[at : at + 4 * capacity]
                    length = len(piece) // 4
                    ids = np.frombuffer(piece, "<i4") if with_ids else None
                    own.append({"start": at // 4, "length": length, "ids_crc32": zlib.crc32(piece), "nth": seen[length], "ids": ids})
                    seen[length] += 1
                pieces.append((len(data) // 4, own))
            return {"part": [part] * len(texts), "doc_tokens": [n for n, _ in pieces], "pieces": [p for _, p in pieces]}

        return cut

    fields = "part int, doc_tokens bigint, pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint, nth: bigint, ids: array<int>>>"
    pieces = map_texts(docs, start, fields).select("doc_id", "part", "doc_tokens", F.inline("pieces"))
    pieces = materialize(pieces if with_ids else pieces.drop("ids"), "pieces")

    # Rank among all pieces of a length: those of earlier parts, then those before it in its part.
    sizes = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "piece-counts")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}
    ranked = pieces.join(sizes.drop("count"), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("nth"))

    table = places(pack_histogram(counts, capacity))
    keys = (table["length"] << 44) + table["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            sequence = pa.array(table["sequence"][at] + rank - table["rank"][at])
            made = [batch.column(c) for c in columns] + [sequence, pa.array(table["offset"][at])]
            yield pa.RecordBatch.from_arrays(made, names=[*columns, "sequence_id", "offset"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    types = {f.name: f.dataType.simpleString() for f in ranked.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    return ranked.select(*columns, "rank").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
