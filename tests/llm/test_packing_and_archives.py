"""Round trips of packed sequences and of web archives."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from boardlake.llm import jobs, packing, warc
from boardlake.session import new_output_dir


def test_ids_equal_the_tokenizers():
    text = open(jobs.tokenizer_file()).read()
    plain, rng = Tokenizer.from_str(text), random.Random(3)
    letters = " \n\t\r\u0085\x1c　ab'sé1²ª,._-中😀­…" + "x" * 10
    texts = ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)] + ["", "a <|endoftext|> b", "b" * 100_000]
    made = packing.encoder(text)(texts)
    assert made == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_patterns_place_every_length():
    rng = random.Random(1)
    counts = {rng.randrange(1, 513): rng.randrange(1, 10_000) for _ in range(200)} | {1: 100_000, 512: 7}
    patterns = packing.pack_histogram(counts, 512)
    placed = Counter()
    for n, lengths in patterns:
        assert n > 0 and sum(lengths) <= 512
        for length in lengths:
            placed[length] += n
    assert placed == counts
    total = sum(length * n for length, n in counts.items())
    assert total / (512 * sum(n for n, _ in patterns)) > 0.97


def test_packed_pieces_give_back_every_document(spark):
    rows = [(1, None), (2, ""), (3, "word " * 5000), (None, "x"), (5, "same"), (5, "same")] + [(i, "a b " * (i * 7)) for i in range(10, 60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, length int")
    pieces = packing.pack_documents(docs, jobs.tokenizer_file(), 256, with_ids=True).collect()
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    sequences, texts = {}, {}
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, p.ids))
    for places in sequences.values():
        upto = 0
        for offset, length in sorted(places):
            assert offset == upto
            upto += length
        assert upto <= 256
    for doc_id, text in rows:
        if doc_id != 5:
            ids = [i for _, piece in sorted(texts[doc_id]) for i in piece]
            assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert len(texts[5]) == 2
    assert packing.pack_documents(docs.limit(0), jobs.tokenizer_file()).count() == 0


def test_archives_give_back_every_page(spark):
    tricky = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [(1, "http://a/\r\nX: y", None), (2, None, ""), (3, "u", "b" * 999), (4, "u", "b" * 999), (5, "u", "c" * 1000), (6, "v", "c" * 1000),
            (7, "w", "c" * 1000), (8, "w", tricky * 9000), (9, "w", tricky), (10, "w", "d" * 2000), (10, "w", "d" * 2000),
            (None, "a", None), (None, "b", None), (None, "b", None), (11, "w", "e" * 2000), (12, "x", "e" * 2000), (12, "y", "e" * 2000), (None, "z", "e" * 2000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, digest string")
    path = new_output_dir(spark, "archives")
    warc.write_archives(pages, path)
    got = sorted((tuple(r) for r in warc.archive_report(spark, path).collect()), key=str)
    original = {5: 7, 6: 7, 11: 12}
    want = [(i, len(b := (t or "").encode()), hashlib.sha1(b).hexdigest(), "revisit" if i in original else "response", original.get(i)) for i, _, t in rows]
    assert got == sorted(want, key=str)
    read = {r.record_id.split(":")[2]: r for r in warc.read_archives(spark, path).collect()}
    assert read["8"].payload.decode() == tricky * 9000 and read["8"].complete
    empty = new_output_dir(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.archive_report(spark, empty).count() == 0


def test_missing_segments_are_told(spark):
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1:x>\r\nWARC-Segment-Number: 1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    tail = (b"WARC/1.1\r\nWARC-Type: continuation\r\nWARC-Record-ID: <urn:page:1:x:3>\r\nWARC-Segment-Origin-ID: <urn:page:1:x>\r\n"
            b"WARC-Segment-Number: 3\r\nWARC-Segment-Total-Length: 9\r\nContent-Length: 3\r\n\r\nghi\r\n\r\n")
    path = new_output_dir(spark, "archives")
    lines = spark.createDataFrame([((head + tail).decode(),)], "value string")
    lines.write.option("compression", "gzip").text(path)
    (row,) = warc.read_archives(spark, path).collect()
    assert not row.complete and row.payload is None
