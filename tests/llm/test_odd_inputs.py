"""Inputs that once stopped a corpus job: very long runs, clashing names, extreme numbers.  All rows are made up."""

import os

from boardlake.llm.embedding_dedup import embedding_groups
from boardlake.llm.packing import pack_documents
from boardlake.llm.secret_scan import MASK, mask_secrets, secret_report


def test_text_with_a_million_blanks_is_packed_whole(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b"), (2, "x")], "doc_id bigint, text string")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    for doc in (1, 2):
        mine = [r for r in packed if r.doc_id == doc]
        assert sum(r.length for r in mine) == mine[0].doc_tokens


def test_secrets_are_masked_beside_a_column_of_that_name(spark):
    rows = [(1, "token=abcdefgh12345678 end", "mine", 5), (2, None, None, None), (3, "", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, secrets string, row int")
    found = mask_secrets(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, f"{MASK} end", "mine", 5), *rows[1:]]


def test_text_with_thousands_of_secrets(spark):
    n = 5000
    text = " ".join(f"é password=abcdefgh{i:09d}" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert secret_report(docs).first().n_assign == n
    assert mask_secrets(docs).first().text == " ".join([f"é {MASK}"] * n)


def test_vectors_of_very_small_and_very_large_numbers(spark):
    rows = [(1, [1e-170, 2e-170], 1), (2, [1.0, 2.0], 1), (3, [1e200, 2e200], 1), (4, [0.0, 0.0], 1), (5, [2.0, -1.0], 1)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5)}
