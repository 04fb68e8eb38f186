"""Corpus preparation jobs over a data folder: each takes (spark, data_dir).

data_dir holds the Parquet tables documents (doc_id, text, lang, ...), labels
(doc_id, quality, toxic), benchmark (item_id, text), embeddings (vec_id,
embedding, label) and pages (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boardlake.llm import decontamination, embedding_dedup, filter_audit, language_id, lexical_search, license_scan
from boardlake.llm import packing, quality, secret_scan, simhash, substring_dedup, toxicity, warc
from boardlake.llm.texts import in_fold, labelled_docs
from boardlake.session import new_output_dir
from boardlake.sources.tables import table_path

# Labelled documents of each class that a classifier learns from.
QUALITY_SAMPLE = 3000
TOXICITY_SAMPLE = 2500


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors grouped with those of the same label that nearly equal them."""
    return embedding_dedup.embedding_groups(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 3, 1)
    net = language_id.train_on(docs.where(~held_out))
    return language_id.identify_languages(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped with their near copies by SimHash."""
    return simhash.simhash_groups(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from three quarters of the labels."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 4, 2)
    labels = read(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train_on(labelled_docs(docs, labels, "toxic", TOXICITY_SAMPLE))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "sentences")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words and more in every document."""
    return decontamination.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.secret_report(read(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 5, 0)
    labels = read(spark, data_dir, "labels").where(~held_out)
    model = quality.train_on(labelled_docs(docs, labels, "quality", QUALITY_SAMPLE))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages as read back from the web archives that they were written to."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.archive_report(spark, path)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, and each one's fair share, per source."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words and more that occur again somewhere."""
    found = substring_dedup.remove_repeated_passages(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "spans")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return lexical_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
