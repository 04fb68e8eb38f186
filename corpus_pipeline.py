"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the stage before it
kept and returns a table with the columns of documents; the last one returns the
packed pieces.  Run it with run(spark, data_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlake.llm.decontamination import remove_passages
from boardlake.llm.jobs import QUALITY_SAMPLE, read, tokenizer_file
from boardlake.llm.packing import pack_documents
from boardlake.llm.quality import accepted, train_on
from boardlake.llm.secret_scan import mask_secrets
from boardlake.llm.simhash import drop_near_duplicates
from boardlake.llm.texts import labelled_docs
from boardlake.session import materialize


def _recounted(docs: DataFrame) -> DataFrame:
    """docs with n_chars, if it is there, as the length of the changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    model = train_on(labelled_docs(docs, read(spark, data_dir, "labels"), "quality", QUALITY_SAMPLE))
    return accepted(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return _recounted(remove_passages(docs, read(spark, data_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _recounted(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece of a document, with its sequence and offset there."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next stage reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
