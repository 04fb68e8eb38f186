"""Run plain Python over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handed to one call, which bounds a worker's memory.
SLICE = 512


def map_texts(
    docs: DataFrame, start: Callable[[], Callable[[list[str]], dict]], fields: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The `keep` columns of every row, plus the columns computed from its text.

    start() runs once per task and returns a function from a list of texts to a
    dict of equally long columns, named and typed by the DDL string `fields`.
    Null texts are passed as empty ones.
    """
    return _mapped(docs.select(*keep, "text"), start, fields, lambda batch: batch.column(len(keep)), len(keep))


def map_rows(docs: DataFrame, start: Callable[[], Callable[[list[str]], dict]], fields: str) -> DataFrame:
    """As map_texts, but keeps the whole row in a struct `row`, whatever its columns are called."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return _mapped(rows, start, fields, lambda batch: batch.column(0).field("text"), 1)


def _mapped(
    rows: DataFrame, start: Callable, fields: str, text_of: Callable[[pa.RecordBatch], pa.Array], kept: int
) -> DataFrame:
    new = T.StructType.fromDDL(fields)
    schema = T.StructType([*rows.schema.fields[:kept], *new.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = compute([text or "" for text in text_of(part).to_pylist()])
                columns = [pa.array(made[f.name], type=arrow.field(f.name).type) for f in new]
                yield pa.RecordBatch.from_arrays(part.columns[:kept] + columns, schema=arrow)

    return rows.mapInArrow(run, schema)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves this remainder; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def first_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most n rows, picked by a hash of their key: the same ones on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(n)


def labelled_docs(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, y) of at most per_class labelled documents of each class y, 0 or 1."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("y"))
    picked = first_by_hash(known.where("y = 0"), "doc_id", per_class).union(
        first_by_hash(known.where("y = 1"), "doc_id", per_class)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
