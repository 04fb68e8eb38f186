"""Keyed "latest wins" tables, kept as a log of the batches that built them.

A batch writes its own rows under its own folder and touches nothing else, so a
batch stopped part way is simply written again, and one that arrives late or
twice changes nothing: readers pick, per key, the row that is first by order
over all batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlake.session import path_exists


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool = True) -> DataFrame:
    """One row per key: the greatest (or least) by the order columns."""
    pick = F.max_by if newest else F.min_by
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[pick(c, F.struct(*order)).alias(c) for c in rest]).select(*df.columns)


@dataclass
class BatchLog:
    """A table at `path` of one row per `keys`; partition_by applies within each batch."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: Sequence[str]
    order: Sequence[str]
    partition_by: Sequence[str] = ()
    newest: bool = True

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows in place of what an earlier try of the same batch left."""
        picked = latest_per_key(rows.select(*self.schema.names), self.keys, self.order, self.newest)
        spread = picked.hint("rebalance", *self.partition_by) if self.partition_by else picked
        spread.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.batch_path(batch_id))

    def rows(self, before: int | None = None) -> DataFrame:
        """All stored rows, several per key where batches repeat it; optionally of earlier batches only."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        found = self.spark.read.schema(T.StructType([*self.schema, T.StructField("batch", T.LongType())])).parquet(self.path)
        if before is not None:
            found = found.where(F.col("batch") < before)
        return found.select(*self.schema.names)

    def read(self) -> DataFrame:
        """The table: one row per key."""
        return latest_per_key(self.rows(), self.keys, self.order, self.newest)
