"""Exact top-k helpers that stay skew-safe.

``row_number() <= k`` over a window lets Spark insert a partial
WindowGroupLimit before the shuffle, so each map task forwards at most k rows
per group: a hot group (one board holding a tenth of the archive) never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by a total order (ties must be broken by order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k with ranks 1..k: a bounded sort (TakeOrderedAndProject), then ranks."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))
