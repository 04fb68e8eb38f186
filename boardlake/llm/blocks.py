"""Compare the rows of large groups with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_groups(rows: DataFrame, group: Sequence[str], key: str, size: int) -> DataFrame:
    """Deal rows out so that any two rows of a group meet in some task of about 2 * size rows.

    Groups up to `size` rows are one task.  A larger group is cut into k blocks
    by a hash of `key`, and every two blocks form a task.  Adds `block` (0 to
    k - 1), `low` and `high` (the task's blocks) and `task`, by which the result
    is partitioned and sorted.  Two tasks may share a `task` value by chance.
    """
    large = (
        rows.groupBy(*group).count().where(F.col("count") > size)
        .select(*group, F.ceil(F.col("count") / size).cast("int").alias("blocks"))
    )
    dealt = rows.join(large, list(group), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    dealt = dealt.withColumn("task", F.xxhash64(*group, "low", "high")).drop("blocks", "other")
    return dealt.repartition("task").sortWithinPartitions("task")


def whole_runs(batches: Iterable[pa.RecordBatch], key: str, rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of at least `rows` rows (but for the last) that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n >= rows and held[0].column(key)[0] != batch.column(key)[-1]:
            table = pa.Table.from_batches(held)
            cut = pc.index(table.column(key), batch.column(key)[-1]).as_py()
            yield table.slice(0, cut).combine_chunks()
            held = table.slice(cut).to_batches()
            n -= cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per node that connect the same nodes as the edges a-b do."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def forest(
    links: Iterable[tuple[np.ndarray, np.ndarray]], most: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reduce streamed links to spanning edges, holding about `most` links at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    n = 0
    for link in links:
        held.append(link)
        n += len(link[0])
        if n >= most:
            held = [spanning_edges(*(np.concatenate(x) for x in zip(*held, strict=True)))]
            n = 0
    if held:
        yield spanning_edges(*(np.concatenate(x) for x in zip(*held, strict=True)))
