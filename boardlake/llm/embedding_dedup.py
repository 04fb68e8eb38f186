"""Near-duplicate vectors by cosine, compared tile by tile in PCA order.

Vectors are rotated onto the principal axes of the whole table, so the leading
dimensions carry most of each product.  A tile of products is accumulated from
the leading dimensions on; what the remaining ones can still add is bounded by
the product of the suffix norms, and a row or column that can no longer reach
the threshold is dropped.  What survives is decided by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.llm.blocks import spanning_edges, split_groups
from boardlake.operators.components import connected_components
from boardlake.session import materialize

# Vectors of one label in a block; a task compares two blocks.
BLOCK = 2048
# Dimensions added to the products between two looks at the bounds.
STEP = 16
# Room for rounding when a bound is compared with the threshold.
_SLACK = 1e-9


def principal_axes(vectors: DataFrame, column: str) -> np.ndarray:
    """Orthonormal axes of the column's arrays, of most variance first, one per matrix column."""
    dims = vectors.agg(F.max(F.size(column))).first()[0]
    if vectors.limit(2).count() < 2:
        return np.eye(dims)
    zeros = F.array_repeat(F.lit(0.0), F.lit(dims) - F.size(column))
    padded = vectors.select(array_to_vector(F.concat(F.col(column).cast("array<double>"), zeros)).alias("v"))
    axes = PCA(k=dims, inputCol="v", outputCol="p").fit(padded).pc.toArray()
    return np.linalg.qr(axes)[0]  # orthonormal to the last bit, also where variance is zero


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (in a, in b) of all pairs of unit vectors with cosine >= threshold."""
    ra, rb = a @ axes[: a.shape[1]], b @ axes[: b.shape[1]]
    rest_a = np.sqrt(np.cumsum(ra[:, ::-1] ** 2, axis=1)[:, ::-1])
    rest_b = np.sqrt(np.cumsum(rb[:, ::-1] ** 2, axis=1)[:, ::-1])
    rows, cols = np.arange(len(a)), np.arange(len(b))
    products = np.zeros((len(a), len(b)))
    for at in range(0, ra.shape[1] - STEP, STEP):
        products += ra[rows, at : at + STEP] @ rb[cols, at : at + STEP].T
        bound = products + np.outer(rest_a[rows, at + STEP], rest_b[cols, at + STEP])
        alive = bound >= threshold - _SLACK
        keep_rows, keep_cols = alive.any(axis=1), alive.any(axis=0)
        rows, cols = rows[keep_rows], cols[keep_cols]
        if not len(rows):
            return rows, cols
        products = products[np.ix_(keep_rows, keep_cols)]
    i, j = np.nonzero(a[rows] @ b[cols].T >= threshold)
    return rows[i], cols[j]


def _compare(axes: np.ndarray, threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), tile in group.groupby(["part", "low", "high"], sort=False):
            first = tile[tile["block"] == low]
            second = first if low == high else tile[tile["block"] == high]
            if not len(first) or not len(second):
                continue
            x, y = (np.stack(t["unit"].to_numpy()) for t in (first, second))
            i, j = close_pairs(x, y, axes, threshold)
            if low == high:
                i, j = i[i != j], j[i != j]
            a, b = first["node"].to_numpy(), second["node"].to_numpy()
            linked = [(a, np.bincount(i, second["copies"].to_numpy()[j], len(a)))]
            if low != high:
                linked.append((b, np.bincount(j, first["copies"].to_numpy()[i], len(b))))
            for nodes, n in linked:
                found.append(pd.DataFrame({"a": nodes[n > 0], "b": nodes[n > 0], "n": n[n > 0]}))
            if len(i):
                u, v = spanning_edges(a[i], b[j])
                found.append(pd.DataFrame({"a": u, "b": v, "n": 0}))
        out = pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": []})
        return out.astype("int64")

    return run


def embedding_groups(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of the same label and length are linked if their cosine, in double
    precision, is at least `threshold`.  n_links counts the other rows linked
    directly, component_id is the smallest vec_id reachable by links, and kept
    tells whether that is the row's own.  Vectors that are null, zero or hold a
    null or non-finite component, and vectors without a label, link with nothing.
    Repeated rows are rows like others: they link with each other.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    # Scaled by a power of two, which changes no digit, so that squares neither vanish nor overflow.
    # The scale is the only item of an array, so that it is computed once and not for every component.
    scale = F.pow(F.lit(2.0), F.floor(F.log2(F.array_max(F.transform("v", F.abs)))))
    scaled = F.flatten(F.transform(F.array(scale), lambda s: F.transform("v", lambda x: x / s)))
    rows = rows.withColumn("v", F.when(usable, scaled))

    classes = rows.where(F.col("v").isNotNull()).groupBy("label", "v").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    classes = materialize(classes.withColumns({"node": F.monotonically_increasing_id(), "norm": norm}), "embeddings")
    alone = rows.where(F.col("v").isNull()).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    if classes.isEmpty():
        return alone.withColumn("kept", F.lit(True))

    units = classes.select(
        "node", "copies", F.struct("label", F.size("v")).alias("part"), F.transform("v", lambda x: x / F.col("norm")).alias("unit")
    )
    tiles = split_groups(units, ["part"], "node", BLOCK).withColumn("part", F.xxhash64("part"))
    found = materialize(
        tiles.groupBy("task").applyInPandas(
            _compare(principal_axes(units, "unit"), threshold), "a bigint, b bigint, n bigint"
        ),
        "embedding-links",
    )
    reached = connected_components(found).withColumnRenamed("component", "root")
    links = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    classes = (
        classes.join(reached, "node", "left").join(links, "node", "left")
        .select("label", "v", "first", F.coalesce("root", "node").alias("root"),
                (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    classes = materialize(classes, "embedding-classes")
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("label", "v", "n_links", "component_id")
    linked = rows.join(classes, ["label", "v"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
