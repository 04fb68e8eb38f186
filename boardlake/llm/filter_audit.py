"""Audit how quality filters overlap: what each removes in every order, and its fair share.

A removal game is played per part of the corpus: a coalition of filters is worth
the documents that at least one of them removes.  Hart and Mas-Colell's potential
of a coalition follows from the potentials of the coalitions with one filter less.
A filter's Shapley value is the potential of all filters minus the potential
without that one, and what a filter removes at a step of an order is the worth of
the filters up to it minus the worth of those before it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
# What a coalition's worth is counted in: all documents, and those with either label.
COUNTS = ("docs", "good", "toxic")


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text fails by being short, repetitive, in capitals, or holding markup signs."""
    n = F.size(words)
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        n < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n,
        100 * capitals > 5 * F.char_length(text),
        F.regexp_like(text, F.lit(r"[#$%&*|]")),
    ]


def failure_masks(docs: DataFrame) -> DataFrame:
    """doc_id, source and the bits of the filters that each row fails; bit 4 marks a copy.

    A copy has the text of a row with a smaller doc_id.  Null texts are empty
    ones; rows without a doc_id neither are copies nor make other rows copies.
    """
    whole = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = whole.withColumn("words", F.filter(F.split("text", WORD_BREAK), lambda w: w != ""))
    bits = [F.when(fails, F.lit(1 << k)).otherwise(0) for k, fails in enumerate(text_failures(F.col("text"), F.col("words")))]
    judged = split.select("doc_id", "source", F.sha2("text", 256).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    # Joined by digest and id, so that a text with very many copies is no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "source", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask")
    )


def coalition_worths(masks: DataFrame, filters: int) -> DataFrame:
    """Per part, an array for each of COUNTS with the worth of every coalition, by its bits."""
    held = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    worth = [
        F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in range(1 << filters)]).alias(c)
        for c in COUNTS
    ]
    return held.groupBy("part").agg(F.sum("docs").alias("total"), *worth)


def potentials(worth: Column, filters: int) -> Column:
    """Per coalition S, its potential times |S|!, which is a whole number.

    The potential P(S) is (worth(S) + the sum of P(S without i) over its filters i) / |S|.
    """
    weights = F.lit([factorial(max(0, s.bit_count() - 1)) for s in range(1 << filters)])

    def add(known: Column, s: Column) -> Column:
        smaller = F.filter(F.lit([1 << k for k in range(filters)]), lambda i: s.bitwiseAND(i) != 0)
        below = F.aggregate(smaller, F.lit(0).cast("bigint"), lambda n, i: n + F.get(known, s - i))
        return F.array_append(known, F.get(weights, s) * F.get(worth, s) + below)

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("bigint")), add)


def coalitions_of(order: tuple[str, ...], names: str) -> list[int]:
    """Bits of the filters that ran before the first step, after it, and after each later one."""
    return [sum(1 << names.index(f) for f in order[:k]) for k in range(len(order) + 1)]


def audit_filters(docs: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part (source), order of the five filters, and step.

    kept: left after the step; removed: by it; redundant: fail its filter but were
    gone before; unique_fails: fail no other filter; good_lost and toxic_lost:
    removed here with that label; shapley: removed by its filter over all orders.
    A null source is the part "".  A doc_id labelled more than once has every label
    it was given; an unlabelled document has none.  No rows for an empty table.
    """
    every, n = (1 << len(names)) - 1, len(names)
    marked = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    part = F.coalesce("source", F.lit("")).alias("part")
    rows = failure_masks(docs).join(marked, "doc_id", "left").select(
        part, "mask", F.lit(1).alias("docs"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[1:]]
    )
    worths = coalition_worths(rows, n).withColumn("potential", potentials(F.col("docs"), n))

    orders = F.inline(F.array(*[
        F.struct(F.lit("".join(p)).alias("filter_order"), F.lit(coalitions_of(p, names)).alias("upto"))
        for p in permutations(names)
    ]))
    steps = worths.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    before, after = F.get("upto", F.col("step") - 1), F.get("upto", F.col("step"))
    placed = steps.withColumns({"before": before, "after": after, "own": after - before})

    def gained(c: str) -> Column:
        return F.get(c, F.col("after")) - F.get(c, F.col("before"))

    return placed.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("docs", F.col("after"))).alias("kept"),
        gained("docs").alias("removed"),
        (F.get("docs", F.col("own")) - gained("docs")).alias("redundant"),
        (F.get("docs", F.lit(every)) - F.get("docs", every - F.col("own"))).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(every)) - n * F.get("potential", every - F.col("own"))).alias("shapley"),
    )
