"""Ranked search of documents for many queries at once, by presence masks.

A document's mask for a query holds one bit per query term that occurs in it.
Documents of one mask share an upper bound of their score, so the masks are scored
from the highest bound down, until no other mask can reach the last rank.
Documents are scored in blocks, wherever they lie; only each block's best meet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlake.llm.decontamination import item_sets, word_list
from boardlake.llm.texts import map_texts
from boardlake.session import materialize

# Words of the queries that are answered in one pass, which bounds what is sent to
# the executors; a larger set of queries takes several passes.
QUERY_WORDS = 500_000
# Query terms whose bits fit one whole number.
MASK_BITS = 62
NO_ID = np.iinfo(np.int64).max


@dataclass
class Query:
    terms: np.ndarray  # numbers of its different terms
    weights: np.ndarray  # of each term, times its repeats in the query


@dataclass
class Best:
    """The highest-scoring documents so far, best first."""

    k: int
    scores: np.ndarray
    ids: np.ndarray

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    @property
    def least(self) -> int:
        """What a further document must score at least."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


class Block:
    """Documents in memory, by term: who holds it, and what one unit of its weight scores there."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, holders: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 n_docs: int, n_words: int):
        self.ids = ids
        length = 75 + (25 * sizes * n_docs) // max(1, n_words)
        order = np.argsort(terms, kind="stable")
        self.docs = holders[order]
        found, start = np.unique(terms[order], return_index=True)
        counts = counts[order]
        self.units = (1_000_000_000 * counts) // (1000 * counts + 12 * length[self.docs])
        self.at = {t: slice(a, b) for t, a, b in zip(found.tolist(), start, [*start[1:], len(terms)], strict=True)}
        self.most = dict(zip(found.tolist(), np.maximum.reduceat(self.units, start) if len(start) else [], strict=True))

    def search(self, query: Query, best: Best) -> None:
        """Add the documents that belong to the best ones of the query."""
        here = [(self.at[t], w, self.most[t]) for t, w in zip(query.terms.tolist(), query.weights.tolist(), strict=True) if t in self.at]
        group, bound = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), np.int64)
        for first in range(0, len(here), MASK_BITS):
            part = here[first : first + MASK_BITS]
            mask = np.zeros(len(self.ids), np.int64)
            for bit, (span, _, _) in enumerate(part):
                mask[self.docs[span]] |= 1 << bit
            masks, of = np.unique(mask, return_inverse=True)
            top = sum((masks >> bit & 1) * (w * most) for bit, (_, w, most) in enumerate(part))
            bound += top[of]
            group = np.unique(group * len(masks) + of, return_inverse=True)[1]
        if not here or bound.max() < best.least:
            return
        groups, example, size = np.unique(group, return_index=True, return_counts=True)
        order = np.argsort(-bound[example], kind="stable")
        rank = np.empty(len(groups), np.int64)
        rank[order] = np.arange(len(groups))
        docs = np.argsort(rank[group], kind="stable")  # by mask, from the highest bound down
        ends, limits = np.cumsum(size[order]), bound[example][order]
        done = 0
        while done < len(groups) and limits[done] >= best.least:
            start = ends[done - 1] if done else 0
            upto = int(np.searchsorted(ends, start + 4 * best.k)) + 1  # whole masks, of some documents together
            upto = min(upto, len(groups), int(np.searchsorted(-limits, -best.least, side="right")))
            self._score(docs[start : ends[upto - 1]], here, best)
            done = upto

    def _score(self, docs: np.ndarray, here: list, best: Best) -> None:
        docs = np.sort(docs)
        scores = np.zeros(len(docs), np.int64)
        for span, weight, _ in here:
            holders = self.docs[span]  # in ascending order
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += weight * np.where(holders[at] == docs, self.units[span][at], 0)
        good = scores >= best.least
        best.add(scores[good], self.ids[docs[good]])


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, its number of terms, and the numbers and counts of those in the vocabulary."""

    def start():
        def count(texts: list[str]) -> dict:
            made: dict[str, list] = {"size": [], "terms": [], "counts": []}
            for text in texts:
                words = word_list(text)
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                made["size"].append(len(words))
                made["terms"].append(list(held))
                made["counts"].append(list(held.values()))
            return made

        return count

    return map_texts(docs, start, "size bigint, terms array<int>, counts array<int>")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, most_words: int = QUERY_WORDS) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents of each item.

    Only documents that share a term of some weight with the item are ranked, equal
    scores by ascending doc_id, null ids last.  Texts without terms, null ones
    included, match nothing.  Each row counts: repeated documents are ranked side
    by side, and repeated items are answered each.
    """
    return reduce(DataFrame.unionByName, (_answered(docs, some, k) for some in item_sets(items, most_words)))


def _answered(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    asked = [Counter(word_list(text)) for _, text in items]
    vocabulary = {word: n for n, word in enumerate(dict.fromkeys(w for words in asked for w in words))}
    held = materialize(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_words = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # At most one row per word of the vocabulary.
    spread = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    queries = []
    for words in asked:
        terms = np.array([vocabulary[w] for w in words], np.int64)
        queries.append(Query(terms, weight[terms] * np.array(list(words.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [Best(k, none, none) for _ in queries]
        for batch in batches:
            if batch.num_rows:
                ids, size, terms, counts = batch.columns
                holders = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
                numbers = [x.to_numpy().astype(np.int64) for x in (ids.fill_null(NO_ID), size, terms.flatten(), counts.flatten())]
                block = Block(numbers[0], numbers[1], holders, numbers[2], numbers[3], n_docs, n_words)
                for query, found in zip(queries, best, strict=True):
                    block.search(query, found)
        item = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        found = np.concatenate([none, *(b.ids for b in best)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(found, mask=found == NO_ID), pa.array(np.concatenate([none, *(b.scores for b in best)]))],
            ["item", "doc_id", "score"],
        )

    found = held.select(F.col("doc_id").cast("bigint"), "size", "terms", "counts").mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], "item bigint, item_id bigint")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
