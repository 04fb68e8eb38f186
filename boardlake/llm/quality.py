"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins, and the model is one lookup table per feature
plus one per chosen pair of features.  Training visits the features in turn,
again and again; each visit fits a shallow tree on that feature's bins to the
current residuals and adds a small step of it to the table.  The pairs that
explain most of what is left are then boosted in the same way.  A document's
score is the logistic of the tables' entries at its bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from boardlake.llm.texts import map_rows, map_texts

FEATURES = (
    "words", "word_length", "distinct_words", "repeated_next", "capitals", "digits",
    "symbols", "marks", "longest_line", "ends_of_sentences",
)
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_MARKS = b"!?:;\"'()-"


def features(text: str) -> list[float]:
    """Figures of one whole text, in the order of FEATURES; all 0 for a blank one."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(data)

    def share(of: bytes) -> float:
        return (size - len(data.translate(None, of))) / size

    return [
        np.log1p(n), size / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, share(_CAPITALS),
        share(_DIGITS), share(_SYMBOLS), share(_MARKS), np.log1p(max(map(len, data.split(b"\n")))), data.count(b".") / n,
    ]


@dataclass
class Model:
    edges: list[np.ndarray]  # inner bin edges by feature
    intercept: float
    single: np.ndarray  # (features, bins)
    pairs: list[tuple[int, int]]
    joint: np.ndarray  # (pairs, bins, bins)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = np.full(len(x), self.intercept)
        for f in range(b.shape[1]):
            z += self.single[f, b[:, f]]
        for table, (f, g) in zip(self.joint, self.pairs, strict=True):
            z += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-z))


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float = 1.0) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins with gradient and curvature sums."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g.sum() ** 2 / (h.sum() + ridge)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Leaf values, by bin, of a tree of this depth fitted to the sums."""
    if depth and len(g) > 1:
        gain, at = _best_cut(g, h)
        if gain > 1e-9:
            return np.concatenate((_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)))
    return np.full(len(g), g.sum() / (h.sum() + ridge))


def _joint_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree over two features: cut one, then the other on each side."""
    best = (-1.0, np.zeros_like(g))
    for flip in (False, True):
        a, b = (g.T, h.T) if flip else (g, h)
        _, at = _best_cut(a.sum(axis=1), b.sum(axis=1))
        leaves = [_tree(a[s].sum(axis=0), b[s].sum(axis=0), 1) for s in (slice(at), slice(at, None))]
        table = np.concatenate((np.tile(leaves[0], (at, 1)), np.tile(leaves[1], (len(a) - at, 1))))
        best = max(best, (float((table * a).sum()), table.T if flip else table), key=lambda x: x[0])
    return best


def train_on(labelled: DataFrame) -> Model:
    """Fit a model to rows (doc_id, text, y); only each text's figures reach Spark's driver."""
    figures = map_texts(
        labelled, lambda: lambda texts: {"x": [features(t) for t in texts]}, "x array<double>", keep=("doc_id", "y")
    )
    rows = sorted(figures.collect())
    return train([r.x for r in rows], [r.y for r in rows])


def train(figures: list[list[float]], good: list[int], bins: int = 32, rounds: int = 200, n_pairs: int = 6, rate: float = 0.1) -> Model:
    """Fit the tables to the features of labelled texts; without both classes the model gives their share."""
    x = np.array(figures or [[0.0] * len(FEATURES)])
    y = np.array(good or [1], float)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Model(edges, float(np.log(mean / (1 - mean))), np.zeros((x.shape[1], bins)), [], np.zeros((0, bins, bins)))
    if y.min() == y.max():
        return model
    b = model.bins(x)
    z = np.full(len(y), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return y - p, p * (1 - p)

    def sums(key: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        g, h = residuals()
        return np.bincount(key, g, n), np.bincount(key, h, n)

    for _ in range(rounds):
        for f in range(b.shape[1]):
            step = rate * _tree(*sums(b[:, f], bins), depth=2)
            model.single[f] += step
            z += step[b[:, f]]

    def joint(f: int, g: int) -> tuple[float, np.ndarray]:
        return _joint_tree(*(s.reshape(bins, bins) for s in sums(b[:, f] * bins + b[:, g], bins * bins)))

    ranked = sorted(combinations(range(b.shape[1]), 2), key=lambda p: -joint(*p)[0])
    model.pairs = ranked[:n_pairs]
    model.joint = np.zeros((len(model.pairs), bins, bins))
    for _ in range(rounds // 4):
        for table, (f, g) in zip(model.joint, model.pairs, strict=True):
            step = rate * joint(f, g)[1]
            table += step
            z += step[b[:, f], b[:, g]]
    return model


def _judge(model: Model, cut: float):
    def run(texts: list[str]) -> dict:
        score = model.score(np.array([features(t) for t in texts]))
        return {"score": score, "predicted": (score >= cut).astype(np.int32)}

    return lambda: run


def score_quality(docs: DataFrame, model: Model, cut: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row; predicted is 1 from `cut` on.

    Null texts are scored like empty ones.  Repeated rows come back repeated; an
    empty table gives an empty one.
    """
    return map_texts(docs, _judge(model, cut), "score double, predicted int")


def accepted(docs: DataFrame, model: Model, cut: float = 0.3) -> DataFrame:
    """The rows of docs whose text scores at least `cut`."""
    return map_rows(docs, _judge(model, cut), "score double, predicted int").where("predicted = 1").select("row.*")
