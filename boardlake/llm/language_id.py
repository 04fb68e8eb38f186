"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, labels every position with a
language distribution, and a document's distribution is the mean over all of its
positions.  It is trained here, in numpy, by backpropagation through time on a
bounded sample of labelled documents; scoring runs on every whole text.

Each direction has one gate: with [g, c] = E[byte] + h U, the next state is
h + sigmoid(g) * (tanh(c) - h).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.llm.texts import first_by_hash, map_texts

# Bytes read as one sequence; a longer text is read as several of them.
WINDOW = 128
# Sequences advanced together, so that their states stay in the CPU's cache.
LANES = 1024
NO_LANGUAGE = "und"


@dataclass
class Network:
    """Weights by direction (forward, backward), and the languages in output order."""

    languages: list[str]
    embed: np.ndarray  # (2, 256, 2 * hidden)
    recur: np.ndarray  # (2, hidden, 2 * hidden)
    out: np.ndarray  # (2 * hidden, languages)
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.recur, self.out, self.bias]


def new_network(languages: list[str], hidden: int, rng: np.random.Generator) -> Network:
    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    return Network(
        languages, draw(2, 256, 2 * hidden), draw(2, hidden, 2 * hidden),
        draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32),
    )


def _read(x: np.ndarray, embed: np.ndarray, recur: np.ndarray, gates: list | None = None) -> np.ndarray:
    """States after each byte of x (time, lanes); gates collects what training needs."""
    hidden = recur.shape[0]
    states = np.empty((*x.shape, hidden), np.float32)
    h = np.zeros((x.shape[1], hidden), np.float32)
    for t, column in enumerate(x):
        both = embed[column]
        both += h @ recur
        both[:, :hidden] *= 0.5  # sigmoid(g) = (1 + tanh(g / 2)) / 2
        np.tanh(both, out=both)
        gate = both[:, :hidden]
        gate += 1
        gate *= 0.5
        if gates is not None:
            gates.append(both)
        h = np.add(h, gate * (both[:, hidden:] - h), out=states[t])
    return states


def _distributions(net: Network, states: list[np.ndarray]) -> np.ndarray:
    hidden = states[0].shape[2]
    z = states[0] @ net.out[:hidden]
    z += states[1] @ net.out[hidden:]
    z += net.bias
    np.exp(z, out=z)
    z /= z.sum(axis=2, keepdims=True)
    return z


def position_labels(net: Network, x: np.ndarray) -> np.ndarray:
    """Language distributions at every byte of x (time, lanes)."""
    backward = _read(x[::-1], net.embed[1], net.recur[1])[::-1]
    return _distributions(net, [_read(x, net.embed[0], net.recur[0]), backward])


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy over all positions, by backpropagation through time."""
    hidden = net.recur.shape[1]
    inputs, gates = [x, x[::-1]], [[], []]
    states = [_read(inputs[d], net.embed[d], net.recur[d], gates[d]) for d in (0, 1)]
    aligned = [states[0], states[1][::-1]]
    error = _distributions(net, aligned)
    error[:, np.arange(len(y)), y] -= 1
    error /= x.size
    made = [np.zeros_like(w) for w in net.weights()]
    made[3] += error.sum(axis=(0, 1))
    for d in (0, 1):
        rows = slice(d * hidden, (d + 1) * hidden)
        made[2][rows] = np.tensordot(aligned[d], error, ((0, 1), (0, 1)))
        up = error @ net.out[rows].T
        up = up if d == 0 else up[::-1]
        dh = np.zeros((x.shape[1], hidden), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before = states[d][t - 1] if t else np.zeros_like(dh)
            gate, new = gates[d][t][:, :hidden], gates[d][t][:, hidden:]
            dh += up[t]
            both = np.concatenate((dh * (new - before) * gate * (1 - gate), dh * gate * (1 - new**2)), axis=1)
            np.add.at(made[0][d], inputs[d][t], both)
            made[1][d] += before.T @ both
            dh = dh * (1 - gate) + both @ net.recur[d].T
    return made


def train(texts: list[str], langs: list[str], hidden: int = 16, steps: int = 400, lanes: int = 256, seed: int = 7) -> Network:
    """Fit a network to windows drawn from the texts, every language equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(langs))
    by_lang = [[t.encode() for t, g in zip(texts, langs, strict=True) if g == lang and t] or [b" "] for lang in languages]
    net = new_network(languages, hidden, rng)
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    length = WINDOW // 2
    for step in range(1, steps + 1):
        y = rng.integers(0, len(languages), lanes)
        x = np.full((lanes, length), 32, np.uint8)
        for i, k in enumerate(y):
            text = by_lang[k][rng.integers(len(by_lang[k]))]
            at = rng.integers(0, max(1, len(text) - length + 1))
            piece = text[at : at + length]
            x[i, : len(piece)] = np.frombuffer(piece, np.uint8)
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, v in zip(net.weights(), _gradients(net, x.T, y), first, second, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def classify(net: Network, texts: list[str]) -> dict[str, list]:
    """The most likely language of each text and its pooled probability."""
    sizes, padded = [], []
    for text in texts:
        data = text.encode()
        sizes.append(len(data))
        padded.append(data + b" " * (-len(data) % WINDOW))
    x = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
    windows = np.array([len(p) // WINDOW for p in padded], np.int64)
    filled = np.full(len(x), WINDOW)  # bytes of text in each sequence
    filled[np.cumsum(windows)[windows > 0] - 1] += np.array(sizes, np.int64)[windows > 0] - windows[windows > 0] * WINDOW
    sums = np.zeros((len(x), len(net.languages)))
    for at in range(0, len(x), LANES):
        labels = position_labels(net, np.ascontiguousarray(x[at : at + LANES].T))
        labels[np.arange(WINDOW)[:, None] >= filled[at : at + LANES]] = 0
        sums[at : at + LANES] = labels.sum(axis=0)
    ends = np.cumsum(windows)
    total = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)))
    pooled = total[ends] - total[ends - windows]
    lang_pred, score = [], []
    for text, p in zip(texts, pooled, strict=True):
        if any(map(str.isalpha, text)):
            lang_pred.append(net.languages[int(p.argmax())])
            score.append(float(p.max() / p.sum()))
        else:
            lang_pred.append(NO_LANGUAGE)
            score.append(0.0)
    return {"lang_pred": lang_pred, "score": score}


def train_on(labelled: DataFrame, per_language: int = 300) -> Network:
    """Train on at most per_language rows (doc_id, text, lang) of each language."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = [r[0] for r in known.select("lang").distinct().collect()]
    picked = [
        row
        for lang in sorted(languages)
        for row in first_by_hash(known.where(F.col("lang") == lang).select("doc_id", "lang"), "doc_id", per_language).collect()
    ]
    if not picked:
        return new_network([NO_LANGUAGE], 16, np.random.default_rng(0))
    ids = known.sparkSession.createDataFrame(picked, "doc_id bigint, lang string")
    rows = known.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.lang, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, net: Network) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs, from its whole text.

    Texts that are null or have no letter are 'und' with score 0.  Repeated rows
    come back repeated, in any number; an empty table gives an empty one.
    """
    return map_texts(docs, lambda: lambda texts: classify(net, texts), "lang_pred string, score double")
