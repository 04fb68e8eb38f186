"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score is the logistic of a bias and the weights of its distinct
words.  A document is toxic if any of its sentences is, so its score is their
noisy-or, 1 - prod(1 - p).  The weights are fitted to document labels through
that formula, after which the sentence scores locate the offending sentences.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.llm.texts import map_texts

_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    bias: float
    weights: dict[str, float]
    usual: float  # sentences of a training text, on average


def sentence_words(text: str) -> list[set[str]]:
    """The distinct lower-case words of each sentence that has any."""
    words = (set(_WORD.findall(s)) for s in _SENTENCE_END.split(text.lower()))
    return [w for w in words if w]


def train(texts: list[str], toxic: list[int], least_docs: int = 3, steps: int = 300, penalty: float = 2e-3) -> Model:
    """Fit word weights to document labels; words of fewer than least_docs texts are left out."""
    seen = Counter(w for t in texts for w in set().union(*sentence_words(t)))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= least_docs))}
    del seen
    word, sentence, document = array("q"), array("q"), array("q")
    for d, text in enumerate(texts):
        for words in sentence_words(text):
            found = [vocabulary[w] for w in words if w in vocabulary]
            word.extend(found)
            sentence.extend([len(document)] * len(found))
            document.append(d)
    word, sentence, document = (np.array(x, np.int64) for x in (word, sentence, document))
    y = np.array(toxic, float)
    w, bias = np.zeros(len(vocabulary)), -5.0
    m, v, mb, vb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    rng = np.random.default_rng(7)
    for step in range(1, steps + 1):
        # Half of the words are hidden at each step, so that every telling word has to learn its weight.
        shown = rng.random(len(word), np.float32) < 0.5
        heard, held = word[shown], sentence[shown]
        z = bias + np.bincount(held, w[heard], len(document))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        odds = clean / np.maximum(1 - clean, 1e-9)
        dz = p * np.where(y[document] == 1, -odds[document], 1.0) / len(y)
        g, gb = np.bincount(heard, dz[held], len(w)), dz.sum()
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        mb += 0.1 * (gb - mb)
        vb += 0.01 * (gb * gb - vb)
        size = 0.1 / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
        w -= size * m / (1 - 0.9**step)
        w = np.sign(w) * np.maximum(np.abs(w) - size * penalty / math.sqrt(len(y) + 1), 0)  # keeps few words
        bias -= 0.1 * (mb / (1 - 0.9**step)) / (math.sqrt(vb / (1 - 0.99**step)) + 1e-5)

    telling = np.bincount(sentence, w[word], len(document))

    def loss(bias: float) -> float:
        clean = np.bincount(document, -np.logaddexp(0, telling + bias), len(y))  # log-probability that no sentence is toxic
        return float(np.where(y == 1, -np.log(np.maximum(-np.expm1(clean), 1e-12)), -clean).sum())

    # With no word hidden, the weights add up to more: settle the bias anew.
    bias = min(np.arange(bias - 10, bias + 2, 0.25), key=loss)
    weights = {word: float(w[i]) for word, i in vocabulary.items() if w[i]}
    return Model(float(bias), weights, max(1.0, len(document) / max(len(y), 1)))


def train_on(labelled: DataFrame, longest: int = 20_000) -> Model:
    """Fit a model to rows (doc_id, text, y) with texts of at most `longest` characters.

    The label of a longer text says little about any one of its sentences, and
    the limit bounds what reaches Spark's driver.
    """
    rows = labelled.where(F.length("text") <= longest).collect()
    rows.sort(key=lambda r: (r.doc_id, r.y, r.text))
    return train([r.text for r in rows], [r.y for r in rows])


def sentence_score(model: Model, words: set[str]) -> float:
    get = model.weights.get
    z = model.bias + sum([get(w, 0.0) for w in words])
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def document_score(model: Model, text: str, least: float = 0.3) -> float:
    """Noisy-or over the sentences; 0 for a text without words.

    Sentences below `least` count as if there were no more of them than a usual
    text has, so the traces of doubt in a long clean text do not add up to a finding.
    """
    offending = quiet = 0.0
    n_quiet = 0
    for words in sentence_words(text):
        p = sentence_score(model, words)
        if p >= least:
            offending += math.log1p(-min(p, 1 - 1e-12))
        else:
            quiet += math.log1p(-p)
            n_quiet += 1
    return 1 - math.exp(offending + quiet * min(1.0, model.usual / max(n_quiet, 1)))


def offending_sentences(model: Model, text: str, least: float = 0.3) -> list[tuple[int, int]]:
    """Start and end of each sentence that scores at least `least` by itself."""
    found, at = [], 0
    for end in [*_SENTENCE_END.finditer(text), None]:
        stop = end.start() if end else len(text)
        words = set(_WORD.findall(text[at:stop].lower()))
        if words and sentence_score(model, words) >= least:
            found.append((at, stop))
        at = end.end() if end else stop
    return found


def score_toxicity(docs: DataFrame, model: Model, cut: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted, sentences) for every row of docs, from its whole text.

    sentences lists start and end of the offending sentences of predicted texts.
    Null and empty texts score 0.  Repeated rows come back repeated; an empty
    table gives an empty one.
    """

    def judge(texts: list[str]) -> dict:
        score = [document_score(model, t, cut) for t in texts]
        spans = [
            [{"start": a, "end": b} for a, b in offending_sentences(model, t, cut)] if p >= cut else []
            for t, p in zip(texts, score, strict=True)
        ]
        return {"score": score, "predicted": [int(p >= cut) for p in score], "sentences": spans}

    return map_texts(
        docs, lambda: judge, "score double, predicted int, sentences array<struct<start: int, end: int>>"
    )
