"""Held-out accuracy of the trained models on made-up and given texts."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from boardlake.llm import jobs, language_id, quality, toxicity

ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "x " * 60_000), (4, "x " * 60_000), (None, "some text.")]


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = language_id.new_network(["a", "b", "c"], 3, rng)
    for name in ("embed", "recur", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    x, y = rng.integers(97, 101, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(language_id.position_labels(net, x)[:, np.arange(4), y]).mean()

    for weights, gradient in zip(net.weights(), language_id._gradients(net, x, y), strict=True):
        at = tuple(int(i) for i in np.unravel_index(np.abs(gradient).argmax(), gradient.shape))
        before = weights[at]
        weights[at] = before + 1e-2
        up = loss()
        weights[at] = before - 1e-2
        assert abs((up - loss()) / 2e-2 - gradient[at]) < 1e-3 + 0.02 * abs(gradient[at])
        weights[at] = before


def test_languages_of_held_out_documents(spark, small_dir):
    found = jobs.document_languages(spark, small_dir).join(jobs.read(spark, small_dir, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.9


def test_language_is_pooled_over_the_text_alone():
    net = language_id.new_network(["de", "en", "fr"], 4, np.random.default_rng(3))
    texts = ["ab" * 65, "", "c", "d" * 128, "é" * 100]
    for text, score in zip(texts, language_id.classify(net, texts)["score"], strict=True):
        data = text.encode()
        x = np.frombuffer(data + b" " * (-len(data) % 128), np.uint8).reshape(-1, 128).T
        labels = language_id.position_labels(net, x).transpose(1, 0, 2).reshape(-1, 3)[: len(data)]
        assert abs(score - (labels.mean(axis=0).max() if text else 0)) < 1e-5


def test_language_of_odd_rows(spark):
    net = language_id.new_network(["de", "en"], 4, np.random.default_rng(1))
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string")
    rows = language_id.identify_languages(docs, net).collect()
    assert sorted(r.lang_pred == "und" for r in rows) == [False] * 3 + [True] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_id.train_on(docs.limit(0).withColumn("lang", F.lit("en"))).languages == ["und"]


def test_toxicity_finds_the_offending_sentence(spark):
    # Made up for the test: "blorp" is what makes a sentence toxic here.
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ala", "ere", "iki", "omo")]
    texts, toxic = [], []
    for i in range(400):
        sentences = [" ".join(rng.choice(words, 8)) for _ in range(5)]
        if i % 4 == 0:
            sentences[i % 5] += " blorp"
        texts.append(". ".join(sentences) + ".")
        toxic.append(int(i % 4 == 0))
    model = toxicity.train(texts[:300], toxic[:300])
    assert [int(toxicity.document_score(model, t) >= 0.3) for t in texts[300:]] == toxic[300:]
    (start, end), = toxicity.offending_sentences(model, texts[0])
    assert "blorp" in texts[0][start:end] and "." not in texts[0][start:end]
    rows = toxicity.score_toxicity(spark.createDataFrame(ODD, "doc_id bigint, text string"), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 and not r.predicted for r in rows)
    assert toxicity.train([], []).weights == {}


def test_toxicity_of_very_long_texts(spark):
    # Made up for the test: "blorp" is what makes a sentence toxic here.
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ala", "ere", "iki", "omo")]
    clean = [". ".join(" ".join(rng.choice(words, 8)) for _ in range(5)) for _ in range(1300)]
    rows = [(i, t + (" blorp" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t in enumerate(clean[:300])]
    rows += [(900, "x " * 20_000, 1), (901, None, 0)]
    model = toxicity.train_on(spark.createDataFrame(rows, "doc_id bigint, text string, y int"))
    assert "x" not in model.weights  # too long to learn from
    joined = ". ".join(clean[300:])
    assert toxicity.document_score(model, joined) < 0.1
    mixed = f"{joined} blorp. {joined}"
    (start, end), = toxicity.offending_sentences(model, mixed)
    assert "blorp" in mixed[start:end] and toxicity.document_score(model, mixed) >= 0.3


def test_toxicity_of_held_out_documents(spark, small_dir):
    labels = jobs.read(spark, small_dir, "labels").select("doc_id", "toxic")
    found = jobs.document_toxicity(spark, small_dir)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found.select("doc_id", "held_out").collect())
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("double")))
    assert right.first()[0] > 0.85


def test_quality_of_held_out_documents(spark, small_dir):
    labels = jobs.read(spark, small_dir, "labels").select("doc_id", "quality")
    found = jobs.document_quality(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.85


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(4)
    texts, good = [], []
    for i in range(600):
        capitals, long = rng.random() < 0.5, rng.random() < 0.5
        text = " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij"], 200 if long else 20))
        texts.append(text.upper() if capitals else text)
        good.append(int(capitals == long))
    model = quality.train([quality.features(t) for t in texts[:400]], good[:400])
    score = model.score(np.array([quality.features(t) for t in texts[400:]]))
    assert ((score >= 0.5) == np.array(good[400:])).mean() > 0.97


def test_quality_of_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(*r, 0.5) for r in ODD], "doc_id bigint, text string, score double")
    model = quality.train([quality.features("a")], [1])
    assert quality.score_quality(docs, model).count() == len(ODD)
    assert quality.accepted(docs, model).columns == docs.columns
    assert quality.accepted(docs, model).count() == len(ODD)
    assert quality.score_quality(docs.limit(0), quality.train([], [])).count() == 0
