"""Language-model scores against plain counts, held-out texts and numeric gradients."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import attention, language_model
from marquee.llm.packing import encode, tokenizer_file


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_READ", 100_000)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Sta", "ren", "chê,", "an", "ANY", "#1"], k=rng.randint(1, 150))) + f" {i}" for i in range(600)]
    texts += [None, "", " \n", "İ 日本 🙂", "word " * 3_000]
    docs = spark.createDataFrame([(i, t, 1.0, 5) for i, t in enumerate(texts)], "doc_id long, text string, score double, tile long").repartition(3)
    found = {r.doc_id: r for r in language_model.text_scores(docs, tokenizer_file()).collect()}

    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(words, held_out) if not out for w in own)
    total = counts.total()
    for i, own in enumerate(words):
        row = found[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


def test_held_out_texts_are_likelier_than_by_word_frequency(spark, sf001):
    found = language_model.text_scores_query(spark, sf001).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert found["sum(score)"] > found["sum(base_score)"]


def test_every_training_document_teaches_the_attention_model(spark, monkeypatch, tmp_path):
    def noted(path, model, times):
        def run(batches):
            for batch in batches:
                for i in batch["doc_id"].to_pylist():
                    (tmp_path / str(i)).touch()
            yield from ()

        return run

    monkeypatch.setattr(language_model, "LEAST_READ", 1)
    monkeypatch.setattr(language_model, "train_copy", noted)
    language_model.learn(spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text"), tokenizer_file())
    assert {int(p.name) for p in tmp_path.iterdir()} == set(range(200))


def test_learning_cuts_each_document_into_subwords_once(spark, monkeypatch, tmp_path):
    def noted(texts, path):
        for text in texts.to_pylist():
            with (tmp_path / text.split()[1]).open("a") as f:
                f.write("cut ")
        return encode(texts, path)

    monkeypatch.setattr(language_model, "LEAST_READ", 1)
    monkeypatch.setattr(language_model, "encode", noted)
    language_model.learn(spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text"), tokenizer_file())
    assert {int(p.name): p.read_text() for p in tmp_path.iterdir()} == dict.fromkeys(range(200), "cut ")


def test_no_documents_have_no_scores(spark):
    assert language_model.text_scores(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0


def test_chances_sum_to_one_and_gradients_point_down():
    rng = np.random.default_rng(0)
    pairs = rng.poisson(0.02, (attention.SLOTS, attention.SLOTS)).astype(np.float32)
    label = attention.like_neighbours(pairs)
    weights = attention.first_weights(np.bincount(label, pairs.sum(0), attention.CLASSES))
    members = attention.member_chances(pairs, label)
    # A text of one slot: all choices for it together are certain, once the end after it is taken out.
    model = attention.Attention(weights, label)
    slots, bounds = attention.framed(np.zeros(0, np.uint16), np.zeros(2, np.int64))
    ends = np.array([model.scores(np.append(slots[:-1], np.uint16(s)), bounds, members)[0] for s in range(attention.SLOTS)])
    assert np.exp(ends).sum() == pytest.approx(1, abs=1e-3)

    windows = rng.integers(0, attention.SLOTS, (4, attention.WINDOW + 1)).astype(np.uint16)
    real = np.ones((4, attention.WINDOW - attention.CONTEXT), bool)

    def loss(w: np.ndarray) -> float:
        own = attention.Attention(w, label)
        classes, total = attention.powers(own.hidden(windows[:, :-1])[0] @ own.w["class"] + own.w["class_bias"])
        target = label[windows[:, attention.CONTEXT + 1 :]]
        return -np.log(np.take_along_axis(classes / total, target[..., None], 2)).mean(dtype=np.float64)

    trainer = attention.Trainer(weights.copy(), label)
    trainer.step(windows, real)
    gradient = trainer.mean * 10
    named = attention.unflatten(gradient)
    for name, part in named.items():
        direction = np.zeros_like(gradient)
        attention.unflatten(direction)[name][:] = part / (np.linalg.norm(part) + 1e-12)
        slope = (loss(weights + 0.02 * direction) - loss(weights - 0.02 * direction)) / 0.04
        assert slope == pytest.approx(np.linalg.norm(part), rel=0.1, abs=2e-4), name
