"""Toxicity models fitted on much copied texts. All texts are made up for the tests; "grumf" and the like stand for toxic words."""

from __future__ import annotations

import random

from parcelcast.llm import toxicity

BAD = ["grumf", "blarg", "snerk", "quabble"]


def _texts(n: int) -> tuple[list, list]:
    """Texts without copies, every fifth of them toxic, then ``n`` near copies of one toxic text, each with a word of its own."""
    chance = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    rows, labels = [], []
    for k in range(400):
        text = [chance.choice(words) for _ in range(60)]
        if k % 5 == 0:
            text[10:12] = chance.sample(BAD, 2)
        rows.append((k, " ".join(text)))
        labels.append((k, int(k % 5 == 0)))
    copied = [f"copied{k}" for k in range(200)] + ["grumf"]
    for k in range(n):
        text = list(copied)
        text[chance.randrange(200)] = f"own{k}"
        rows.append((1000 + k, " ".join(text)))
        labels.append((1000 + k, 1))
    return rows, labels


def test_copies_neither_fill_the_fit_nor_push_out_toxic_words(spark, monkeypatch):
    collected = []
    real = toxicity.telling_words
    monkeypatch.setattr(toxicity, "telling_words", lambda *a: collected.append(real(*a)) or collected[-1])
    sizes = []
    for n in (0, 4000):
        rows, labels = _texts(n)
        documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        model = toxicity.train_toxicity_model(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        sizes.append(collected[-1].count())
        seen = spark.createDataFrame([(1, "w1 w2 blarg w3 snerk"), (2, "w1 w2 w3 w4"), (3, None)], "doc_id long, text string")
        found = {r["document"]["doc_id"]: r["toxic"] for r in toxicity.grade_toxicity(seen, model).collect()}
        assert found == {1: True, 2: False, 3: False}
    assert sizes[1] < 1.5 * sizes[0] + 100


def test_a_key_with_both_labels_is_toxic(spark):
    rows, labels = _texts(0)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    both = labels + [(k, 0) for k, toxic in labels if toxic]
    model = toxicity.train_toxicity_model(documents, spark.createDataFrame(both, "doc_id long, toxic int"))
    found = toxicity.grade_toxicity(documents, model).where("toxic").count()
    assert found == 80
