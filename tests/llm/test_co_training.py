"""What the two views of the quality classifier tell each other.  All texts are made up."""

import random

import numpy as np

from meterflow.llm import classifier

KINDS = "doc_id long, text string, lang string, source string, n_chars long, toxic int"


def test_views_label_every_other_document_they_are_sure_of(spark, monkeypatch):
    draw, rows = random.Random(2), []
    for i in range(1200):
        bad = int(i % 3 == 0)
        words = [f"w{draw.randint(0, 90)}" for _ in range(30)] + ["vile", "awful"] * bad
        rows.append((i, " ".join(words), None, "dump" if bad else "press", None, bad))
    docs = spark.createDataFrame(rows, KINDS)
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "1 quality", "toxic")
    told, exchange = [], classifier._exchange
    monkeypatch.setattr(classifier, "_exchange", lambda *a: told.append(exchange(*a)) or told[-1])
    found = {r.doc_id: r.toxic > 0.5 for r in classifier.classify(docs.drop("toxic"), labels).collect()}
    assert found == {r[0]: bool(r[-1]) for r in rows}
    assert len(told) == 2
    for features, label, count in told[-1][1]:  # of toxicity, to either view
        assert count.sum() == 800  # all without a label
        assert count[label == 1].sum() == sum(r[-1] for r in rows[400:])
        assert features.min() >= 0 and len(features) <= 2 * classifier.GROUPS


def test_a_view_that_knows_nothing_tells_nothing():
    draw = np.random.default_rng(1)
    y = (np.arange(400) % 2).astype(float)
    low, high = classifier.limits(draw.normal(size=400), y)
    assert (low, high) == (-np.inf, np.inf)
    low, high = classifier.limits(y * 4 + draw.uniform(size=400), y)
    assert low == 0 and 0.8 < high <= 4.1  # never beyond even chances
