import random

import numpy as np

from dockflow.llm.linear import fit_logistic, log_odds
from dockflow.llm.quality import score_quality, train_quality
from dockflow.llm.toxicity import score_toxicity, train_toxicity

WORDS = "the of and house river walk green seven under light".split()


def test_logistic_regression_is_at_the_minimum_of_its_loss():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 3))
    y = (x @ [1.0, -2.0, 0.5] + rng.logistic(size=400) > 0.3).astype(float)
    loss = lambda w: np.logaddexp(0, -(2 * y - 1) * log_odds(x, w)).sum() + 0.05 * (w[:-1] ** 2).sum()
    best = fit_logistic(x, y, ridge=0.1)
    assert all(loss(best) <= loss(best + 0.01 * rng.standard_normal(4)) for _ in range(200))
    assert fit_logistic(x, np.zeros(400), 0.1)[-1] < -6


def test_held_out_toxic_documents_are_found(spark):
    # Made-up texts; "grumblad" and its forms stand for a toxic word.
    rng = random.Random(3)
    terms = ["idiot", "trash", "grumbladen", "grumbladig", "grumblador", "grumbladum"]
    rows, labels = [], []
    for i in range(900):
        text = [rng.choice(WORDS) for _ in range(rng.randrange(1, 60))]
        if i % 3 == 0:
            text.insert(rng.randrange(len(text) + 1), rng.choice(terms))
        rows.append((i, " ".join(text).title(), "x"))
        if i < 600:
            labels.append((i, int(i % 3 == 0)))
    rows += [(900, None, "x"), (901, "", "x"), (902, "river " * 300_000 + "grumblad", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    chain = train_toxicity(docs, spark.createDataFrame(labels + [(900, None), (None, 1)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in score_toxicity(docs, chain).collect()}
    right = [(found[i].toxic >= 0.5) == (i % 3 == 0) for i in range(600, 900)]
    assert np.mean(right) >= 0.98
    assert [found[i].toxic >= 0.5 for i in (900, 901, 902)] == [False, False, True]
    assert found[0].asDict().keys() == {"doc_id", "insult", "contempt", "toxic"}


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    chain = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, chain).first().toxic <= 0.5


def test_held_out_quality_beats_the_majority(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1000):
        good = i % 4 != 0
        words = [rng.choice(WORDS) for _ in range(rng.randrange(10, 80))]
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, rng.choice("ab") if good else rng.choice("bc"), "en", 0.5))
        if i < 200:
            labels.append((i, int(good)))
    rows += [(1000, None, None, None, None), (1001, "", "a", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert np.mean([found[i].kept == (i % 4 != 0) for i in range(200, 1000)]) >= 0.99
    assert (found[1000].score, found[1001].score) == (0, 0)


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = score_quality(docs, train_quality(docs, none)).collect()
    assert sorted((r.doc_id, r.text_score, r.metadata_score, r.score) for r in found) == [(1, 0.5, 0.5, 0.5)] * 2 + [(2, 0, 0, 0)]
    empty = docs.limit(0)
    assert score_quality(empty, train_quality(empty, none)).collect() == []
