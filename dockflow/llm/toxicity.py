"""Scoring documents for categories of toxicity with a chain of linear classifiers.

The classifiers predict the categories in order. Each one sees the words of a document, also by
their first letters so that inflected forms count together, and the probabilities of the categories before. In training these come from models that did not see the
document (five folds), so that a later model learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.linear import fit_logistic, log_odds, sigmoid
from dockflow.llm.store import Workspace
from dockflow.llm.words import ALPHANUMERIC, Words, mix, slices, split_words
from dockflow.tables import read_table

# Labelled documents to train on, chosen by a hash of their id, and words that serve as features.
MAX_LABELLED = 8_000
MAX_WORDS = 256
FOLDS = 5
# Small, so that a single telling word is enough.
RIDGE = 0.002
# A word counts as a whole and by so many bytes at its start.
PREFIXES = (None, 4, 5, 6)

# The labels say whether a document is toxic. These words tell apart what kind of toxicity a
# toxic document holds: names for people, and words of contempt.
CATEGORIES = {
    "insult": ("clown", "idiot", "loser", "moron", "scum"),
    "contempt": ("disgusting", "pathetic", "stupid", "trash", "worthless"),
}


@dataclass
class Chain:
    """Words by hash in order, and for each category the weights of words, earlier categories, 1."""

    words: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, one column per category, from a matrix of which words a text has."""
        for weights in self.weights.values():
            x = np.hstack([x, sigmoid(log_odds(x, weights))[:, None]])
        return x[:, len(self.words) :]


def word_forms(texts: pa.Array) -> Iterator[Words]:
    """The words of the texts, whole and by their starts."""
    for prefix in PREFIXES:
        words = split_words(texts, ALPHANUMERIC, prefix)
        yield Words(words.first, mix(words.hashes + np.uint64(prefix or 0)))


def word_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct words and word starts of each text."""
    forms = list(word_forms(texts))
    return [np.unique(np.concatenate([w.hashes[w.first[i] : w.first[i + 1]] for w in forms])) for i in range(len(texts))]


def choose_words(examples: DataFrame) -> np.ndarray:
    """The words of ``examples (toxic, words)`` whose presence differs most by toxicity, by chi-square."""
    n, n_toxic = examples.selectExpr("count(*)", "coalesce(sum(toxic), 0)").first()
    counts = examples.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    expected = f"(n * {n_toxic}D / {n})"
    scores = counts.filter(f"n >= 3 AND n < {n}").selectExpr("word", f"pow(n_toxic - {expected}, 2) / ({expected} * (1 - n / {n}D)) AS score")
    chosen = scores.filter("score > 0").orderBy(F.desc("score"), "word").limit(MAX_WORDS).collect() if n_toxic else []
    return np.sort(np.array([row.word for row in chosen], np.int64).view(np.uint64))


def presence(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    return np.array([np.isin(words, s) for s in sets], float).reshape(len(sets), len(words))


def fit_chain(sets: list[np.ndarray], words: np.ndarray, labels: Mapping[str, np.ndarray]) -> Chain:
    """Fit a model for each of ``labels`` in turn on which of ``words`` each text has."""
    x, weights = presence(sets, words), {}
    fold = np.arange(len(sets)) % FOLDS
    for name, y in labels.items():
        weights[name] = fit_logistic(x, y, RIDGE)
        if len(weights) < len(labels):
            held_out = np.zeros(len(sets))
            for k in range(FOLDS):
                held_out[fold == k] = sigmoid(log_odds(x[fold == k], fit_logistic(x[fold != k], y[fold != k], RIDGE)))
            x = np.hstack([x, held_out[:, None]])
    return Chain(words, weights)


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: Mapping[str, tuple[str, ...]] = CATEGORIES) -> Chain:
    """Train on ``labels (doc_id, toxic 0/1)`` of ``docs (doc_id, text)``.

    At most ``MAX_LABELLED`` labelled documents are used. Labels that are null count as missing.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr("doc_id", "CAST(toxic AS INT) AS toxic")
        .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_LABELLED)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in word_sets(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "words": pa.array(sets, pa.list_(pa.int64()))})

    terms = {name: next(word_forms(pa.array([" ".join(own)]))).hashes for name, own in categories.items()}
    with Workspace(docs.sparkSession, "toxicity") as work:
        examples = work.keep(
            docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", "text").mapInArrow(describe, "doc_id long, toxic int, words array<long>"),
            "examples",
        )
        words = choose_words(examples)
        # Only the words that matter are gathered here.
        known = F.array(*[F.lit(w) for w in np.unique(np.concatenate([words, *terms.values()])).view(np.int64).tolist()])
        rows = examples.select("doc_id", "toxic", F.array_intersect("words", known).alias("words")).orderBy("doc_id", "toxic").collect()
    sets = [np.array(row.words, np.int64).view(np.uint64) for row in rows]
    toxic = np.array([row.toxic for row in rows], float)
    kinds = {name: toxic * presence(sets, own).any(1) for name, own in terms.items()}
    return fit_chain(sets, words, kinds | {"toxic": toxic})


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Return ``doc_id`` and the probability of each category for every row of ``docs``.

    The whole text counts. Null and empty texts have no words and get the probabilities of such.
    """
    names = list(chain.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.zeros((batch.num_rows, len(chain.words)))
            for words in word_forms(batch["text"]) if len(chain.words) else ():
                place = np.minimum(np.searchsorted(chain.words, words.hashes), len(chain.words) - 1)
                known = np.flatnonzero(chain.words[place] == words.hashes)
                x[np.searchsorted(words.first, known, "right") - 1, place[known]] = 1
            yield pa.record_batch({"doc_id": batch["doc_id"], **dict(zip(names, map(pa.array, chain.predict(x).T.copy())))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, ", ".join(["doc_id long", *(f"`{name}` double" for name in names)])
    )


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and score ``docs``; ``toxic`` tells whether ``toxicity`` is 0.5 or more."""
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    return scores.withColumnRenamed("toxic", "toxicity").withColumn("toxic", F.expr("toxicity >= 0.5"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the table ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return judge_toxicity(docs, read_table(spark, data_dir, "labels"))
