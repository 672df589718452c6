"""Scoring the quality of documents with two classifiers that teach each other.

One classifier sees the text of a document, as shares of characters and words, the other its
metadata: source, language, length and layout. Starting from labelled documents, each labels the
unlabelled ones that it is sure of for the other to learn from, over several rounds. A regression
on labelled documents that neither has seen then calibrates both and combines them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.linear import fit_logistic, log_odds, sigmoid
from dockflow.llm.words import slices, split_words, text_bytes
from dockflow.tables import read_table

# Labelled and unlabelled documents to learn from, chosen by a hash of their id.
MAX_LABELLED = 8_000
MAX_UNLABELLED = 8_000
ROUNDS = 4
# A classifier passes on labels of at least this probability.
SURE = 0.98
RIDGE = 1.0

# Kinds of characters told apart: every ASCII punctuation mark, lower case, capitals, digits,
# white space, control characters and the bytes of other characters.
_KIND = np.array([
    5 if b >= 128 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if chr(b).isspace()
    else 4 if b < 32 or b == 127 else b - 33 + 6 for b in range(256)
])
_KINDS = int(_KIND.max()) + 1
_SOURCES, _LANGUAGES = 32, 8


def text_view(texts: pa.Array) -> np.ndarray:
    """Per text: square roots of the share of each kind of character, and word statistics."""
    data, offsets = text_bytes(texts)
    length = np.maximum(np.diff(offsets), 1)
    counts = np.stack([np.bincount(_KIND[data[a:b]], minlength=_KINDS) for a, b in zip(offsets, offsets[1:])])
    words = split_words(texts)
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])]
    n_words = np.maximum(words.counts(), 1)
    return np.column_stack([np.sqrt(counts / length[:, None]), distinct / n_words ** 0.8, np.log(length / n_words)])


def metadata_view(rows: pa.RecordBatch) -> np.ndarray:
    """Per document: hashed source and language, and length, lines and words per line."""
    def one_of(column: str, size: int) -> np.ndarray:
        values = [zlib.crc32((v or "").encode()) % size for v in rows[column].cast(pa.string()).to_pylist()]
        return np.eye(size)[values]

    lines, words, length = (rows[c].to_numpy().astype(float) for c in ("n_lines", "n_words", "length"))
    return np.column_stack([
        one_of("source", _SOURCES), one_of("lang", _LANGUAGES), np.log1p(length), np.log1p(lines), np.log1p(words / lines), np.log1p(length / lines)
    ])


def views(docs: DataFrame) -> DataFrame:
    """The columns that both views need; a missing ``source`` or ``lang`` column counts as null."""
    given = [c if c in docs.columns else f"CAST(NULL AS STRING) AS {c}" for c in ("source", "lang")]
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "coalesce(text, '') AS text", *given).selectExpr(
        "*", "length(text) AS length", "length(text) - length(replace(text, '\\n', '')) + 1 AS n_lines",
        "length(text) - length(translate(text, ' ', '')) + 1 AS n_words",
    )


@dataclass
class Scaled:
    """A logistic model on features brought to mean 0 and deviation 1."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Scaled:
        mean, deviation = x.mean(0), np.maximum(x.std(0), 1e-3)
        return cls(mean, deviation, fit_logistic((x - mean) / deviation, y, RIDGE))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return log_odds(np.clip((x - self.mean) / self.deviation, -20, 20), self.weights)


@dataclass
class QualityModel:
    text: Scaled
    metadata: Scaled
    combined: np.ndarray

    def predict(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by metadata, and by both after calibration."""
        both = np.column_stack([self.text.log_odds(text), self.metadata.log_odds(metadata)])
        return *sigmoid(both).T, sigmoid(log_odds(np.clip(both, -10, 10), self.combined))


def co_train(seen: list[np.ndarray], y: np.ndarray, unlabelled: list[np.ndarray]) -> QualityModel:
    """Train on two views of labelled and unlabelled documents; every fifth labelled one calibrates."""
    calibrating = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.ones(len(y), bool)
    learning = ~calibrating if len(y) >= 50 else calibrating
    taught = [np.full(len(unlabelled[0]), np.nan) for _ in seen]
    for round_no in range(ROUNDS + 1):
        models = []
        for view, rest, labels in zip(seen, unlabelled, taught):
            known = ~np.isnan(labels)
            models.append(Scaled.fit(np.vstack([view[learning], rest[known]]), np.concatenate([y[learning], labels[known]])))
        if round_no == ROUNDS or not len(taught[0]):
            break
        for model, rest, pupil in zip(models, unlabelled, taught[::-1]):
            p = sigmoid(model.log_odds(rest))
            # Each round opens a larger part of the unlabelled documents to teaching.
            sure = (np.maximum(p, 1 - p) >= SURE) & (np.arange(len(p)) % ROUNDS <= round_no) & np.isnan(pupil)
            pupil[sure] = p[sure] >= 0.5
    both = np.column_stack([np.clip(m.log_odds(v[calibrating]), -10, 10) for m, v in zip(models, seen)])
    return QualityModel(*models, fit_logistic(both, y[calibrating], RIDGE))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``docs`` and their ``labels (doc_id, quality 0/1)``, at most the stated numbers.

    If no document has a label, every text that isn't empty scores 0.5.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").selectExpr("doc_id", "CAST(quality AS INT) AS quality")
    ids = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id").filter("doc_id IS NOT NULL")
    by_hash = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(n)
    chosen = by_hash(known.join(ids, "doc_id", "left_semi"), MAX_LABELLED).unionByName(
        by_hash(ids.join(known, "doc_id", "left_anti").selectExpr("doc_id", "CAST(NULL AS INT) AS quality"), MAX_UNLABELLED)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "content": pa.array(list(text_view(batch["text"])), pa.list_(pa.float64())),
                "metadata": pa.array(list(metadata_view(batch)), pa.list_(pa.float64())),
            })

    rows = views(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(
        describe, "doc_id long, quality int, content array<double>, metadata array<double>"
    ).toPandas().sort_values(["doc_id", "quality"])
    sizes = len(text_view(pa.array([""]))[0]), _SOURCES + _LANGUAGES + 4
    labelled = rows["quality"].notna().to_numpy()

    def both(part: pd.DataFrame) -> list[np.ndarray]:
        return [np.array(part[c].tolist(), float).reshape(-1, n) for c, n in zip(("content", "metadata"), sizes)]

    if not labelled.any():
        undecided = [Scaled(np.zeros(n), np.ones(n), np.zeros(n + 1)) for n in sizes]
        return QualityModel(*undecided, np.zeros(3))
    return co_train(both(rows[labelled]), rows["quality"][labelled].to_numpy(float), both(rows[~labelled]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, text_score, metadata_score, score, kept`` for every row of ``docs``.

    ``score`` is the probability of good quality and ``kept`` tells whether it is 0.5 or more. Texts
    that are null or empty score 0. Repeated rows are scored each.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.predict(text_view(batch["text"]), metadata_view(batch))
            filled = batch["length"].to_numpy() > 0
            yield pa.record_batch({
                "doc_id": batch["doc_id"], **{n: pa.array(p * filled) for n, p in zip(("text_score", "metadata_score", "score"), found)}
            })

    scored = views(docs).mapInArrow(score, "doc_id long, text_score double, metadata_score double, score double")
    return scored.withColumn("kept", F.expr("score >= 0.5"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the table ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
