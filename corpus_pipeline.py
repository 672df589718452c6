"""Cleaning a corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that the one before kept and returns them with the same columns;
the last returns token ids. ``run`` stores every stage's result, so an interrupted run loses no more
than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.benchmark_search import find_benchmark_items
from dockflow.llm.lines import drop_repeated_lines
from dockflow.llm.pieces import decode_ids, encode_texts, model_path
from dockflow.llm.set_join import shingle_components
from dockflow.llm.store import stored
from dockflow.llm.toxicity import judge_toxicity
from dockflow.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col("doc_id").alias("__rejected")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("__rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents judged toxic by a model trained on the table ``labels``."""
    return _without(docs, judge_toxicity(docs, read_table(spark, data_dir, "labels")).filter("toxic"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats, and documents left without text by it."""
    cleaned = drop_repeated_lines(docs).filter(r"n_lines_removed = 0 OR text RLIKE '(?U)\\S'")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group linked by similar wording."""
    return _without(docs, shingle_components(docs, width=5, percent=80).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the table ``benchmark``."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).filter("size(items) > 0"))


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of the remaining documents and the text they decode to.

    The ids are stored before they are decoded. A task that did both would hold two Python workers, and
    executors keep idle workers, so every stage that follows in the session would have less memory.
    """
    return decode_ids(stored(encode_texts(docs, model_path()), "piece-ids"), model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
