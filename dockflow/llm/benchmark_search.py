"""Finding passages of benchmark items in documents.

Every run of ``window`` consecutive words of an item is a search string (a shorter item is one
string of all its words). The search follows Wu and Manber: the last two words under the window
tell how far it can move before any string could end there; where it cannot move, they select
the strings that end with them, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.store import stored
from dockflow.llm.words import ALPHANUMERIC, combine, slices, split_words
from dockflow.tables import read_table

# Bytes of benchmark text searched for in one pass over the documents. Its tables take some 50 times as much.
PASS_BYTES = 4_000_000
# Words after which a second search of the same text starts, so that many advance together.
STRIDE = 1024

RESULT = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"


class SearchStrings:
    """Search strings of one length with their shift table and suffix buckets."""

    def __init__(self, strings: np.ndarray, items: np.ndarray):
        self.length = strings.shape[1]
        self.block = min(2, self.length)
        ends = np.stack([combine(row, self.block) for row in strings])
        order = np.argsort(ends[:, -1], kind="stable")
        self.strings, self.items, self.suffixes = strings[order], items[order], ends[order, -1]
        bits = max(16, int(len(strings) * self.length).bit_length() + 2)
        self.shift_by = np.uint64(64 - bits)
        self.shifts = np.full(1 << bits, self.length - self.block + 1, np.int32)
        for distance in range(self.length - self.block, -1, -1):
            self.shifts[ends[:, ends.shape[1] - 1 - distance] >> self.shift_by] = distance

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in texts with the words ``first[i]`` to ``first[i + 1]``: first word, item."""
        blocks = combine(words, self.block)
        windows = np.maximum(0, np.diff(first) - self.length + 1)
        parts = -(-windows // STRIDE)
        begin = np.repeat(first[:-1], parts) + STRIDE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        stop = np.minimum(begin + STRIDE, np.repeat(first[:-1] + windows, parts))
        found = [np.zeros(0, np.int64)]
        while len(begin):
            shift = self.shifts[blocks[begin + self.length - self.block] >> self.shift_by]
            found.append(begin[shift == 0])
            begin = begin + np.maximum(shift, 1)
            begin, stop = begin[begin < stop], stop[begin < stop]
        at = np.concatenate(found)
        suffix = blocks[at + self.length - self.block]
        low, high = np.searchsorted(self.suffixes, suffix, "left"), np.searchsorted(self.suffixes, suffix, "right")
        many = high - low
        at = np.repeat(at, many)
        string = np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())
        for i in range(self.length):
            same = words[at + i] == self.strings[string, i]
            at, string = at[same], string[same]
        return at, self.items[string]


def search_strings(texts: list[str | None], window: int) -> list[SearchStrings]:
    """Search strings of item texts; an item is known by its place in the list."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length: dict[int, tuple[list, list]] = {}
    for item, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
        length = min(window, high - low)
        if length:
            strings = np.lib.stride_tricks.sliding_window_view(words.hashes[low:high], length)
            rows, items = by_length.setdefault(length, ([], []))
            rows.append(strings)
            items.append(np.full(len(strings), item))
    return [SearchStrings(np.concatenate(rows), np.concatenate(items)) for rows, items in by_length.values()]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return where documents repeat benchmark items.

    Takes ``docs (doc_id long, text string)`` and ``benchmark (item_id, text string)``. Returns per
    document ``doc_id``, ``n_words``, ``spans`` (first word and word after the last of each
    occurring search string, in order) and ``items`` (ids of the items with one, sorted as text).
    Null and empty texts have no words and no spans; items without words or id are not searched for.

    The search strings are sent to every task. A benchmark too large for that is searched for in
    several passes over the documents. Rows with a null or repeated doc_id each keep their own result.
    """
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").selectExpr("CAST(item_id AS STRING) AS item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES + 1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if passes > 1:  # the results of a row are brought together by its number, which must not change between passes
        numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "searched-texts")
        texts = numbered.selectExpr("row AS doc_id", "text")
    found = None
    for number in range(passes):
        chosen = items.filter(f"pmod(xxhash64(item_id, text), {passes}) = {number}").collect()
        names = np.array([row.item_id for row in chosen], object)
        rows = texts.mapInArrow(
            _searcher(search_strings([row.text for row in chosen], window), names), RESULT
        )
        found = rows if found is None else found.unionByName(rows)
    if passes > 1:
        found = found.groupBy(F.col("doc_id").alias("row")).agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        ).join(numbered.select("row", "doc_id"), "row").select("doc_id", "n_words", "spans", "items")
    return found


def _searcher(tables: list[SearchStrings], names: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            places, ends, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for table in tables:
                at, item = table.find(words.hashes, words.first)
                places.append(at)
                ends.append(at + table.length)
                items.append(item)
            at, end, item = np.concatenate(places), np.concatenate(ends), np.concatenate(items)
            order = np.lexsort((end, at))
            at, end, item = at[order], end[order], item[order]
            text = np.searchsorted(words.first, at, "right") - 1
            edges = np.searchsorted(at, words.first)
            spans = [[] for _ in range(batch.num_rows)]
            ids = [[] for _ in range(batch.num_rows)]
            for i in np.unique(text):
                own = slice(edges[i], edges[i + 1])
                pairs = sorted(set(zip((at[own] - words.first[i]).tolist(), (end[own] - words.first[i]).tolist())))
                spans[i] = [{"start": a, "end": b} for a, b in pairs]
                ids[i] = sorted(set(names[item[own]]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(words.counts()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "items": pa.array(ids, pa.list_(pa.string())),
            })

    return search


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    # Spans are in order: each adds the words beyond the furthest end so far.
    n_hit = """aggregate(spans, struct(0L AS hit, 0L AS reached), (a, s) -> struct(
        a.hit + greatest(0L, s.end - greatest(a.reached, s.start)) AS hit, greatest(a.reached, s.end) AS reached)).hit"""
    return found.selectExpr(
        "doc_id", "n_words", f"{n_hit} AS n_hit", "CAST(size(items) AS LONG) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256", "size(items) > 0 AS contaminated",
    )
