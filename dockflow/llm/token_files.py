"""Token ids of documents, packed into files that training jobs read by position.

``write_token_files`` encodes every document and writes its ids in ascending doc_id order as
patched frame-of-reference blocks: 128 ids share a block, which stores their minimum and packs
the differences at a width that fits most of them; ids that need more bits are listed as
exceptions. A file is a Parquet file of segments, each with the start of every block, so one
block can be decoded without those before it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from dockflow.llm.word_cache import WordCache
from dockflow.llm.words import slices
from dockflow.session import new_work_dir
from dockflow.tables import read_table

BLOCK = 128
# Share of a block's ids that the packed width must fit; the others become exceptions.
FITTING = 0.9

SEGMENT = (
    "shard int, first_token long, doc_ids array<long>, lengths array<long>, starts binary, minimums binary, "
    "widths binary, packed binary, exception_at binary, exception_ids binary"
)


class TextEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    The result equals encoding the whole text. It also must not tell capitals from small letters
    and must encode a stretch of letters apart from a mark that follows.
    """

    # White space to Python but not to the tokenizer, so splitting there would change the result.
    _RARE = re.compile("[\x1c-\x1f]")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._of_letters = Tokenizer.from_file(tokenizer_file)
        self._of_letters.normalizer = normalizers.Lowercase()  # all that matters for composed letters
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._marks = dict(zip(("", ".", ","), self._encode_each(["", ".", ","])))
        self._words = WordCache(self._encode)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """Encode words; stretches of letters together, cut where a token ends a word."""
        split = [(w[:-1], w[-1]) if w[-1] in ".," else (w, "") for w in words]
        found = {core: self._words.get(core) for core, _ in split if core.isalpha() and is_normalized("NFC", core)}
        new = [core for core, ids in found.items() if ids is None]
        ids = np.array(self._of_letters.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
        if len(ends) != len(new):
            return self._encode_each(words)
        data = ids.tobytes()
        found.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends))))
        others = [word for word, (core, _) in zip(words, split) if core not in found]
        found_others = dict(zip(others, self._encode_each(others)))
        return (found[core] + self._marks[mark] if core in found else found_others[word] for word, (core, mark) in zip(words, split))

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of one text as 32-bit little-endian integers."""
        if self._RARE.search(text):
            return next(self._encode_each([text]))
        if text.isascii() and "<|" not in text:
            text = text.lower()
        return self._words.ids(text.split())


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per process, so that later tasks find the words of earlier ones."""
    return TextEncoder(tokenizer_file)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Patched frame-of-reference blocks of unsigned 32-bit ids."""
    if not len(ids):
        return dict.fromkeys(("starts", "minimums", "widths", "packed", "exception_at", "exception_ids"), b"")
    filled = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)]).reshape(-1, BLOCK)
    minimums = filled.min(1)
    above = filled - minimums[:, None]
    fitting = np.partition(above, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    over = (above >> np.minimum(widths, 31)[:, None] > 0) & (widths < 32)[:, None]
    exception_at = np.flatnonzero(over)
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = np.unpackbits(above[chosen].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
        size = int(width) * (BLOCK // 8)
        packed[starts[chosen][:, None] + np.arange(size)] = np.packbits(bits.reshape(len(chosen), -1), axis=1, bitorder="little")
    return {
        "starts": starts.astype("<i8").tobytes(), "minimums": minimums.astype("<u4").tobytes(), "widths": widths.tobytes(),
        "packed": packed.tobytes(), "exception_at": exception_at.astype("<i8").tobytes(),
        "exception_ids": filled.reshape(-1)[exception_at].astype("<u4").tobytes(),
    }


def unpack(segment: dict[str, bytes], first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first`` of a segment, decoding only their blocks."""
    if not count:
        return np.zeros(0, np.uint32)
    low, high = first // BLOCK, -(-(first + count) // BLOCK)
    starts = np.frombuffer(segment["starts"], "<i8")
    widths = np.frombuffer(segment["widths"], np.uint8)[low:high]
    packed = np.frombuffer(segment["packed"], np.uint8)
    ids = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        content = packed[starts[low + chosen][:, None] + np.arange(int(width) * (BLOCK // 8))]
        bits = np.zeros((len(chosen) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(content, axis=1, bitorder="little").reshape(-1, width)
        ids[chosen] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    ids = (ids + np.frombuffer(segment["minimums"], "<u4")[low:high, None]).reshape(-1)
    at = np.frombuffer(segment["exception_at"], "<i8")
    from_, to = np.searchsorted(at, (low * BLOCK, high * BLOCK))
    ids[at[from_:to] - low * BLOCK] = np.frombuffer(segment["exception_ids"], "<u4")[from_:to]
    return ids[first - low * BLOCK :][:count]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs (doc_id, text)`` and write their ids to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``. Null texts count as empty; rows without a doc_id come
    first, and rows with equal ids are ordered by their text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, written = text_encoder(tokenizer_file), array("I", [end_id]).tobytes(), 0
        shard = TaskContext.get().partitionId()
        for batch in slices(batches):
            parts = [encoder.encode(text or "") + end for text in batch["text"].to_pylist()]
            lengths = [len(p) // 4 for p in parts]
            content = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "first_token": written, "doc_ids": batch["doc_id"].to_pylist(), "lengths": lengths} | content
            yield pa.RecordBatch.from_pylist([row], schema=SCHEMA)
            written += sum(lengths)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, SEGMENT)
        .write.parquet(path)
    )


SCHEMA = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    *((name, pa.binary()) for name in ("starts", "minimums", "widths", "packed", "exception_at", "exception_ids")),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, 32-bit little-endian.
    """
    segments = spark.read.parquet(path)
    # One row per shard: the number of shards is the number of tasks that wrote them.
    shards = segments.groupBy("shard").agg(F.max(F.expr("first_token + aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    starts = shards.selectExpr("shard", "coalesce(sum(size) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS shard_start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch[name][row].as_py() for name in batch.schema.names}
                ends = np.cumsum(segment["lengths"])
                ids = unpack(segment, 0, int(ends[-1]))
                parts = [ids[end - n : end].tobytes() for end, n in zip(ends, segment["lengths"])]
                start = segment["shard_start"] + segment["first_token"]
                yield pa.record_batch({
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": pa.array(start + ends - segment["lengths"]),
                    "n_tokens": pa.array(segment["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    "ids": pa.array(parts, pa.binary()),
                })

    return segments.join(F.broadcast(starts), "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder and return where each document lies in it."""
    path = new_work_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=2)
    return read_token_files(spark, path).drop("ids")
