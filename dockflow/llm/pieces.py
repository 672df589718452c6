"""Encoding texts as SentencePiece ids and decoding them, giant texts in parallel chunks.

A byte-pair model has exactly one segmentation of a text in which every two neighbouring pieces
stay apart when they are merged by themselves. A giant text can therefore be cut anywhere: for
each chunk a matrix says which piece across its left edge can lead to which piece across its
right edge. The matrices have entries 0 (can) and minus infinity (cannot) and are combined by
max-plus products, which are associative; this settles the piece across every cut, and then
each chunk is encoded on its own. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dockflow.llm.store import Workspace, stored
from dockflow.llm.word_cache import WordCache
from dockflow.llm.words import slices
from dockflow.tables import read_table

# Characters of a chunk; longer texts are cut.
CHUNK_CHARS = 50_000
# Encoded words that a process remembers; encoding and decoding share an executor's memory.
CACHED_WORDS = 200_000
SPACE = "\u2581"


class PieceModel:
    """A byte-pair SentencePiece model whose pieces have their space marks in front."""

    def __init__(self, model_file: str):
        self.processor = SentencePieceProcessor(model_file=model_file)
        sp = self.processor
        normal = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in normal}
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in normal}
        self.longest = max(map(len, self.ids))
        self.stay_apart = lru_cache(CACHED_WORDS)(self._stay_apart)
        self._words = WordCache(lambda words: (array("I", ids).tobytes() for ids in sp.encode(words, num_threads=1)), CACHED_WORDS)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. No piece crosses the start of a word, so words are looked up."""
        if "  " in text or text[:1] == " " or text[-1:] == " " or SPACE in text:
            return np.array(self.processor.encode(text, num_threads=1), np.int32)
        return np.frombuffer(self._words.ids(text.split(" ")) if text else b"", np.int32)

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` from single characters ends with these two pieces."""
        parts = list(a + b)
        while True:
            merges = [(-self.scores[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.scores]
            if not merges:
                return parts == [a, b]
            at = min(merges)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def pieces_at(self, text: str, at: int) -> list[str]:
        """The pieces that can start at a place: those of the model and the single character."""
        return [text[at]] + [text[at:end] for end in range(at + 2, min(len(text), at + self.longest) + 1) if text[at:end] in self.ids]

    def across(self, text: str, cut: int) -> list[tuple[int, str]]:
        """Pieces, by their start, that hold the character before a cut."""
        return [(at, p) for at in range(max(0, cut - self.longest), cut) for p in self.pieces_at(text, at) if at + len(p) >= cut]

    def paths(self, text: str, low: int, high: int, entries: list[tuple[int, str]]) -> dict[tuple[int, str], tuple]:
        """How each piece across ``high`` is reached from the entries, the pieces across ``low``.

        Returns nodes ``(piece, entries as a bit mask, node before)``. Between the first and the
        last start of a word nothing depends on the entries; that stretch is one node.
        """
        ending: dict[int, list[tuple]] = {}
        for i, (start, piece) in enumerate(entries):
            ending.setdefault(start + len(piece), []).append((piece, 1 << i, None))
        exits = {}
        at = low
        while at < high:
            before = ending.pop(at, ())
            if before and self._starts_word(text, at):
                last = high - self.longest
                while last > at and not self._starts_word(text, last):
                    last -= 1
                if last > at:
                    mask = 0
                    for node in before:
                        mask |= node[1]
                    ending[last] = [((at, last), mask, before[0])]
                    at = last
                    continue
            for piece in self.pieces_at(text, at) if before else ():
                mask, previous = 0, None
                for node in before:
                    if not isinstance(node[0], str) or not node[0] or self.stay_apart(node[0], piece):
                        mask, previous = mask | node[1], node
                if mask:
                    node, end = (piece, mask, previous), at + len(piece)
                    if end >= high:
                        exits[at, piece] = node
                    else:
                        ending.setdefault(end, []).append(node)
            at += 1
        return exits

    @staticmethod
    def _starts_word(text: str, at: int) -> bool:
        return 0 < at < len(text) and text[at] == SPACE != text[at - 1]

    def matrix(self, text: str, low: int, high: int) -> np.ndarray:
        """The chunk's max-plus matrix: pieces across ``low`` by pieces across ``high``."""
        entries = self.across(text, low) or [(0, "")]
        exits = self.paths(text, low, high, entries)
        masks = [exits[e][1] if e in exits else 0 for e in self.across(text, high)]
        return np.array([[0.0 if mask >> i & 1 else -np.inf for mask in masks] for i in range(len(entries))])

    def encode_between(self, text: str, low: int, high: int, entry: int, exit_: int) -> list[int]:
        """Ids of the pieces that start in the chunk, given the pieces across its edges."""
        entries = self.across(text, low) or [(0, "")]
        node = self.paths(text, low, high, [entries[entry]])[self.across(text, high)[exit_]]
        found = []
        while node[2] is not None:
            if isinstance(node[0], tuple):  # words; the library puts the first space mark back
                found.append(self.processor.encode(text[node[0][0] + 1 : node[0][1]].replace(SPACE, " "), num_threads=1))
            else:
                found.append([self.ids[node[0]]] if node[0] in self.ids else [self.processor.piece_to_id(f"<0x{b:02X}>") for b in node[0].encode()])
            node = node[2]
        return [i for ids in reversed(found) for i in ids]


@lru_cache(1)
def _model(model_file: str) -> PieceModel:
    """The model of this process, loaded once."""
    return PieceModel(model_file)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product with maximum for sum and sum for product."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def _settle_cuts(chunks: pd.DataFrame) -> pd.DataFrame:
    """The pieces across the edges of all chunks of one text, from their matrices."""
    chunks = chunks.sort_values("seq")
    matrices = [np.frombuffer(m, np.float64).reshape(n, -1) for m, n in zip(chunks["matrix"], chunks["n_entries"])]
    reached = [np.zeros((1, 1))]
    for m in matrices:
        reached.append(max_plus(reached[-1], m))
    states = [int(reached[-1][0].argmax())]
    for before, m in zip(reached[-2::-1], matrices[::-1]):
        states.append(int((before[0] + m[:, states[-1]]).argmax()))
    states.reverse()
    return pd.DataFrame({"row": chunks["row"], "seq": chunks["seq"], "entry": states[:-1], "exit": states[1:]})


def encode_texts(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Return ``doc_id, ids array<int>`` for every row of ``docs (doc_id long, text string)``.

    Null and empty texts have no ids. ``chunk_chars`` must exceed twice the longest piece.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in slices(batches):
            ids = [model.encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        halo = _model(model_file).longest
        for batch in slices(batches):
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                text = SPACE + text.replace(" ", SPACE)
                for seq, low in enumerate(range(0, len(text), chunk_chars)):
                    high = min(len(text), low + chunk_chars)
                    if len(text) - low < 2 * chunk_chars:  # the last chunk takes the rest
                        high = len(text)
                    begin = max(0, low - halo)
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "doc_id": doc_id, "seq": seq, "low": low - begin, "high": high - begin, "part": text[begin : high + halo]
                    }], schema=chunk_schema)
                    if high == len(text):
                        break

    chunk_schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("seq", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("part", pa.string())])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [_model(model_file).matrix(*chunk) for chunk in zip(rows["part"], rows["low"], rows["high"])]
            yield rows[["row", "seq"]].assign(n_entries=[len(m) for m in found], matrix=[m.tobytes() for m in found])

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            chunks = zip(*(rows[c] for c in ("part", "low", "high", "entry", "exit")))
            yield rows[["row", "doc_id", "seq"]].assign(ids=[_model(model_file).encode_between(*chunk) for chunk in chunks])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > 2 * chunk_chars, F.lit(False))
    short = docs.filter(~is_long).mapInArrow(encode, "doc_id long, ids array<int>")
    with Workspace(docs.sparkSession, "piece-chunks") as work:
        chunks = work.keep(
            docs.filter(is_long).withColumn("row", F.monotonically_increasing_id())
            .mapInArrow(cut, "row long, doc_id long, seq long, low long, high long, part string").repartition("row", "seq"),
            "chunks",
        )
        cuts = chunks.mapInPandas(matrices, "row long, seq long, n_entries long, matrix binary").groupBy("row").applyInPandas(
            _settle_cuts, "row long, seq long, entry long, exit long"
        )
        parts = chunks.join(cuts, ["row", "seq"]).mapInPandas(between, "row long, doc_id long, seq long, ids array<int>")
        giant = parts.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("seq", "ids"))).alias("parts"))
        giant = stored(giant.selectExpr("doc_id", "flatten(parts.ids) AS ids"), "giant-texts")
    return short.unionByName(giant)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` that ``ids`` stand for; no ids give an empty text.

    Every text comes back as it was, but for the character U+2581, which stands for a space.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _model(model_file).processor
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [x or [] for x in part["ids"].to_pylist()]
                texts = processor.decode(ids, num_threads=1) if ids else []
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": part["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them."""
    return decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model_path()), model_path())
