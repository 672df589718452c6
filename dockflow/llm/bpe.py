"""Byte-pair encoding of documents and decoding of their ids.

Text is split at white space, and each distinct word is encoded once. New words are merged
together: the symbols of all of them lie in one array, and every round merges in each word the
pair that the vocabulary ranks first, found by binary search over the sorted pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm.word_cache import WordCache
from dockflow.llm.words import slices
from dockflow.tables import read_table

# Words encoded in one step, and characters of a long text that are split into words at once.
_WORDS = 1 << 19
_STRETCH = 1 << 22

# White space as tokenizer files mean it. str.split() also splits at 1C to 1F.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = re.compile(f"[{_SPACES}]")
_WORD = re.compile(f"[^{_SPACES}]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")

# Stands for the end of a text among its words and ids; a word never holds white space.
_END = " "
_END_ID = 0xFFFFFFFF

_NO_PAIR = np.iinfo(np.int32).max


class Merges:
    """The pairs of a vocabulary, sorted for binary search, with their ranks and merged symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._size = max(vocabulary.values()) + 1
        pairs = np.array([(vocabulary[a] * self._size + vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 2)
        self._keys, self._ranks = np.unique(pairs[:, 0], return_index=True)
        self._merged = pairs[self._ranks, 1]
        self._by_rank = pairs[:, 1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_PAIR)

    def apply(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words; ``word`` ascends and says which word each belongs to."""
        done = []
        rank = np.full(len(symbols), _NO_PAIR)
        if len(self._keys):
            inner = np.flatnonzero(word[:-1] == word[1:])
            rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            merging = np.repeat(lowest < _NO_PAIR, sizes)
            if not merging.all():
                done.append((symbols[~merging], word[~merging]))
                lowest, sizes = lowest[lowest < _NO_PAIR], sizes[lowest < _NO_PAIR]
                symbols, word, rank = symbols[merging], word[merging], rank[merging]
            chosen = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a row such as "aaa" the pairs overlap: take every other one from the left.
            follows = np.r_[False, np.diff(chosen) == 1]
            if follows.any():
                order = np.arange(len(chosen))
                chosen = chosen[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]
            symbols[chosen] = self._by_rank[rank[chosen]]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            chosen -= np.arange(len(chosen))
            symbols, word, rank = symbols[kept], word[kept], rank[kept]
            changed = np.r_[chosen, chosen[chosen > 0] - 1]
            rank[changed] = _NO_PAIR
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, word
        symbols, word = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]


class BytePairCodec:
    """Encodes and decodes texts by a tokenizer file of byte-level BPE whose words end in a suffix.

    Ids equal those of the ``tokenizers`` library without added start and end tokens; special tokens
    written in a text get their own ids. The file must drop white space between words, as those
    of the CLIP family do. Its normaliser and word pattern are applied by the library.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self._merges = Merges(vocabulary, model["merges"])
        library = Tokenizer.from_file(tokenizer_file)
        self._normalizer, self._pre_tokenizer = library.normalizer, library.pre_tokenizer
        # Symbols of single characters: in the middle of a word, and at its end.
        letters = [token for token in vocabulary if len(token) == 1]
        self._symbols = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for letter in letters:
            self._symbols[:, ord(letter)] = vocabulary[letter], vocabulary[letter + suffix]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        tokens = vocabulary | special
        self._tokens = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self._tokens[i] = token
        self._special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        self._special_pattern = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        self._words = WordCache(self._encode_words)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of every text."""
        found, words = [], []
        for text in texts:
            for stretch in _stretches(text):
                words += self._split(stretch)
                if len(words) > _WORDS:
                    found.append(self._words.ids(words))
                    words = []
            words.append(_END)
        found.append(self._words.ids(words))
        ids = np.frombuffer(b"".join(found), "<u4")
        ends = np.flatnonzero(ids == _END_ID)
        return [ids[a:b] for a, b in zip([0, *(ends + 1)], ends)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` as the library decodes them: joined by spaces, special ones included."""
        return " ".join(map(self._tokens.__getitem__, ids.tolist()))

    def _split(self, text: str) -> list[str]:
        if any(token in text for token in self._special):
            # Odd places hold the special tokens; they are words of their own.
            parts = self._special_pattern.split(text)
            return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else _WORD.findall(part))]
        return _WORD.findall(text) if not text.isprintable() and _SEPARATORS.search(text) else text.split()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        known = {_END: np.array([_END_ID], "<u4").tobytes()} | self._special
        plain = [word for word in words if word not in known]
        normal = self._normalizer.normalize_str(" ".join(plain))
        pieces, places = zip(*self._pre_tokenizer.pre_tokenize_str(normal)) if plain else ((), ())
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), "<u4") == ord(" "))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.zeros(sizes.sum(), np.int8)
        ends[np.cumsum(sizes) - 1] = 1
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        ids, piece = self._merges.apply(self._symbols[ends, letters], np.repeat(np.arange(len(pieces)), sizes))
        word = np.searchsorted(spaces, np.fromiter((a for a, _ in places), np.int64, len(places)))[piece]
        data = ids.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(word, np.arange(len(plain) + 1))).tolist()
        known.update(zip(plain, (data[a:b] for a, b in zip(cuts, cuts[1:]))))
        return map(known.__getitem__, words)


def _stretches(text: str) -> Iterator[str]:
    """A long text in parts that end at white space."""
    low = 0
    while len(text) - low > _STRETCH and (space := _SPACE.search(text, low + _STRETCH)):
        yield text[low : space.start()]
        low = space.end()
    yield text[low:] if low else text


@lru_cache(maxsize=1)
def codec(tokenizer_file: str) -> BytePairCodec:
    """One codec per process, so that later tasks find the words of earlier ones."""
    return BytePairCodec(tokenizer_file)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``docs (doc_id, text)``: one row per document with ``doc_id, ids array<int>, decoded``.

    ``decoded`` is read back from the ids: their tokens, joined by spaces. A null text counts as
    empty and has no ids. Rows with a null or repeated doc_id each keep their own result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for batch in slices(batches):
            ids = own.encode(text or "" for text in batch["text"].to_pylist())
            offsets = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(ids).astype(np.int32)),
                "decoded": pa.array(map(own.decode, ids), pa.string()),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and return the digests of both results.

    ``ids_sha256`` is taken of the decimal ids joined by spaces. Two tokenizer versions agree on a
    corpus when they agree on these columns.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
