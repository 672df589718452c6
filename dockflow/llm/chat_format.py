"""Conversations as token ids with a loss mask.

Each role and text is encoded by itself and placed between reserved ids that mark the parts of a
turn, so no text can produce such an id. In the readable form, which shows the reserved ids as
control strings, texts that contain a control string are escaped; both forms can be read back.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import slices

# Ids after those of the vocabulary, and the strings that show them.
MARKS = {50257: "<|turn|>", 50258: "<|text|>", 50259: "<|end|>"}
TURN, TEXT, END = MARKS
# Strings with a meaning in this or other common chat templates.
CONTROLS = (*MARKS.values(), "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PLAIN = re.compile("|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string.

    One that has backslashes there already gets another, so that ``unescape`` undoes it.
    """
    return _PLAIN.sub("\\\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


@lru_cache(1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def assemble(turns: list[tuple[str, str]], encoding: tiktoken.Encoding, trained_role: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a conversation of (role, text), and a mask over the texts of ``trained_role``."""
    segments, steps = [], []
    for role, text in turns:
        content = encoding.encode_ordinary(escape(text))
        trained = int(role == trained_role)
        segments += [[TURN], encoding.encode_ordinary(escape(role)), [TEXT], content, [END]]
        steps += [0, 0, 0, trained, -trained]
    ids = np.array([i for segment in segments for i in segment], np.int32)
    # Each step holds from the start of its segment; their prefix sum is the mask.
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, np.cumsum([0, *map(len, segments)])[:-1], steps)
    return ids, np.cumsum(change)[:-1].astype(bool)


def read_turns(ids: np.ndarray, mask: np.ndarray, encoding: tiktoken.Encoding) -> Iterator[tuple[str, str, str]]:
    """The (role, text, text under the mask) of every turn, from the ids."""
    text_of = lambda part: unescape(encoding.decode_bytes(part.tolist()).decode())
    starts, middles, ends = (np.flatnonzero(ids == mark) for mark in (TURN, TEXT, END))
    for start, middle, end in zip(starts, middles, ends, strict=True):
        content, trained = ids[middle + 1 : end], mask[middle + 1 : end]
        yield text_of(ids[start + 1 : middle]), text_of(content), text_of(content[trained])


def format_conversations(turns: DataFrame, rank_file: str, trained_role: str = "assistant") -> DataFrame:
    """Return ``conv_id, text, ids array<int>, loss_mask array<boolean>`` per conversation.

    Takes ``conv_id long, turn, role string, text string``, ordered by turn; repeated turns are
    kept, ordered by role and text. Null roles and texts count as empty, null turns come first, and
    the rows without a conv_id are one conversation. ``text`` is the readable form. A conversation
    is one row of the result, so a task holds one at a time.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches):
            yield from zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        for conv_id, members in groupby(rows(batches), lambda row: row[0]):
            own = [(role or "", text or "") for _, role, text in members]
            ids, mask = assemble(own, encoding, trained_role)
            shown = "".join(MARKS[TURN] + escape(role) + MARKS[TEXT] + escape(text) + MARKS[END] for role, text in own)
            yield pa.record_batch({
                "conv_id": pa.array([conv_id], pa.int64()), "text": pa.array([shown]),
                "ids": pa.array([ids], pa.list_(pa.int32())), "loss_mask": pa.array([mask], pa.list_(pa.bool_())),
            })

    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(
        build, "conv_id long, text string, ids array<int>, loss_mask array<boolean>"
    )


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, read them back from their ids and return counts and digests.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(rank_file)
        for batch in batches:
            found = []
            for conv_id, shown, ids, mask in zip(batch["conv_id"], batch["text"], batch["ids"], batch["loss_mask"]):
                whole, loss, n_turns, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0
                for role, text, trained in read_turns(np.asarray(ids), np.asarray(mask, bool), encoding):
                    whole.update(f"{role}\n{text}\n".encode())
                    loss.update(trained.encode())
                    n_turns, n_chars = n_turns + 1, n_chars + len(trained)
                found.append((conv_id, n_turns, whole.hexdigest(), n_chars, loss.hexdigest(), len(shown)))
            yield pd.DataFrame(found, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(turns, rank_file).mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
