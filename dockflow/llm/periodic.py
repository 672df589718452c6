"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that has a period (words that far apart are equal), repeats it at
least three times, and cannot grow on either side. Every run shows as a maximal pair: the stretch
from its start and the one a period later agree up to the run's end, while the words before them
and after them differ. Suffixes of a text are sorted, and their tree of common prefixes is walked
from the leaves up. Each node keeps its suffixes by place, with the word to the left of each as
its class, and compares neighbours of different branches and classes. With a run's smallest period
no other occurrence lies between the two, so neighbours are enough.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import mix, slices, split_words

MIN_WORDS = 24
MIN_REPEATS = 3
# Words that both parts of a run's maximal pair share at least: its length without one period. The
# functions below double a width up to this number, so it must be a power of two.
SHARED = MIN_WORDS - MIN_WORDS // MIN_REPEATS

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeating_texts(texts: pa.Array) -> np.ndarray:
    """Texts in which some ``SHARED`` words in a row occur twice; capitals count as small letters."""
    words = split_words(texts)
    hashes, texts_of, width = words.hashes, words.texts().astype(np.uint64), 1
    while width < SHARED:
        with np.errstate(over="ignore"):
            hashes = mix(hashes[:-width] * np.uint64(3) + hashes[width:])
        width *= 2
    within = texts_of[: len(hashes)] == texts_of[width - 1 :]
    keys = np.sort((texts_of[: len(hashes)][within] << np.uint64(40)) | (hashes[within] >> np.uint64(24)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``SHARED`` words with another, in order, and the rank of their first such words."""
    n, width, rank = len(ids), 1, ids
    while width < SHARED:
        after = np.r_[rank[width:] + 1, np.zeros(min(width, n), rank.dtype)]
        _, rank, sizes = np.unique(rank * (n + 1) + after, return_inverse=True, return_counts=True)
        width *= 2
    # From here a suffix ranks by the number of smaller ones, so that splitting a group moves no other.
    head = np.r_[0, np.cumsum(sizes)[:-1]][rank]
    active = shared = np.flatnonzero(sizes[rank] > 1)
    rank = np.r_[head, np.full(width, -1)]
    while len(active):
        following = rank[np.minimum(active + width, n)]
        order = np.lexsort((following, rank[active]))
        active, following = active[order], following[order]
        group = rank[active]
        places = np.arange(len(active))
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_part = new_group | np.r_[True, following[1:] != following[:-1]]
        first = np.maximum.accumulate(np.where(new_group, places, 0))
        part = np.maximum.accumulate(np.where(new_part, places, 0))
        rank[active] = group + part - first
        active = active[~(new_part & np.r_[new_part[1:], True])]
        width *= 2
    return shared[np.argsort(rank[shared])], head


def _common_prefixes(ids: np.ndarray, order: np.ndarray, head: np.ndarray) -> list[int]:
    """For each suffix in ``order`` the words it shares with the next, 0 if fewer than ``SHARED``."""
    words = [*ids.tolist(), -1]
    related = head[order[:-1]] == head[order[1:]]
    before = np.full(len(ids), -1)
    before[order[1:][related]] = order[:-1][related]
    common, last, length = np.zeros(len(ids), np.int64), -2, 0
    for i in np.flatnonzero(before >= 0).tolist():
        # The next suffix of a text shares at most one word less.
        length = max(length - 1, SHARED) if i == last + 1 else SHARED
        other = int(before[i])
        while words[i + length] == words[other + length]:
            length += 1
        common[i], last = length, i
    return [*common[order[1:]].tolist(), 0]


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word ids as ``(start, length, period)``, by start and period.

    Ids are numbers from 0 that are smaller than the sequence is long.
    """
    if len(ids) < MIN_WORDS:
        return []
    order, head = _sorted_suffixes(ids)
    if not len(order):
        return []
    left = [-1, *ids.tolist()]
    periods: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, shared: int) -> None:
        period = abs(b - a)
        if left[a] != left[b] and shared >= (MIN_REPEATS - 1) * period and shared + period >= MIN_WORDS:
            run = min(a, b), shared + period
            periods[run] = min(period, periods.get(run, period))  # its multiples give the same run

    def join(shared: int, branches: list[list[int]]) -> list[int]:
        """One ascending list of the suffixes of all branches of a node, after comparing neighbours."""
        most = max(branches, key=len)
        rest = sorted((at, i) for i, branch in enumerate(branches) if branch is not most for at in branch)
        for (a, i), (b, j) in zip(rest, rest[1:]):
            if i != j:
                pair(a, b, shared)
        for at, _ in rest:
            k = bisect_left(most, at)
            if k:
                pair(most[k - 1], at, shared)
            if k < len(most):
                pair(most[k], at, shared)
        if len(rest) * 8 > len(most) or rest[0][0] > most[-1]:
            ahead = rest[0][0] > most[-1]
            most.extend(at for at, _ in rest)
            if not ahead:
                most.sort()
        else:
            for at, _ in rest:
                insort(most, at)
        return most

    open_nodes: list[tuple[int, list[list[int]]]] = []  # words shared below the node, its branches so far
    for suffix, shared in zip(order.tolist(), _common_prefixes(ids, order, head)):
        node = [suffix]
        while open_nodes and open_nodes[-1][0] > shared:
            depth, branches = open_nodes.pop()
            branches.append(node)
            node = join(depth, branches)
        if shared and open_nodes and open_nodes[-1][0] == shared:
            open_nodes[-1][1].append(node)
        elif shared:
            open_nodes.append((shared, [node]))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, found together: no word of one text equals one of another."""
    ids, starts, base = [], [0], 0
    for words in texts:
        known: dict[bytes, int] = {}
        ids += [known.setdefault(word, base + len(known)) for word in words]
        base += len(known)
        starts.append(len(ids))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(np.array(ids, np.int64))
    for (start, length, period), i in zip(runs, np.searchsorted(starts, [run[0] for run in runs], "right") - 1):
        found[i].append((start - starts[i], length, period))
    return found


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of ``docs (doc_id, text)`` and the texts with one period left of each run.

    A word is any stretch without ASCII white space. One row per document: ``doc_id``, ``runs``
    (start word, length and period in words, by start and period) and ``text``, the kept words joined
    by a space. A null text gives no runs and an empty text; repeated rows each keep their result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [text.encode().split() if text else [] for text in batch["text"].to_pylist()]
            chosen = _repeating_texts(batch["text"]).tolist()
            runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for i, found in zip(chosen, _runs_of_texts([words[i] for i in chosen])):
                runs[i] = found
                words[i] = _collapse(words[i], found) if found else words[i]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "runs": pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], RUNS),
                "text": pa.array([b" ".join(kept).decode() for kept in words], pa.string()),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one that repeats most often, and digests of all.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (repeats times 1000) describe the run with
    the most repeats, the first of several, and are null without runs. ``runs_sha256`` is taken of a
    line ``start,length,period`` per run, ``collapsed_sha256`` of the text that is left.
    """
    most = "aggregate(runs, runs[0], (best, r) -> IF(r.length * best.period > best.length * r.period, r, best))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return collapse_runs(docs).selectExpr(
        "doc_id", "CAST(size(runs) AS LONG) AS n_runs", f"CASE WHEN size(runs) > 0 THEN {most} END AS best",
        f"sha2({lines}, 256) AS runs_sha256", "sha2(text, 256) AS collapsed_sha256",
    ).selectExpr(
        "doc_id", "n_runs", "best.start AS start", "best.length AS length", "best.period AS period",
        "(1000 * best.length) DIV best.period AS exponent_milli", "runs_sha256", "collapsed_sha256",
    )
