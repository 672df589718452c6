"""Removing lines that an earlier line repeats, exactly or with a few words changed.

One word in ten may be changed, added or missing. A line's keys are its grams (runs of a few words)
with the smallest hashes, as many as it takes for more of them to lie clear of each other than words
may change. So one of the keys is left as it was, wherever it has moved to. Of two similar lines, the
one whose keys end at the smaller hash has a key that the other has too.

Lines that share a key are candidates. Profiles, counts of words in each of some cells, rule out most
of the others; the lines that remain are compared by their edit distance in words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.blocks import link_groups
from dockflow.llm.components import connected_components
from dockflow.llm.store import Workspace, stored
from dockflow.llm.words import SPACED, mix, slices, split_words
from dockflow.tables import read_table

# Of so many words in the shorter of two lines, one may differ; lines with fewer must be equal.
WORDS_PER_CHANGE = 10
# Words of a gram. Of a line's grams more lie clear of each other than words may change, as two fit in WORDS_PER_CHANGE words.
GRAM = 5
# Bounds of the hashes of grams taken as keys, and words of a part of a line in which grams are counted.
BOUNDS = [np.uint64(int(share * 2**64)) for share in (0.15, 0.18, 0.22, 0.27, 0.35, 0.5, 0.7)] + [np.uint64(2**64 - 1)]
PART_WORDS = 120
# Cells of a profile, those of the counts that rule out two lines at last, and profiles and words that one comparing task holds.
CELLS = 64
BAG_CELLS = 4096
BLOCK_LINES = 10_000
BLOCK_WORDS = 2_000_000
# Rows of one key that are gathered to compare the key's lines with those of other keys.
BLOCK_KEYS = 1_000_000
# Documents looked up by a broadcast of their ids and lines; beyond it they are joined by shuffle.
MAX_BROADCAST_LINES = 2_000_000

# Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
_BASE = 0xC2B2AE3D27D4EB4F


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.ones((2, n + 1), np.uint64)
    for row, factor in zip(both, (_BASE, pow(_BASE, -1, 1 << 64))):
        row[1:] = np.uint64(factor)
        np.cumprod(row, out=row)
    return both[0], both[1]


class LineHashes:
    """Hashes of stretches of words in lines, from one running sum over all words.

    In scripts without spaces every character counts as a word.
    """

    def __init__(self, lines: list[str]):
        lines = [line if line.isascii() else _UNSPACED.sub(r" \g<0> ", line) for line in lines]
        words = split_words(pa.array(lines, pa.string()), SPACED)
        self.first, self.size, self.words = words.first[:-1], words.counts(), words.hashes
        self._powers, self._inverses = _powers(len(words.hashes))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * self._powers[:-1])])

    def _span(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (self._sums[high] - self._sums[low]) * self._inverses[low]

    def whole(self) -> np.ndarray:
        return mix(self._span(self.first, self.first + self.size) + self.size.astype(np.uint64))

    def profiles(self) -> np.ndarray:
        """How many words of each line fall into each cell."""
        cell = np.repeat(np.arange(len(self.size)), self.size) * CELLS + (self.words % np.uint64(CELLS)).astype(np.int64)
        counts = np.bincount(cell, minlength=len(self.size) * CELLS)
        return np.minimum(counts, 255).astype(np.uint8).reshape(-1, CELLS)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of which similar lines share one: (number of the line, key), in order and without repeats.

        The bound of a line's hashes is raised until more of its grams lie clear of each other
        than words may change; see the module's description.
        """
        owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        left = np.flatnonzero(self.size >= WORDS_PER_CHANGE)
        if not len(left):
            return owners[0], keys[0]
        at = np.arange(len(self.words) - GRAM + 1)
        grams = mix(self._span(at, at + GRAM))
        inside = at + GRAM <= np.repeat(self.first + self.size, self.size)[: len(at)]
        for bound in BOUNDS:
            taken = inside & (grams <= bound)
            before = np.zeros(len(self.words) + 1, np.int64)  # grams taken before each word
            np.cumsum(taken, out=before[1 : len(at) + 1])
            before[len(at) + 1 :] = before[len(at)]
            taken = np.flatnonzero(taken)
            first, size = self.first[left], self.size[left]
            enough = _clear_grams(first, size, before, before[taken + GRAM]) > size // WORDS_PER_CHANGE
            low, count = before[first[enough]], np.diff(before[np.stack([first, first + size])[:, enough]], axis=0)[0]
            own = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            owners.append(np.repeat(left[enough], count))
            keys.append(grams[taken[own]])
            left = left[~enough]
            if not len(left):
                break
        owner, key = np.concatenate(owners), np.concatenate(keys)
        order = np.lexsort((key, owner))
        owner, key = owner[order], key[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))  # words over and over give one gram many times
        return owner[new], key[new]


def _clear_grams(first: np.ndarray, size: np.ndarray, before: np.ndarray, following: np.ndarray) -> np.ndarray:
    """How many of the grams taken in each line have no word in common, counted in parts of the line.

    ``before`` counts the grams taken before each word, ``following`` those before the end of each gram.
    """
    parts = -(-size // PART_WORDS)
    starts = np.cumsum(parts) - parts
    line = np.repeat(np.arange(len(size)), parts)
    part = np.arange(len(line)) - starts[line]
    low, high = (first[line] + size[line] * n // parts[line] for n in (part, part + 1))
    at, stop = before[low], before[high - GRAM + 1]
    count, live = np.zeros(len(line), np.int64), np.flatnonzero(at < stop)
    at, stop = at[live], stop[live]
    while len(live):
        count[live] += 1
        at = following[at]
        more = at < stop
        live, at, stop = live[more], at[more], stop[more]
    return np.add.reduceat(count, starts)


def within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` changed, added or missing words turn ``a`` into ``b``."""
    goal = len(b) - len(a)
    if abs(goal) > most:
        return False
    if goal == 0 and np.count_nonzero(a != b) <= most:
        return True
    counts = [np.bincount(x.view(np.uint64) % np.uint64(BAG_CELLS), minlength=BAG_CELLS) for x in (a, b)]
    if np.maximum(counts[0] - counts[1], 0).sum() + max(goal, 0) > most:  # words that only one line has
        return False
    ends: dict[int, list[int]] = {}

    def advance(shift: int, at: int) -> int:
        """Where the words of ``a`` from ``at`` on stop being equal to those ``shift`` further in ``b``."""
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        if shift not in ends:
            ends[shift] = [*(np.flatnonzero(a[low:high] != b[low + shift : high + shift]) + low).tolist(), high]
        return ends[shift][bisect_left(ends[shift], min(max(at, low), high))]

    reached = {0: advance(0, 0)}
    for changes in range(1, most + 1):
        if reached.get(goal) == len(a):
            return True
        spare = most - changes
        shifts = range(max(-changes, goal - spare, -len(a)), min(changes, goal + spare, len(b)) + 1)
        reached = {
            d: advance(d, max(reached.get(d, -1) + 1, reached.get(d - 1, -1), reached.get(d + 1, -1) + 1)) for d in shifts
        }
    return reached.get(goal) == len(a)


def _apart(profiles: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each line: the least difference to every line, the changes allowed, and which can be similar."""
    profiles = profiles.astype(np.int16)
    for own, own_size in zip(profiles, size):
        most = np.minimum(size, own_size) // WORDS_PER_CHANGE
        apart = np.abs(profiles - own).sum(1)
        yield apart, most, (apart <= 2 * most) & (np.abs(size - own_size) <= most)


def _maybe_similar(rows: dict[str, np.ndarray]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells which lines at ``a`` can be similar to those at ``b``, by their lengths and profiles."""
    size, profiles = rows["n_words"], np.frombuffer(b"".join(rows["profile"]), np.uint8).reshape(-1, CELLS)

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        most = np.minimum(size[a], size[b]) // WORDS_PER_CHANGE
        near = np.abs(size[a] - size[b]) <= most
        one, other = profiles[a[near]], profiles[b[near]]
        near[near] = (np.maximum(one, other) - np.minimum(one, other)).sum(1) <= 2 * most[near]
        return near

    return test


def _repeats(rows: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """For each line, one earlier line that it is similar to, if there is any."""
    words, doc_id, line = rows["words"], rows["doc_id"], rows["line"]
    size = np.array([len(w) for w in words])
    profiles = np.stack([np.minimum(np.bincount(w.view(np.uint64) % np.uint64(CELLS), minlength=CELLS), 255) for w in words])
    for i, (apart, most, near) in enumerate(_apart(profiles, size)):
        near &= (doc_id < doc_id[i]) | ((doc_id == doc_id[i]) & (line < line[i]))
        others = np.flatnonzero(near)
        found = np.zeros(len(words), bool)
        for j in others[np.argsort(apart[others], kind="stable")]:
            if within(words[i], words[j], most[j]):
                found[j] = True
                break
        yield found


def lines_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of lines that share a key: ``grp, id`` from ``key, id`` in order of the keys.

    Most similar lines share many keys. A group is therefore named by the lines in it, so that equal
    groups become one; a group of more than ``BLOCK_KEYS`` rows is named by its key.
    """
    key, ids, large = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            key, ids = (np.concatenate([old, batch[name].to_numpy()]) for old, name in ((key, "key"), (ids, "id")))
        if not len(key):
            continue
        # The last key may go on in the next batch.
        end = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
        if len(key) - end > BLOCK_KEYS or key[-1] == large:
            end, large = len(key), key[-1]
        groups, members = _groups(key[:end], ids[:end], large)
        key, ids = key[end:], ids[end:]
        yield pa.record_batch({"grp": pa.array(groups), "id": pa.array(members)})


def _groups(key: np.ndarray, ids: np.ndarray, large: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The groups of two lines or more, and all rows of the key ``large``."""
    for _ in range(2):  # before and after repeated rows are taken out
        same = np.append(key[1:] == key[:-1], False)
        shared = same | np.roll(same, 1) | (key == large)
        key, ids = key[shared], ids[shared]
        order = np.lexsort((ids, key))
        key, ids = key[order], ids[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        key, ids = key[new], ids[new]
    if not len(key):
        return key, ids
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    names = mix(np.add.reduceat(mix(ids.view(np.uint64)), starts) + sizes.astype(np.uint64)).view(np.int64)
    return np.where(key == large, key, np.repeat(names, sizes)), ids


def repeated_lines(docs: DataFrame, work: Workspace) -> DataFrame:
    """Lines that an earlier line repeats: ``doc_id, line``; lines count from 0.

    Earlier means a smaller doc_id, then a smaller line number. What the earlier line's own fate
    is doesn't matter.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
        for batch in slices(batches):
            lines = [text.split("\n") for text in batch["text"].to_pylist()]
            numbers = np.concatenate([np.arange(len(x)) for x in lines])
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in lines])
            yield ids, numbers, [line for own in lines for line in own]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, lines in split(batches):
            hashes = LineHashes(lines)
            whole, (line, key) = hashes.whole(), hashes.keys()
            first = np.zeros(len(whole), bool)  # equal lines have equal keys
            first[np.unique(whole, return_index=True)[1]] = True
            line, key = line[first[line]], key[first[line]]
            ends = np.append(0, np.cumsum(np.bincount(line, minlength=len(whole))))
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key.view(np.int64)))
            rows = {"doc_id": pa.array(ids), "line": pa.array(numbers), "whole": pa.array(whole.view(np.int64)), "keys": keys}
            kept = pc.binary_length(pc.utf8_trim_whitespace(pa.array(lines, pa.string()))).to_numpy() > 0
            yield pa.record_batch(rows).filter(pa.array(kept))

    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    lines = work.keep(texts.mapInArrow(summarise, "doc_id long, line long, whole long, keys array<long>"), "lines")
    keys = lines.selectExpr("explode(keys) AS key", "whole AS id").repartition("key").sortWithinPartitions("key")
    lines = lines.drop("keys")
    firsts = work.keep(
        lines.groupBy("whole").agg(F.min(F.struct("doc_id", "line")).alias("place")).selectExpr("whole AS id", "place"), "firsts"
    )
    candidates = work.keep(keys.mapInArrow(lines_by_key, "grp long, id long").distinct(), "candidates")
    places = candidates.select("id").distinct().join(firsts, "id").select("place.*")
    profiles = work.keep(_chosen(texts, places, "profile binary"), "profiles")
    profiled = candidates.join(profiles.dropDuplicates(["id"]), "id").selectExpr("*", "1L AS copies", "1L AS weight")
    close = link_groups(profiled, _maybe_similar, BLOCK_LINES, by_pairs=True)
    groups = work.keep(
        connected_components(close.selectExpr("root AS a", "id AS b"), work, "groups").selectExpr("component AS grp", "node AS id"), "members"
    )
    groups = groups.join(firsts, "id").select("grp", "id", "place.*")
    words = _chosen(texts, groups.select("doc_id", "line"), "words array<long>").dropDuplicates(["id"])
    members = groups.join(words, "id").selectExpr("*", "1L AS copies", "n_words AS weight")
    changed = link_groups(members, _repeats, BLOCK_WORDS).selectExpr("id AS whole", "true AS changed").distinct()
    return (
        lines.join(firsts.withColumnRenamed("id", "whole"), "whole").join(changed, "whole", "left")
        .filter("changed OR place <> struct(doc_id, line)").select("doc_id", "line")
    )


def _by_document(places: DataFrame) -> DataFrame:
    """The lines of each document in a list, marked for broadcast if they are few."""
    lists = places.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return F.broadcast(lists) if places.count() <= MAX_BROADCAST_LINES else lists


def _chosen(texts: DataFrame, places: DataFrame, column: str) -> DataFrame:
    """The lines at ``places``: ``id, n_words`` and their ``profile`` or ``words``."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = []
            for text, chosen in zip(batch["text"].to_pylist(), batch["lines"].to_pylist()):
                own = text.split("\n")
                lines += [own[i] for i in chosen if i < len(own)]
            hashes = LineHashes(lines)
            if column.startswith("profile"):
                values = pa.array([p.tobytes() for p in hashes.profiles()], pa.binary())
            else:
                first = pa.array(np.append(hashes.first, len(hashes.words)), pa.int32())
                values = pa.ListArray.from_arrays(first, pa.array(hashes.words.view(np.int64)))
            whole = pa.array(hashes.whole().view(np.int64))
            yield pa.record_batch({"id": whole, "n_words": pa.array(hashes.size), column.split()[0]: values})

    rows = texts.join(_by_document(places), "doc_id").select("text", "lines")
    return rows.mapInArrow(expand, f"id long, n_words long, {column}")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with repeated lines taken out of ``text``, and ``n_lines_removed``.

    Takes ``doc_id long, text string`` and keeps all other columns. Of lines that are equal or
    differ in at most one of ``WORDS_PER_CHANGE`` words of the shorter (changed, added or missing;
    words are split at white space, or are single characters in scripts without spaces, and A-Z
    equals a-z) the earliest stays. Blank lines always stay. Null texts stay null, and texts in rows
    without a doc_id stay as they are. Rows with equal doc_id count as one document.
    """
    docs = docs.drop("n_lines_removed")
    with Workspace(docs.sparkSession, "repeated-lines") as work:
        places = stored(repeated_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), work), "repeated-lines")
    removed = _by_document(places).withColumnsRenamed({"doc_id": "__id", "lines": "__lines"})
    kept = "array_join(filter(split(text, '\\n', -1), (line, i) -> NOT array_contains(__lines, CAST(i AS LONG))), '\\n')"
    return docs.join(removed, F.col("doc_id") == F.col("__id"), "left").withColumns({
        "text": F.expr(f"IF(__lines IS NULL, text, {kept})"), "n_lines_removed": F.expr("IF(__lines IS NULL, 0, size(__lines))"),
    }).drop("__id", "__lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines_removed")
