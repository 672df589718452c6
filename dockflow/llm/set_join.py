"""Linking documents whose sets of word shingles have a high Jaccard similarity.

Two sets with similarity t or more differ in few elements: in at most ``H`` for sizes in one
band. Hashing cuts the universe of elements into segments. If the sets differ in at most ``H``
elements and the segments together tolerate more than that, some segment agrees closely enough
by the pigeonhole principle: it is equal in both sets, or, where it was given a neighbourhood,
differs by one element. Documents are therefore indexed by the content of each segment, and by
that content with one element deleted where this costs fewer entries.

Documents that share an entry are candidates. Long passages common to many documents join far more
of them than are similar, so candidates are first compared by short profiles: counts of the elements
in each of some cells. Two sets differ in at least as many elements as their counts do, so no similar
pair is lost. The groups that remain connected are compared exactly.

Segments that hold almost nothing of a set agree for unrelated documents too, so they are not
indexed. Each band has spare segments to make up for this, and the few documents with more
weak segments than spares are indexed again under another hashing, the last time in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.blocks import link_groups
from dockflow.llm.components import connected_components
from dockflow.llm.store import Workspace, stored
from dockflow.llm.words import mix, shingle_sets, slices, split_words
from dockflow.tables import read_table

# Hashings tried in turn for sets with many weak segments.
HASHINGS = 4
# Shingles that one comparing task holds.
BLOCK_SHINGLES = 1_500_000
# Profile cells that one comparing task holds.
BLOCK_CELLS = 4_000_000
# Documents looked up by a broadcast of their ids; beyond it the texts are joined by shuffle.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Plan:
    """How sets of one size band are indexed."""

    segments: int
    deletions: int  # the first segments, indexed with one-deletion neighbourhoods
    spare: int  # tolerated differences above the bound, lost to weak segments
    content: int  # elements that a segment must hold to be indexed


def band_edge(band: int, percent: int) -> int:
    """The smallest set size of a band; a band spans one or two steps of the similarity bound."""
    return _edges(band, percent)[band]


@lru_cache(maxsize=64)
def _edges(upto: int, percent: int) -> list[int]:
    edges, step = [1], percent if percent < 85 else percent * percent / 100
    while len(edges) <= upto:
        edges.append(max(edges[-1] + 1, int(edges[-1] * 100 / step)))
    return edges


@lru_cache(maxsize=None)
def bands(size: int, percent: int) -> range:
    """Bands of the sizes that a set of ``size`` elements meets as the larger or equal one."""
    edges = _edges(64 * (1 + size.bit_length()), percent)
    smallest = -(-size * percent // 100)
    return range(int(np.searchsorted(edges, smallest, "right")) - 1, int(np.searchsorted(edges, size, "right")))


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int) -> Plan | None:
    """The cheapest plan for a band, or None where similar sets must be equal.

    The cost is the expected number of index entries. A segment that must be equal takes one
    entry and tolerates no difference; one with a neighbourhood takes an entry more than it has
    elements and tolerates one.
    """
    low, high = band_edge(band, percent), band_edge(band + 1, percent) - 1
    bound = high * (100 - percent) // percent
    if bound == 0:
        return None
    for content in (2, 1):
        plans = []
        for deletions in range(bound // 2 + 2 if bound < 40 else 1):
            for spare in range(bound + 1):
                equal = bound + 1 + spare - 2 * deletions
                if equal < 0 or equal + deletions == 0:
                    continue
                segments = equal + deletions
                weak = equal * _at_most(content - 1, low, segments) + 2 * deletions * _at_most(content, low, segments)
                if spare >= weak + 2.5 * math.sqrt(weak) - 0.3:
                    plans.append((equal + deletions * (1 + high / segments), segments, deletions, spare))
                    break
        if plans:
            return Plan(*min(plans)[1:], content)
    return Plan(bound + 1, 0, 0, 1)


def _at_most(k: int, elements: int, segments: int) -> float:
    """Probability that a segment gets at most ``k`` of the elements."""
    p = 1 / segments
    return sum(math.comb(elements, i) * p**i * (1 - p) ** (elements - i) for i in range(min(k, elements) + 1))


def index_entries(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of every set: (number of the set, hashed entry)."""
    by_band: dict[int, list[int]] = {}
    for i, elements in enumerate(sets):
        for band in bands(len(elements), percent) if len(elements) else ():
            by_band.setdefault(band, []).append(i)
    owners, entries = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for band, numbers in by_band.items():
        plan, numbers = band_plan(band, percent), np.array(numbers)
        for hashing in range(HASHINGS if plan else 0):
            owner, entry, uncovered = _entries([sets[i] for i in numbers], plan, band, hashing)
            owners.append(numbers[owner])
            entries.append(entry)
            numbers = numbers[uncovered]
            if not len(numbers):
                break
    return np.concatenate(owners), np.concatenate(entries)


def _entries(sets: list[np.ndarray], plan: Plan, band: int, hashing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries under one hashing, and which sets have more weak segments than spares."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    scrambled = mix(elements + np.uint64(hashing + 1))
    segment = (scrambled >> np.uint64(32)).astype(np.int64) * plan.segments >> 32
    cell = owner * plan.segments + segment
    value = mix(scrambled)
    content, size = np.zeros(len(sets) * plan.segments, np.uint64), np.bincount(cell, minlength=len(sets) * plan.segments)
    np.add.at(content, cell, value)
    least = 0 if hashing == HASHINGS - 1 else plan.content
    place = np.tile(np.arange(plan.segments), len(sets))
    salt = np.uint64((band * HASHINGS + hashing) << 32)

    def entry(content, size, place):
        return mix(content ^ mix(salt + place.astype(np.uint64)) ^ (size.astype(np.uint64) << np.uint64(48)))

    full = np.flatnonzero(size >= least)
    owners, entries = [full // plan.segments], [entry(content[full], size[full], place[full])]
    if plan.deletions:
        cut = (segment < plan.deletions) & (size[cell] > least)
        owners.append(owner[cut])
        entries.append(entry(content[cell[cut]] - value[cut], size[cell[cut]] - 1, segment[cut]))
    by_set = size.reshape(len(sets), -1)
    weak = 2 * (by_set[:, : plan.deletions] <= plan.content).sum(1) + (by_set[:, plan.deletions :] < plan.content).sum(1)
    return np.concatenate(owners), np.concatenate(entries), weak > plan.spare


def similar(sets: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each set, which sets have a Jaccard similarity of ``percent`` or more with it.

    Elements that most sets hold count by their absence. Differences between two sets stay the
    same under this, and sets that are mostly equal become short.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), size)
    _, element, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    element = element.astype(np.int32)
    common = np.flatnonzero(2 * frequency > len(sets))
    absent = np.ones((len(sets), len(common)), bool)
    rank = np.full(len(frequency), -1)
    rank[common] = np.arange(len(common))
    is_common = rank[element] >= 0
    absent[owner[is_common], rank[element[is_common]]] = False
    missing_owner, missing = np.nonzero(absent)
    owner = np.concatenate([owner[~is_common], missing_owner.astype(np.int32)])
    element = np.concatenate([element[~is_common], common[missing].astype(np.int32)])
    del absent, is_common, missing_owner, missing  # a block's arrays are large and the loop below is long
    by_element = np.argsort(element, kind="stable")
    holders = owner[by_element]
    begin = np.searchsorted(element[by_element], np.arange(len(frequency) + 1))
    by_owner = np.argsort(owner, kind="stable")
    element = element[by_owner]
    first = np.searchsorted(owner[by_owner], np.arange(len(sets) + 1))
    short = np.diff(first)
    del owner, by_element, by_owner
    for i in range(len(sets)):
        own = element[first[i] : first[i + 1]]
        low, many = begin[own], begin[own + 1] - begin[own]
        flat = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(holders[flat], minlength=len(sets))
        apart = short + short[i] - 2 * shared
        yield 100 * (size + size[i] - apart) >= percent * (size + size[i] + apart)


def profile(elements: np.ndarray) -> bytes:
    """How many of the elements fall into each cell, with two to four elements per cell on average.

    The number of cells is a power of two, so that a longer profile can be folded to a shorter one.
    """
    cells = 1 << (len(elements) // 4).bit_length()
    places = (mix(elements) & np.uint64(cells - 1)).astype(np.int64)
    return np.minimum(np.bincount(places, minlength=cells), 255).astype(np.uint8).tobytes()


def maybe_similar(profiles: list[bytes], size: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """For each set, which sets can be similar to it as far as their profiles tell."""
    cells = min(map(len, profiles))
    counts = np.stack([np.frombuffer(p, np.uint8).reshape(-1, cells).sum(0, dtype=np.int32) for p in profiles])
    for own, own_size in zip(counts, size):
        apart = np.abs(counts - own).sum(1)
        yield 100 * (size + own_size - apart) >= percent * (size + own_size + apart)


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of ``width``-word shingles.

    Two documents link when the Jaccard similarity of their sets is ``percent`` / 100 or more.
    Takes ``doc_id long, text string``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id reachable by
    links, itself included) and ``n_links`` (documents with another text linked directly). A text
    of fewer words than a shingle has its whole word sequence as the only element; null, empty
    and blank texts have no element and link with nothing. A row without a doc_id links with
    nothing either and has a null component_id.
    """
    spark = docs.sparkSession

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(split_words(batch["text"]), width)
            owner, entry = index_entries(sets, percent)
            order = np.argsort(owner, kind="stable")
            first = np.searchsorted(owner[order], np.arange(len(sets) + 1))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "low": pa.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                "high": pa.array([int(mix(s ^ np.uint64(1)).sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                "profile": pa.array(list(map(profile, sets)), pa.binary()),
                "entries": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(entry[order]).view(pa.int64())),
            })

    with Workspace(spark, "shingle-join") as work:
        sketches = work.keep(
            docs.select("doc_id", "text").mapInArrow(
                sketch, "doc_id long, n_shingles long, low long, high long, profile binary, entries array<long>"
            ),
            "sketches",
        )
        known = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        # Documents with equal sets are one text from here on, named by its smallest doc_id.
        texts = work.keep(
            known.groupBy("low", "high").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.max("n_shingles").alias("weight")),
            "texts",
        )
        firsts = _few(texts.select("id"))
        entries = (
            known.join(firsts, known.doc_id == firsts.id, "left_semi")
            .selectExpr("doc_id AS node", "explode(entries) AS entry")
            .repartition("entry")
        )
        # Entries shared by the same documents are one; most similar pairs share many.
        shared = (
            entries.groupBy("entry")
            .agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("mark"))
            .filter("a < b").groupBy("a", "b", "n", "mark").agg(F.min("entry").alias("entry"))
        )
        candidates = work.keep(entries.join(shared.select("entry"), "entry").selectExpr("entry AS grp", "node AS id").distinct(), "candidates")
        profiles = sketches.selectExpr("doc_id AS id", "n_shingles", "profile", "1L AS copies", "CAST(length(profile) AS LONG) AS weight")
        close = link_groups(
            candidates.join(profiles, "id"), lambda rows: maybe_similar(rows["profile"], rows["n_shingles"], percent), BLOCK_CELLS
        )
        groups = connected_components(close.selectExpr("root AS a", "id AS b"), work, "groups")
        members = work.keep(
            texts.join(groups, texts.id == groups.node).selectExpr("component AS grp", "id", "copies", "weight"), "members"
        )
        found = work.keep(
            link_groups(_with_shingles(docs, members, width), lambda rows: similar(list(map(_set, rows["shingles"])), percent), BLOCK_SHINGLES),
            "found",
        )
        components = connected_components(found.selectExpr("root AS a", "id AS b"), work, "components")
        counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        classes = texts.join(components, texts.id == components.node, "left").join(counts, "id", "left").selectExpr(
            "low", "high", "coalesce(component, id) AS component_id", "coalesce(n_links, 0L) AS n_links"
        )
        linked = classes.join(
            texts.filter("copies > 1").select("low", "high").withColumn("repeated", F.lit(True)), ["low", "high"], "left"
        ).filter("repeated OR n_links > 0").drop("repeated")
        result = sketches.drop("entries", "profile").join(linked, ["low", "high"], "left")
        return stored(
            result.selectExpr(
                "doc_id", "n_shingles",
                "IF(n_shingles > 0 AND doc_id IS NOT NULL, coalesce(component_id, doc_id), doc_id) AS component_id",
                "IF(doc_id IS NULL, 0L, coalesce(n_links, 0L)) AS n_links",
            ),
            "shingle-components",
        )


def _set(shingles: np.ndarray) -> np.ndarray:
    return np.asarray(shingles, np.int64).view(np.uint64)


def _few(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if they are few; otherwise Spark joins them by shuffle."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _with_shingles(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the texts that need comparing, taken from the documents again."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shingle_sets(split_words(batch["text"]), width)
            values = pa.array(np.concatenate(found)).view(pa.int64())
            first = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in found])]), pa.int32())
            columns = {c: batch[c] for c in ("grp", "id", "copies", "weight")}
            yield pa.record_batch(columns | {"shingles": pa.ListArray.from_arrays(first, values)})

    return docs.selectExpr("doc_id AS id", "text").join(_few(members), "id").mapInArrow(
        sets, "grp long, id long, copies long, weight long, shingles array<long>"
    )


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets of similarity 0.9 or more."""
    return shingle_components(read_table(spark, data_dir, "documents"), width=3, percent=90)
