"""Comparing all members of a group with each other without emitting pairs.

Groups are cut into blocks of bounded weight and every two blocks of a group meet in one task;
small groups share tasks. A task returns one row per linked member: how many others it links
with there and the smallest member it reaches, which is enough for counts and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Finds the links between members, given their columns: yields, member by member, a boolean
# array over all members.
Linker = Callable[[dict[str, np.ndarray]], Iterator[np.ndarray]]
# Given the members' columns, returns a function that tells which pairs are links from the places of their
# first and second members.
PairTest = Callable[[dict[str, np.ndarray]], Callable[[np.ndarray, np.ndarray], np.ndarray]]

RESULT = "id long, root long, n_links long"


def link_groups(members: DataFrame, linker: Linker | PairTest, block_weight: int, by_pairs: bool = False) -> DataFrame:
    """Link the members of each group; see the module's description.

    ``members`` has ``grp long, id long, copies long, weight long`` and the columns that
    ``linker`` needs. A link with a member counts ``copies``. The result has ``id, root,
    n_links``, possibly several rows per id, one from each pair of blocks. With ``by_pairs``, which
    suits very many small groups, ``linker`` is a ``PairTest`` that gets pairs of many groups at once.
    """
    sizes = members.groupBy("grp").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"), F.sum("weight").alias("load"), F.count("*").alias("rows")
    ).filter("rows > 1").drop("rows")
    bundles = sizes.filter("blocks = 1").agg(F.sum("load")).first()[0] or 0
    dealt = members.join(sizes.drop("load"), "grp").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumns({
        "task": F.expr(f"IF(blocks = 1, pmod(xxhash64(grp), {bundles // block_weight + 1}), grp)"),
        "low": F.expr("IF(blocks = 1, -1, least(block, other))"),
        "high": F.expr("IF(blocks = 1, -1, greatest(block, other))"),
    }).drop("other", "blocks", "weight")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        columns = {name: rows[name].to_numpy() for name in rows}
        order = np.argsort(columns["grp"], kind="stable")
        if by_pairs:
            found = _link_pairs({name: c[order] for name, c in columns.items()}, linker)
            return pd.DataFrame(dict(zip(("id", "root", "n_links"), found)))
        edges = np.flatnonzero(np.diff(columns["grp"][order])) + 1
        found = [_link_one({name: c[own] for name, c in columns.items()}, linker) for own in np.split(order, edges)]
        return pd.DataFrame(dict(zip(("id", "root", "n_links"), map(np.concatenate, zip(*found)))))

    return dealt.groupBy("task", "low", "high").applyInPandas(link, RESULT)


def _link_pairs(rows: dict[str, np.ndarray], linker: PairTest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link the members of all groups in ``rows``, which are in order of their groups."""
    ids, copies, block, grp = rows["id"], rows["copies"], rows["block"], rows["grp"]
    linked, two_blocks = linker(rows), rows["low"][0] != rows["high"][0]
    label, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    ends, a, step = np.searchsorted(grp, grp, "right"), np.arange(len(ids)), 0
    while len(a):
        step += 1
        a = a[a + step < ends[a]]
        pairs = a[block[a] != block[a + step]] if two_blocks else a
        low = pairs[linked(pairs, pairs + step)]
        high = low + step
        count[low] += copies[high]  # no member is twice in low or in high
        count[high] += copies[low]
        while (apart := label[low] != label[high]).any():
            low, high = low[apart], high[apart]
            joined = np.arange(len(ids))
            np.minimum.at(joined, np.maximum(label[low], label[high]), np.minimum(label[low], label[high]))
            while (joined != joined[joined]).any():
                joined = joined[joined]
            label = joined[label]
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    some = count > 0
    return ids[some], lowest[label][some], count[some]


def _link_one(group: dict[str, np.ndarray], linker: Linker) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies, block = group["id"], group["copies"], group["block"]
    two_blocks = group["low"][0] != group["high"][0]
    label, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for i, near in enumerate(linker(group)):
        near[i] = False
        if two_blocks:  # pairs within a block are found where the block meets itself
            near &= block != block[i]
        if near.any():
            count[i] = copies[near].sum()
            near[i] = True
            joined = np.unique(label[near])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    linked = count > 0
    return ids[linked], lowest[label][linked], count[linked]
