"""Near-duplicate embeddings: vectors of one label with a high cosine similarity.

The signs of a vector's products with random hyperplanes form a short code, and similar vectors
often get equal codes. Several tables with hyperplanes of their own make it very likely that two
similar vectors share a code in one of them; vectors that do are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.blocks import link_groups
from dockflow.llm.components import connected_components
from dockflow.llm.store import Workspace, stored
from dockflow.tables import read_table

# Chance that the tables miss two vectors that are just similar enough to link.
MAX_MISS = 5e-4
# Vectors per code that the number of hyperplanes aims at, and vectors of one comparing task.
PER_CODE = 50
BLOCK_VECTORS = 4096


def table_shape(n_vectors: int, min_cosine: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables; both follow the number of vectors."""
    planes = min(30, max(6, math.ceil(math.log2(max(1, n_vectors) / PER_CODE))))
    same = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(MAX_MISS) / math.log(1 - same)) if same < 1 else 1


def sign_codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """One code per vector and table."""
    normals = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * planes))
    signs = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``min_cosine`` or more.

    Takes ``vec_id long, embedding array<float or double>, label``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable by links, itself included) and ``kept`` (true for
    the one vector of each component with that id). Vectors of different length don't link. A
    vector that is null, empty, all zero or has a null or non-finite component links with nothing,
    and neither does one without a label or id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)").filter(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    ).selectExpr("vec_id", "xxhash64(label, size(embedding)) AS kind", "xxhash64(label, embedding) AS low", "hash(embedding) AS high", "embedding")
    planes, tables = table_shape(vectors.count(), min_cosine)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.diff(batch["embedding"].offsets.to_numpy())
            for size in np.unique(length):
                rows = batch.take(pa.array(np.flatnonzero(length == size)))
                values = rows["embedding"].flatten().to_numpy().reshape(-1, size)
                values = values / np.abs(values).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                found = sign_codes(unit, planes, tables)
                yield pa.record_batch({
                    **{name: rows[name] for name in ("id", "copies", "kind")},
                    "codes": pa.array(list(found), pa.list_(pa.int64())),
                    "unit": pa.array([u.tobytes() for u in unit], pa.binary()),
                })

    def similar(group: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        unit = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(group["unit"]), -1)
        # A pair is linked in the first table where its codes are equal, and only there.
        earlier = np.stack(group["codes"])[:, : group["number"][0]]
        for i in range(len(unit)):
            near = unit @ unit[i] >= min_cosine
            if near.sum() > 1:
                near[near] = ~(earlier[near] == earlier[i]).any(1)
            yield near

    with Workspace(vectors.sparkSession, "near-vectors") as work:
        keys = work.keep(usable.select("vec_id", "low", "high"), "keys")
        # Equal vectors are one from here on, named by the smallest vec_id.
        firsts = work.keep(keys.groupBy("low", "high").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "firsts")
        coded = work.keep(
            usable.join(firsts.select("id", "copies"), F.col("vec_id") == F.col("id")).select("id", "copies", "kind", "embedding")
            .mapInArrow(codes, "id long, copies long, kind long, codes array<long>, unit binary"),
            "codes",
        )
        members = coded.selectExpr("*", "posexplode(codes) AS (number, code)").selectExpr(
            "xxhash64(kind, number, code) AS grp", "id", "copies", "1L AS weight", "number", "codes", "unit"
        )
        found = work.keep(link_groups(members, similar, BLOCK_VECTORS), "found")
        components = connected_components(found.selectExpr("root AS a", "id AS b"), work, "components")
        counts = found.groupBy("id").agg(F.sum("n_links").alias("others"))
        linked = (
            firsts.join(components, firsts.id == components.node, "left").join(counts, "id", "left")
            .filter("copies > 1 OR others > 0")
            .selectExpr("low", "high", "coalesce(component, id) AS component", "copies - 1 + coalesce(others, 0L) AS n_links")
        )
        by_id = keys.join(linked, ["low", "high"]).select("vec_id", "component", "n_links").dropDuplicates(["vec_id"])
        result = vectors.select("vec_id").join(by_id, "vec_id", "left").selectExpr(
            "vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component, vec_id) AS component_id"
        )
        return stored(result.withColumn("kept", F.expr("coalesce(vec_id = component_id, true)")), "near-vectors")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings``."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
