"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per partition (here: per language); the roots of these trees are
the leaves of one more tree. Every level is a table with a row per parent, whose children are spread
into columns by conditional aggregates. All columns together hash to the parent; all but a child's own
are its siblings, from which anyone can compute the root again and so check a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.store import Workspace, stored

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(columns: dict[str, str]) -> str:
    """SQL of a row's digest: each value with its length in bytes before it, or ``-`` for null.

    ``columns`` maps the field names to SQL expressions.
    """
    parts = (f"coalesce(concat(octet_length(CAST({c} AS STRING)), ':', CAST({c} AS STRING)), '-')" for c in columns.values())
    return f"sha2(concat({', '.join(parts)}), 256)"


def numbered(rows: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 as ``node``, in ``order``; ``size`` counts the tree's rows.

    Rows are sorted across all tasks, so a tree of any size is spread over many of them.
    """
    placed = work.keep(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}),
        f"{name}-placed",
    )
    # One row per task and tree in it.
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first")).selectExpr(
        "tree", "part", "sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows - first AS shift",
        "sum(rows) OVER (PARTITION BY tree) AS size",
    )
    return placed.join(parts, ["tree", "part"]).withColumn("node", F.expr("place + shift")).drop("part", "place", "shift")


def _levels(leaves: DataFrame, work: Workspace, name: str) -> list[DataFrame]:
    """The levels of all trees, each node with the columns of its children; the leaves come first."""
    levels, nodes = [leaves], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slots = [F.expr(f"max(CASE WHEN node % {FANOUT} = {i} THEN digest END)").alias(slot) for i, slot in enumerate(SLOTS)]
        parents = (
            nodes.filter("size > 1").groupBy("tree", F.expr(f"node DIV {FANOUT}").alias("node"))
            .agg(F.expr(f"ceil(max(size) / {FANOUT})").alias("size"), *slots)
            .withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256))
        )
        nodes = work.keep(parents, f"{name}-{len(levels)}")
        levels.append(nodes)
        largest = -(-largest // FANOUT)
    return levels


def _with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``: what stands before and after their own digest, level by level.

    ``above (tree, proof, ...)`` continues the proof beyond the top of each tree; its further columns
    are handed to the leaves.
    """
    own = f"node % {FANOUT}"
    before = ", ".join(f"IF({own} > {i}, {slot}, NULL)" for i, slot in enumerate(SLOTS))
    after = ", ".join(f"IF({own} < {i}, {slot}, NULL)" for i, slot in enumerate(SLOTS))
    handed = [c for c in above.columns if c not in ("tree", "proof")]
    parents = None
    for level in reversed(levels):
        own_columns = [c for c in level.columns if c not in SLOTS]
        nodes = level.filter("size = 1").join(above, "tree")
        if parents is not None:
            kept = [*own_columns, *(s for s in SLOTS if s in level.columns)]
            renamed = parents.select("tree", F.col("node").alias("parent"), *(F.col(s).alias(f"of_{s}") for s in SLOTS), "proof", *handed)
            siblings = f"named_struct('before', concat_ws('', {before}), 'after', concat_ws('', {after}))".replace("slot_", "of_slot_")
            below = level.filter("size > 1").withColumn("parent", F.expr(f"node DIV {FANOUT}")).join(renamed, ["tree", "parent"])
            nodes = nodes.unionByName(below.select(*kept, F.expr(f"concat(array({siblings}), proof)").alias("proof"), *handed))
        parents = nodes
    return parents


def folded(digest: str) -> str:
    """SQL of the root that ``digest`` and the leaf's ``proof`` lead to."""
    return f"aggregate(proof, {digest}, (own, level) -> sha2(concat(level.before, own, level.after), 256))"


def prove_leaves(leaves: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """Build the manifest of ``leaves (tree, digest, ...)`` and prove every leaf.

    Leaves of a tree are taken in ``order``, trees by name. Adds ``subroot`` (the tree's root),
    ``root`` and ``proof``: for each level the digests ``before`` and ``after`` the own one, joined.
    """
    trees = _levels(numbered(leaves, order, work, "leaves"), work, "tree")
    tops = [level.filter("size = 1").select("tree", "digest") for level in trees]
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.unionByName(top)
    roots = roots.selectExpr("'' AS tree", "tree AS name", "digest")
    top_levels = _levels(numbered(roots, ["name"], work, "roots"), work, "top")
    root = top_levels[-1].selectExpr("tree", "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>) AS proof", "digest AS root")
    above = _with_proofs(top_levels, root).selectExpr("name AS tree", "digest AS subroot", "root", "proof")
    return _with_proofs(trees, work.keep(above, "above"))


def verify_documents(docs: DataFrame, present_text: str) -> DataFrame:
    """Prove every document and check the text in the column ``present_text`` against the manifest.

    Columns ``doc_id, leaf, subroot, root, proof_sha256`` describe the manifest of ``docs`` as first stored;
    ``folded_root`` is computed from the present text and the proof, and ``verified`` says whether it
    is the root. Documents form one tree per ``lang``, in order of ``doc_id``; a null ``lang`` is a tree of
    its own before all others. Rows with equal ids are ordered by their digests. An empty table
    gives no rows.
    """
    with Workspace(docs.sparkSession, "manifest") as work:
        given = {name: name for name in FIELDS}
        leaves = work.keep(docs.selectExpr(
            "doc_id", "IF(lang IS NULL, '', concat('=', lang)) AS tree", f"{leaf_digest(given)} AS digest",
            f"{leaf_digest(given | {'text': present_text})} AS present",
        ), "digests")
        proved = prove_leaves(leaves, ["doc_id", "digest"], work)
        return stored(proved.selectExpr(
            "doc_id", "digest AS leaf", "subroot", "root", "sha2(array_join(transform(proof, level -> concat(level.before, level.after)), ''), 256) AS proof_sha256",
            f"{folded('present')} AS folded_root",
        ).withColumn("verified", F.expr("folded_root = root")), "manifest")
