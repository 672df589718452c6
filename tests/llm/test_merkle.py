import random
from hashlib import sha256

from dockflow.llm.merkle import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, now string, node string, tree int, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def prove(leaves):
    """The root of a tree in memory, and each leaf's siblings before and after it by level."""
    nodes, proofs = [(own, [i]) for i, own in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        nodes = [(digest(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def expected(rows):
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] or -1, leaf(row, row[4]))) for lang in langs]
    trees = [prove([leaf(row, row[4]) for row in group]) for group in groups]
    root, upper = prove([subroot for subroot, _ in trees])
    for group, (subroot, proofs), above in zip(groups, trees, upper):
        for row, proof in zip(group, proofs):
            folded = leaf(row, row[5])
            for before, after in proof + above:
                folded = digest(before, folded, after)
            siblings = digest(*(a + b for a, b in proof + above))
            yield row[0], leaf(row, row[4]), subroot, root, siblings, folded, folded == root


def check(spark, rows):
    found = verify_documents(spark.createDataFrame([(*row, "x", 1, None) for row in rows], SCHEMA), "now").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))


def test_proofs_equal_those_of_trees_in_memory(spark):
    # One language holds most rows; the others have one row, eight, nine, or no name.
    rng, langs = random.Random(2), ["en"] * 700 + ["de"] + ["fr"] * 8 + ["é"] * 9 + [None] * 3 + [f"l{i}" for i in range(8)]
    rows = []
    for i, lang in enumerate(langs):
        text = rng.choice([None, "", "Grüße", "Same", "long " * 5000])
        rows.append((i * 3, rng.choice([None, "web"]), lang, None if text is None else len(text), text, rng.choice([text, "other"])))
    rng.shuffle(rows)
    check(spark, rows)


def test_repeated_rows_and_missing_ids_are_leaves_too(spark):
    row = (5, "web", "en", 1, "a", "a")
    check(spark, [row] * 3 + [(None, None, None, None, None, None), (6, *row[1:])])


def test_a_single_row_is_its_own_root_and_no_row_has_none(spark):
    check(spark, [(5, "web", "en", 1, "a", "a")])
    assert verify_documents(spark.createDataFrame([], SCHEMA), "now").collect() == []
