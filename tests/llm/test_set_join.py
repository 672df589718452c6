import random
import re

import numpy as np
import pytest

from dockflow.llm import set_join
from dockflow.llm.set_join import shingle_components


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def expected(rows, width, percent):
    """Component and number of linked other texts by comparing all pairs."""
    sets = [shingles(text, width) for _, text in rows]
    component = {i: i for i, _ in rows}
    links = {i: 0 for i, _ in rows}
    for (i, _), a in zip(rows, sets):
        for (j, _), b in zip(rows, sets):
            if i != j and a and 100 * len(a & b) >= percent * len(a | b):
                links[i] += a != b
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(s), component[i], links[i]) for (i, _), s in zip(rows, sets)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_same_links_as_comparing_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "É", "é", "a\x00b  c"]
    for size in (4, 9, 15, 40, 120, 600):
        for _ in range(3):
            base = [f"w{rng.randrange(size * 3)}" for _ in range(size)]
            texts += [edited(rng, base, k) for k in (0, 0, 0, 1, 1, 2, 3, 5) if k < size]
    rows = list(enumerate(texts, start=5))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in shingle_components(docs, width, percent).collect()}
    assert found == expected(rows, width, percent)


def test_large_groups_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("dockflow.llm.set_join.BLOCK_SHINGLES", 1000)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, edited(rng, base, i % 4)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in shingle_components(docs, 3, 90).collect()}
    assert found == expected(rows, 3, 90)


def test_no_rows_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_components(none).collect() == []
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    found = shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in found) == [(0, 0, 0), (0, 0, 0), (1, 1, 0), (2, 1, 0)]


def test_profiles_keep_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in (1, 3, 15, 16, 200, 3000):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        kept = [base[: max(1, size - round(size * part))] for part in (0, 0.1, 0.2, 0.5)]
        sets = [*kept, np.concatenate([base, rng.integers(0, 2**63, size // 4, dtype=np.uint64)])]
        profiles, sizes = list(map(set_join.profile, sets)), np.array(list(map(len, sets)))
        for exact, possible in zip(set_join.similar(sets, 80), set_join.maybe_similar(profiles, sizes, 80)):
            assert possible[exact].all()
    unrelated = [rng.integers(0, 2**63, 400, dtype=np.uint64) for _ in range(2)]
    first = next(set_join.maybe_similar(list(map(set_join.profile, unrelated)), np.array([400, 400]), 80))
    assert first.tolist() == [True, False]
