import random

import numpy as np
import pyarrow as pa

from dockflow.llm.blocks import _link_one, _link_pairs
from dockflow.llm.lines import WORDS_PER_CHANGE, LineHashes, drop_repeated_lines, lines_by_key, within


def distance(a, b):
    """Changed, added or missing words between two word lists, from the full table of prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar(a, b):
    most = min(len(a), len(b)) // WORDS_PER_CHANGE
    if max(len(a), len(b)) > 10_000:  # in these tests such lines are one word over and over
        return abs(len(a) - len(b)) <= most
    return abs(len(a) - len(b)) <= most and distance(a, b) <= most


def expected(docs):
    earlier, result = [], {}
    for doc_id, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            repeated = bool(words) and any(
                words == old or similar(words, old) for old in earlier
            )
            earlier.append(words)
            if not repeated:
                kept.append(line)
        result[doc_id] = None if text is None else "\n".join(kept)
    return result


def test_same_lines_as_comparing_all_pairs(spark):
    rng = random.Random(8)
    words = lambda n: [rng.choice(["a", "b", "c", "dd"]) for _ in range(n)]
    pool = [words(n) for n in (1, 3, 4, 5, 9, 10, 10, 11, 12, 13, 20, 21, 33, 40, 95)]

    def line():
        own = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 1, 2, len(own) // 10, len(own) // 8])):
            at = rng.randrange(len(own) + 1)
            own[at : at + rng.randrange(2)] = words(rng.randrange(2))
        return rng.choice([" ", "  "]).join(own).upper() if rng.random() < 0.3 else " ".join(own)

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 7)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, docs[3][1]), (104, "long " * 50_000), (105, "long " * 50_001)]
    rows = [(*d, "x", 1) for d in docs]
    rng.shuffle(rows)
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines_removed int")).collect()
    assert {r.doc_id: r.text for r in found} == expected(docs)
    assert len(found) == len(rows) and all(r.line == "x" for r in found)


def test_no_rows_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(none).collect() == []
    found = drop_repeated_lines(spark.createDataFrame([(None, "a b c d"), (None, "a b c d")], none.schema)).collect()
    assert [r.text for r in found] == ["a b c d"] * 2


def test_long_lines_may_differ_in_more_words(spark):
    words = [f"w{i}" for i in range(60)]
    other = ["new", *words[:20], "x", *words[21:40], *words[41:]]
    far = [w + "x" * (i % 8 == 0) for i, w in enumerate(words)]
    docs = [(1, " ".join(words)), (2, " ".join(other)), (3, " ".join(far))]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_lines_removed for r in found} == {1: 0, 2: 1, 3: 0}


def test_pairs_at_once_are_linked_like_members_one_by_one():
    rng = np.random.default_rng(3)
    for high in (-1, 1):  # small groups together, and two blocks of a group
        n = 60
        rows = {"id": rng.permutation(n), "copies": rng.integers(1, 4, n), "value": rng.integers(0, 300, n), "grp": np.zeros(n, np.int64)}
        rows |= {"block": rng.integers(0, 2, n) if high > 0 else np.zeros(n, np.int64), "low": np.full(n, min(high, 0)), "high": np.full(n, high)}
        if high < 0:
            rows["grp"] = np.sort(rng.integers(0, 9, n))
        groups = [{name: c[rows["grp"] == g] for name, c in rows.items()} for g in np.unique(rows["grp"])]
        single = [_link_one(own, lambda x: (np.abs(x["value"] - v) < 9 for v in x["value"])) for own in groups]
        expected = zip(*map(np.concatenate, zip(*single)))
        found = zip(*_link_pairs(rows, lambda x: lambda a, b: np.abs(x["value"][a] - x["value"][b]) < 9))
        assert sorted(found) == sorted(expected)


def test_edit_distance_bound():
    rng = random.Random(4)
    for _ in range(3000):
        a, b = (np.array([rng.randrange(3) for _ in range(rng.randrange(12))], np.int64) for _ in range(2))
        most = rng.randrange(8)
        assert within(a, b, most) == (distance(a.tolist(), b.tolist()) <= most)


def test_similar_lines_share_one_of_few_keys():
    rng = random.Random(9)
    pairs, n_words = [], 0
    for n in [*range(10, 60), *rng.choices(range(60, 400), k=50)] * 4:
        line = [f"w{rng.randrange(5000)}" for _ in range(n)]
        other = list(line)
        for _ in range(n // WORDS_PER_CHANGE):
            at = rng.randrange(len(other))
            other[at : at + rng.randrange(2)] = ["new"] * rng.randrange(2)
        if len(other) // WORDS_PER_CHANGE < n // WORDS_PER_CHANGE:  # fewer words may change in the shorter line
            other = line[1:] if n % WORDS_PER_CHANGE else [*line, "new"]
        pairs += [" ".join(line), " ".join(other)]
        n_words += len(line) + len(other)
    line, key = LineHashes(pairs).keys()
    keys = [set(key[line == i].tolist()) for i in range(len(pairs))]
    assert all(a & b for a, b in zip(keys[::2], keys[1::2]))
    assert len(key) < 0.3 * n_words
    assert len(LineHashes(["over and " * 500]).keys()[1]) <= 2


def test_short_lines_and_scripts_without_spaces(spark):
    chinese = "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed\u6563\u6b65"
    thai = "\u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35"
    docs = [(1, f"Menu\n\n{chinese}\n{thai}\n\u3000"), (2, f"menu\n\n{chinese[:5]}\u574f{chinese[6:]}\n{thai}\n\u3000\n{chinese[:6]}")]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: docs[0][1], 2: f"\n\u3000\n{chinese[:6]}"}


def test_lines_are_grouped_by_shared_keys(monkeypatch):
    rng = random.Random(5)
    rows = sorted((rng.randrange(40), rng.randrange(12)) for _ in range(90)) + [(50, i % 30) for i in range(60)] + [(60, 1), (60, 1)]
    lines = {key: frozenset(i for k, i in rows if k == key) for key, _ in rows}
    shared = {own for own in lines.values() if len(own) > 1}
    for size in (3, 7, 1000):
        for most in (20, 1000):
            monkeypatch.setattr("dockflow.llm.lines.BLOCK_KEYS", most)
            cuts = [rows[i : i + size] for i in range(0, len(rows), size)]
            batches = [pa.record_batch({"key": [k for k, _ in cut], "id": [i for _, i in cut]}) for cut in cuts]
            groups = {}
            for batch in lines_by_key(iter(batches)):
                for row in batch.to_pylist():
                    groups.setdefault(row["grp"], set()).add(row["id"])
            assert set(map(frozenset, groups.values())) == shared
            assert len(groups) == len(shared)
    assert list(lines_by_key(iter([]))) == []
