import hashlib
import random
import re

import pytest

from dockflow.llm import benchmark_search
from dockflow.llm.benchmark_search import find_benchmark_items


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("pass_bytes", [32_000_000, 300])
def test_same_words_as_comparing_every_place(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(benchmark_search, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(benchmark_search, "STRIDE", 8)
    rng = random.Random(4)
    draw = lambda n: [rng.choice("ab c-d é Ée F9 g".split()) for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate((1, 3, 4, 5, 9, 12, 30, 30))] + [(98, None), (99, "..."), (5, "repeated item id zz")]
    texts = [None, "", "!", "é", "A" * 3_000_000] + [" ".join(draw(n) + items[n % 8][1].upper().split() + draw(3)) for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for row in find_benchmark_items(docs, benchmark, window=4).collect():
        hit = {i for s in row.spans for i in range(s.start, s.end)}
        assert (row.n_words, hit, row["items"]) == expected(texts[row.doc_id], items, 4)


@pytest.mark.parametrize("pass_bytes", [4_000_000, 3])
def test_rows_without_an_id_of_their_own_keep_their_results(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(benchmark_search, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(None, "a b"), (None, "c d e"), (7, "a b"), (7, "a b"), (7, "x")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", "a b"), ("j", "d e"), ("k", "b")], "item_id string, text string")
    found = sorted(repr((r.doc_id, r.n_words, r["items"])) for r in find_benchmark_items(docs, benchmark).collect())
    assert found == sorted(map(repr, [(None, 2, ["i", "k"]), (None, 3, ["j"]), (7, 2, ["i", "k"]), (7, 2, ["i", "k"]), (7, 1, [])]))


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_items(docs, nothing).collect()] == [(1, 2, [], [])]
    assert find_benchmark_items(docs.limit(0), nothing).collect() == []


def test_digests_of_the_job(spark, scratch_dir):
    spark.createDataFrame([(1, "x a b c a b y"), (2, "z")], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(10, "A, b"), (9, "b C")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = sorted(benchmark_search.benchmark_overlap(spark, scratch_dir).collect())
    assert [tuple(r) for r in rows] == [(1, 7, 5, 2, digest("10,9"), True), (2, 1, 0, 0, digest(""), False)]
