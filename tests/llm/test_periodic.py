import random

import numpy as np
import pytest

from dockflow.llm.periodic import MIN_WORDS, collapse_runs, find_runs, run_summary


def runs_by_scanning(words):
    """Try every period on every place; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(MIN_WORDS, 3 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_those_found_by_trying_every_period(letters):
    rng, total = random.Random(letters), 0
    for _ in range(800):
        words = []
        for _ in range(rng.randint(1, 6)):
            phrase = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
            words += (phrase * 14)[: rng.randint(1, 90)] + [rng.randrange(letters) for _ in range(rng.randint(0, 3))]
        expected = runs_by_scanning(words)
        assert find_runs(np.array(words)) == expected
        total += len(expected)
    assert total > 500


def test_a_line_common_in_a_long_text_is_no_run():
    words = [w for i in range(20_000) for w in (20 + i, *range(20))]
    assert find_runs(np.array(words)) == []
    assert find_runs(np.array(words + [7] * 100_000)) == [(len(words), 100_000, 1)]


def test_texts_keep_one_period_of_each_run(spark):
    phrase = "so it goes "
    rows = [
        (1, f"Once\x0bupon a time {phrase * 9}\n and  on", "x"), (1, None, "x"), (None, phrase * 8, None), (2, " \t", "x"),
        (3, phrase * 7, "x"), (4, "So it goes so it goes " + phrase * 6, "x"), (3, phrase * 7, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = sorted((repr((r.doc_id, [tuple(x) for x in r.runs], r.text)) for r in collapse_runs(docs).collect()))
    assert found == sorted(map(repr, [
        (1, [(4, 27, 3)], "Once upon a time so it goes and on"), (1, [], ""), (None, [(0, 24, 3)], "so it goes"), (2, [], ""),
        (3, [], (phrase * 7).strip()), (3, [], (phrase * 7).strip()), (4, [], ("So it goes so it goes " + phrase * 6).strip()),
    ]))


def test_summary_names_the_run_with_most_repeats(spark):
    text = f"{'a b c ' * 8}x {'d e ' * 15}y {'f g ' * 15}"
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    first, second = run_summary(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 3, 25, 30, 2, 15_000)
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []
