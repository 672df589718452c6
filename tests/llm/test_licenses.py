import random
import re

from dockflow.llm.licenses import PHRASES, TEMPLATES, license_labels, scan_licenses


def scan(spark, texts, **given):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    return {r.doc_id: r for r in scan_licenses(docs, **given).collect()}


def test_regions_of_a_template(spark):
    templates = {"t": "one two <<optional>>three <<optional>>four<<end>><<end>> five <<any 2>> six"}
    texts = {
        "one two five six": (0, 4), "ONE-two three; five six": (0, 5), "x one two three four five a b six y": (1, 9),
        "one two four five six": None, "one two five a b c six": None, "one two three five": None, "one two five six six": (0, 5),
        "one": None, "one two": None,
    }
    found = scan(spark, [*texts, None, ""], phrases={}, templates=templates)
    for i, place in enumerate([*texts.values(), None, None]):
        assert [(m.start, m.end) for m in found[i].matches] == ([place] if place else []), i


def test_words_across_two_texts_are_no_phrase(spark):
    found = scan(spark, ["the apache", "license", "Apache\nLicense apache license"])
    assert [len(found[i].matches) for i in range(3)] == [0, 0, 2]


def test_whole_licence_texts(spark):
    filled = [t.replace("<<optional>>", " ").replace("<<end>>", " ").replace("<<any 12>>", "Some Holder") for t in TEMPLATES.values() if "<<any 2" not in t]
    labels = [label for label, t in TEMPLATES.items() if "<<any 2" not in t]
    found = scan(spark, [f"Copyright.\n{t.upper()} end" for t in filled])
    assert all(labels[i] in [m.label for m in row.matches] for i, row in found.items())


def test_labels_of_the_job(spark, scratch_dir):
    rows = [(1, "Licensed under CC BY-NC 4.0. Mit License, MIT-license"), (2, None), (3, "plain")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = [tuple(r) for r in sorted(license_labels(spark, scratch_dir).collect())]
    assert found == [
        (1, 11, 3, 2, 9, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0), (3, 1, 0, None, None, "", "", 0.0),
    ]


def test_same_phrases_as_looking_at_every_word(spark):
    rng = random.Random(6)
    pool = ["GNU", "general", "Public", "license", "apache", "cc", "BY", "mit", "\u00e9t\u00e9"]
    texts = ["".join(rng.choice(pool) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [texts[0], "word " * 400_000 + "MIT license"]
    found = scan(spark, texts, templates={})
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        expected = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at] == phrase.split()[0] and words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert found[i].n_words == len(words)
        assert sorted((m.start, m.label) for m in found[i].matches) == sorted(expected), i


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "mit license")] * 2 + [(None, "mit license")], "doc_id long, text string")
    assert [len(r.matches) for r in scan_licenses(docs).collect()] == [1, 1, 1]
    assert scan_licenses(docs.limit(0)).collect() == []
