import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch_dir):
    # Made-up texts with an insult, repeated lines, a near copy and a benchmark passage.
    rng = random.Random(6)
    words = [a + b for a in "ba ce di fo gu".split() for b in "lan mer nit pos rud".split()]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    question, header, base = text(30), text(12), [text(9) for _ in range(40)]
    docs = {i: text(40) for i in range(60)}
    docs |= {i: text(20) + " idiot " + text(20) for i in range(100, 140)}
    docs |= {200: header + "\n" + text(30), 201: header.upper() + "\n" + text(30), 202: docs[3]}
    docs |= {300: " ".join(base), 301: " ".join(base[:20]) + " new words here " + " ".join(base[20:]), 400: text(10) + " " + question, 500: None, 501: ""}
    rows = [(i, t, "en", None, len(t or "")) for i, t in docs.items()]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    save(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, int(100 <= i < 140)) for i in docs if i < 130], "doc_id long, toxic int", "labels")
    save([(1, question)], "item_id long, text string", "benchmark")
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    gone = {*range(100, 140), 202, 301, 400}
    assert found.keys() == docs.keys() - gone
    assert found[201] == docs[201].split("\n")[1] and found[200] == docs[200] and found[500] == ""


def test_short_lines_of_their_own_keep_a_document(spark):
    header = "all rights reserved by the authors"
    docs = {1: header, 2: header + "\nown words", 3: header + "\n\u4eca\u65e5\u306f\u6674\u308c", 4: header + "\n \n\u3000", 5: "\n"}
    rows = [(i, t, len(t)) for i, t in docs.items()]
    found = corpus_pipeline.drop_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    assert {r.doc_id: r.text for r in found} == {1: header, 2: "own words", 3: docs[3].split("\n")[1], 5: "\n"}


def test_no_task_encodes_and_decodes(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (2, "more")], "doc_id long, text string")
    pieces = corpus_pipeline.to_pieces(spark, docs, "")
    assert pieces._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, r.text) for r in pieces.collect()) == [(1, "some words"), (2, ""), (2, "more")]
