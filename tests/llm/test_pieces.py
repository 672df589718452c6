import random

from dockflow.llm.pieces import PieceModel, decode_ids, encode_texts, model_path


def test_chunks_give_the_ids_of_the_whole_text(spark):
    model, rng = PieceModel(model_path()), random.Random(2)
    odd = [None, "", " ", "  a  b ", "x", "\u2581y", "a\x00b\n\n c", "<s> </s> <0x41>", "\U0001F600中文é" * 30]
    alphabets = ["ab", "the n", "aeinrst", "=-", "  a", "中文字é\n", "0123456789abcdef", "ht p:/w."]
    odd += ["".join(rng.choice(a) for _ in range(rng.choice([79, 81, 200, 777]))) for a in alphabets for _ in range(6)]
    odd += ["un" * 300, "e" * 500, " " * 300, "international representation of everything " * 9]
    rows = [(i, text, 0) for i, text in enumerate(odd)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, seq int").repartition(3)
    encoded = encode_texts(docs, model_path(), chunk_chars=40)
    found = decode_ids(encoded, model_path()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = odd[row.doc_id] or ""
        assert row.ids == model.processor.encode(text), text
        assert row.text == text.replace("\u2581", " ")


def test_no_texts(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), model_path()).collect() == []
