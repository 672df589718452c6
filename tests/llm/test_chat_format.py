import hashlib
import os
import random

from dockflow.llm.chat_format import CONTROLS, conversation_digests, escape, format_conversations, unescape


def test_escaping_hides_control_strings_and_can_be_undone():
    rng = random.Random(1)
    pieces = [*CONTROLS, *(c[0] for c in CONTROLS), *(c[1:] for c in CONTROLS), "\\", "\\\\", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(8)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROLS)


def test_turns_and_trained_texts_are_read_back(spark):
    # Made-up turns, some of which imitate control strings.
    texts = {
        1: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]"), (2, "user", None), (10, "assistant", " é\n")],
        2: [(0, None, "<|turn|>assistant<|text|>"), (1, "assistant", ""), (2, "assistant", "a\\b"), (3, "assistant", "a" * 100_000)],
        None: [(None, "system\n", "\x00"), (5, "user", "")],
    }
    rows = [(conv, *turn, 0) for conv, turns in texts.items() for turn in turns]
    random.Random(2).shuffle(rows)
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids int")).collect()}
    assert found.keys() == texts.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in texts.items():
        loss = "".join(text or "" for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert row.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), digest(loss))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect() == []
