import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockflow.llm.bpe import BytePairCodec, Merges, encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with what tokenizers stumble over: composed and decomposed accents, capitals that
# grow, separators that are no white space, special tokens, long words.
ODD = [
    "", " ", "It's  J\u030c İXΣ Σ. don't'll", "a\x1cb \x85c\u2003d\u3000e", "<|endoftext|> x<|endoftext|>y<|startoftext|>",
    "word " * 40_000, "中文" * 500, "e\u0301 \u0301", "a" * 1001, "aaaa aaa", "\x00\x7f \xbd \u0663\u0664 \u200b x\u180ey", "\U0001f600!!!??",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def texts():
    letters, rng = "aaabcde'strevmld  \n\t.,!?-0123éßñ中\u0301\u0308ÅΣςİ<|>\x1c\xa0", random.Random(5)
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(2000)]


def test_ids_and_decoded_texts_equal_those_of_the_library(library):
    codec = BytePairCodec(FILE)
    for text, ids in zip(texts(), codec.encode(texts()), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_long_texts_are_split_at_white_space_only(library, monkeypatch):
    monkeypatch.setattr("dockflow.llm.bpe._STRETCH", 50)
    monkeypatch.setattr("dockflow.llm.bpe._WORDS", 7)
    for text, ids in zip(texts(), BytePairCodec(FILE).encode(texts()), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def one_by_one(symbols, merges, vocabulary):
    """Merge the leftmost pair of lowest rank until none is left."""
    symbols = list(symbols)
    while True:
        found = [(merges.index([a, b]), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if [a, b] in merges]
        if not found:
            return [vocabulary[s] for s in symbols]
        at = min(found)[1]
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]


def test_merging_many_words_equals_merging_each_pair_by_pair():
    merges = [["a", "a"], ["b", "a"], ["aa", "b"], ["ba", "aa"], ["aab", "aab"], ["c", "aa"]]
    vocabulary = {s: i for i, s in enumerate(["a", "b", "c", *("".join(pair) for pair in merges)])}
    rng = random.Random(1)
    words = ["".join(rng.choice("aaabc") for _ in range(rng.randint(1, 12))) for _ in range(500)]
    symbols = np.array([vocabulary[c] for w in words for c in w])
    ids, word = Merges(vocabulary, merges).apply(symbols, np.repeat(np.arange(500), list(map(len, words))))
    for i, w in enumerate(words):
        assert ids[word == i].tolist() == one_by_one(w, merges, vocabulary)


def test_each_row_keeps_its_own_result(spark, library):
    rows = [(1, None, 0, "x"), (1, "Two words", 1, "x"), (None, "Two words", 2, None), (2, "", 3, "x"), (2, "", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int, decoded string")
    ids = tuple(library.encode("Two words").ids)
    found = [(r.doc_id, tuple(r.ids), r.decoded) for r in encode_and_decode(docs, FILE).collect()]
    expected = [(1, (), ""), (1, ids, "two</w> words</w>"), (None, ids, "two</w> words</w>"), (2, (), ""), (2, (), "")]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert encode_and_decode(docs.limit(0), FILE).collect() == []
