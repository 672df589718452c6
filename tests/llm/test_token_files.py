import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockflow.llm.token_files import BLOCK, pack, read_token_files, unpack, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("top", [1, 2, 300, 2**16, 2**32])
def test_any_run_of_ids_is_read_back(top):
    rng = np.random.default_rng(top)
    for size in (0, 1, BLOCK, 1000):
        ids = rng.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
        ids[::37] //= 1000
        packed = pack(ids)
        assert (unpack(packed, 0, size) == ids).all()
        for _ in range(20):
            first = int(rng.integers(0, size + 1))
            count = int(rng.integers(0, size - first + 1))
            assert (unpack(packed, first, count) == ids[first : first + count]).all()


def test_files_hold_the_ids_of_whole_texts_in_order(spark, scratch_dir):
    odd = [None, "", " ", "It's  J̌ İXΣ Σ.", "a\x1cb \x85c d e", "<|endoftext|> x<|endoftext|>y", "word " * 40_000, "中文" * 500, "é ́"]
    rows = [(i * 7, text, 1) for i, text in enumerate(odd * 3)]
    random.Random(1).shuffle(rows)
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, shard int"), f"{scratch_dir}/t", FILE, end_id=2)
    tokenizer, start = Tokenizer.from_file(FILE), 0
    found = sorted(read_token_files(spark, f"{scratch_dir}/t").collect())
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        start += len(ids)


def test_no_documents(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/t", FILE, end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/t").collect() == []
