"""Packed sequences: whole, gapless and full, with the tokenizer library's ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripframe.llm.packing import cut_lengths, packed

ODD = [None, "", "  \n", "a", "A a\nA", "x" * 3000, "É é ｆ 日本語", "1 2 3 " * 2000, "a \n b  ", "a", "a"]


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("capacity", [64, 4096])
def test_sequences_are_gapless_and_full(spark, capacity):
    from tokenizers import Tokenizer

    rng, library = random.Random(1), Tokenizer.from_file(_path())
    texts = ODD + [" ".join(rng.choices(["tree", "house", "unfathomable", "4711"], k=rng.randrange(900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, offset string").repartition(5)
    rows = packed(docs, _path(), capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.length == len(r.token_ids) and r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
    assert set(by_doc) == set(range(len(texts)))
    for i, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        want = library.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert sum((r.token_ids for r in pieces), []) == want and {r.doc_tokens for r in pieces} == {len(want)}
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    short = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        sizes = [r.length for r in pieces]
        assert [r.offset for r in pieces] == np.cumsum([0, *sizes])[:-1].tolist()
        if sum(sizes) < capacity:
            short.append(sum(sizes))
    assert set(by_sequence) == set(range(len(by_sequence)))
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_pieces_are_powers_of_two():
    docs, lengths = cut_lengths(np.array([1, 21, 16, 39]), 16)
    assert docs.tolist() == [0, 1, 1, 1, 2, 3, 3, 3, 3, 3] and lengths.tolist() == [1, 16, 4, 1, 16, 16, 16, 4, 2, 1]


def test_empty_table_and_capacity(spark):
    docs = spark.createDataFrame([("a",)], "text string")
    assert packed(docs.where(F.lit(False)), _path()).count() == 0
    assert packed(docs, _path()).count() == 1
    with pytest.raises(ValueError):
        packed(docs, _path(), 1000)
