"""Byte-level BPE encoding against the tokenizer library, and decoding as its inverse."""

from __future__ import annotations

import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from pitwall.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "a" * 300, "ab" * 200, "　  x", "的一是不了在人有我" * 30, "!" * 500, "é'll don't  \n\n x\t", "😀😀👩‍👩‍👧 \x00\x1f\x85", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks(tokenizer_folder):
    return byte_pairs.Ranks.parse((tokenizer_folder / "byte_bpe_multi_50k.tiktoken").read_text())


def made_up_texts(n):
    rng = random.Random(1)
    blocks = [range(32, 127), range(0xA0, 0x250), range(0x4E00, 0x5000), range(0x1F300, 0x1F600), [32, 10]]
    return ["".join(chr(rng.choice(rng.choice(blocks))) for _ in range(rng.randrange(200))) for _ in range(n)]


def test_ids_are_the_librarys_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)}, special_tokens={})
    letters = random.Random(2)
    texts = [None, *ODD, "".join(letters.choice("abcdefgh") for _ in range(700)), *made_up_texts(150)]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids string")
    encoded = byte_pairs.encode(rows, ranks).withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).collect()
    assert len(encoded) == 2 * len(texts)
    for row in encoded:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_texts_are_cut_where_the_library_cuts_them(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)}, special_tokens={})
    texts = ["if x:\n    return  y \n", " a b  c\u3000 d ", "don't stop, it's 12 o'clock", "x" * 257 + " " + "abc" * 90]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.ids for r in byte_pairs.encode(rows, ranks).collect()} == {t: library.encode_ordinary(t) for t in texts}


def test_the_vocabulary_stays_out_of_the_plan(spark, ranks, capsys):
    byte_pairs.encode(spark.createDataFrame([("one two two",)], "text string"), ranks).explain(True)
    assert len(capsys.readouterr().out) < 10_000


def test_words_that_are_not_known_ahead_get_the_same_ids(spark, ranks, monkeypatch):
    rows = spark.createDataFrame([(t,) for t in ["one two two", "two three three three"]], "text string")
    known = byte_pairs.encode(rows, ranks).collect()
    monkeypatch.setattr(byte_pairs, "FREQUENT_WORDS", 0)
    assert byte_pairs.frequent_words(rows, "text").count() == 0
    assert byte_pairs.encode(rows, ranks).collect() == known


def test_frequent_words_stay_below_their_bound(spark, monkeypatch):
    rows = spark.createDataFrame([(" a" * 9 + " b" * 5 + " c" * 4 + " d" * 2 + " e",)], "text string")
    assert {r.word for r in byte_pairs.frequent_words(rows, "text").collect()} == {" a", " b", " c", " d"}
    monkeypatch.setattr(byte_pairs, "FREQUENT_WORDS", 2)
    assert {r.word for r in byte_pairs.frequent_words(rows, "text").collect()} == {" a"}


def test_empty_table_and_unknown_ids(spark, ranks, no_docs):
    assert byte_pairs.encode(no_docs, ranks).count() == 0
    ids = spark.createDataFrame([([0, 10**6],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(byte_pairs.decode(F.col("ids"), ranks)).collect()] == [None, b"", None]


def test_rank_file_with_a_gap_is_refused():
    with pytest.raises(ValueError, match="gaps"):
        byte_pairs.Ranks.parse(f"{base64.b64encode(b'a').decode()} 0\n{base64.b64encode(b'b').decode()} 2")
