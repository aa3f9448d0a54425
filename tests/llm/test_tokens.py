"""Packing and token counts against the tokenizer library and a one-by-one packing."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitwall.llm import packing
from pitwall.llm.rows import text_parts
from pitwall.llm.token_counts import TokenCounter, count_tokens

ODD = ["a", "the", " ", "  ", "\n", "\t", "é", "É", "Σ", "ΑΣ", "1", "23", "'s", "'", "!", "..", "_", "<|endoftext|>", "ing", "\x1c", "　", "漢", "😀", "x" * 9, " \n", "Th", "İ", "♥"]


def odd_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 25))) for _ in range(n)] + ["aaaa" * 500, "ab" * 3000]


def one_by_one(lengths, capacity):
    rooms = []
    opened = 0
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(rooms, length)
        room = rooms.pop(i) if i < len(rooms) else capacity
        opened += i == len(rooms) and room == capacity
        bisect.insort(rooms, room - length)
    return opened, rooms


def test_bulk_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for capacity in (7, 64, 100):
        for _ in range(30):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 300))]
            counts = [(n, lengths.count(n)) for n in set(lengths)]
            filled = defaultdict(int)
            runs = packing.plan(counts, capacity).tolist()
            ends = [r[0] for r in runs[1:]] + [len(lengths)]
            for (first, length, each, sequence, offset), end in zip(runs, ends):
                for place in range(end - first):
                    assert filled[sequence + place // each] == offset + place % each * length
                    filled[sequence + place // each] += length
            opened, rooms = one_by_one(lengths, capacity)
            assert sorted(capacity - f for f in filled.values()) == rooms and len(filled) == opened


def test_word_ids_are_the_tokenizers(tokenizer_folder):
    source = (tokenizer_folder / "word_bpe_49k.json").read_text()
    texts = odd_texts(2000)
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)]
    assert list(packing.WordIds(source).texts(texts)) == expected


def test_simple_words_need_only_the_merges(tokenizer_folder):
    source = (tokenizer_folder / "word_bpe_49k.json").read_text()
    words = packing.WordIds(source)
    expected = [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in ("The Été, the\nthe end.", "", "")]
    words.tokenizer = None
    assert list(words.texts(pa.array(["The Été, the\nthe end.", "", None]))) == expected


def test_parts_of_batches_are_bounded_by_their_text():
    batch = pa.record_batch([pa.array(range(6)), pa.array(["aaa", None, "é", "b" * 9, "", "cc"])], ["id", "text"])
    assert [p.column(0).to_pylist() for p in text_parts(iter([batch, batch.slice(0, 0)]), 5)] == [[0, 1, 2], [3], [4, 5]]


def test_packed_sequences_give_the_documents_back(spark, docs, no_docs, tokenizer_folder):
    source = (tokenizer_folder / "word_bpe_49k.json").read_text()
    packed = packing.pack(docs, source, capacity=512)
    rows = packed.collect()
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert [r.length for r in rows if r.doc_id in (40, 41, 42)] == [1, 1, 1]
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for some in places.values():
        end = 0
        for offset, length in sorted(some):
            assert offset == end
            end += length
        assert end <= 512
    unique = docs.where("doc_id > 0")
    packed = packing.pack(unique, source, capacity=512).cache()
    ids = {r.sequence_id: r.ids for r in packing.sequences(unique, packed, source, capacity=512).collect()}
    by_doc = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        piece = ids[r.sequence_id][r.offset : r.offset + r.length]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        by_doc[r.doc_id] += piece
    tokenizer = Tokenizer.from_str(source)
    for r in unique.collect():
        assert by_doc[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(no_docs, source).count() == 0


def test_ids_are_joined_with_their_places_without_being_sorted(spark, docs, tokenizer_folder, monkeypatch):
    source = (tokenizer_folder / "word_bpe_49k.json").read_text()
    sorted_columns = []
    number = packing.number_rows
    monkeypatch.setattr(packing, "number_rows", lambda df, *args: sorted_columns.extend(df.columns) or number(df, *args))
    packed = packing.pack(docs, source, capacity=512, with_ids=True)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
    assert "length" in sorted_columns and "ids" not in sorted_columns
    rows = packed.collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.piece, r.sequence_id, r.offset)
    without = packing.pack(docs, source, capacity=512).collect()
    assert sorted(map(key, rows)) == sorted(map(key, without))


def test_transducer_counts_are_the_tokenizers(spark, docs, no_docs, tokenizer_folder):
    source = (tokenizer_folder / "byte_bpe_50k.json").read_text()
    tokenizer, counter = Tokenizer.from_str(source), TokenCounter(source)
    texts = [t for t in odd_texts(4000) if t]
    assert [int(counter.scan(t)[-1]) for t in texts] == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = count_tokens(docs, source, 512).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 512)
    assert count_tokens(no_docs, source, 512).count() == 0
