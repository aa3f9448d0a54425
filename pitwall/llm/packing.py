"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Best-fit decreasing takes pieces from the longest to the shortest and puts each
into the open sequence it leaves the least room in.  Pieces of one length are
interchangeable, so the plan needs only how many pieces each length has: at
most ``capacity`` numbers, however large the corpus.  A segment tree over the
remaining capacities finds the tightest open sequences in logarithmic time, and
all sequences with the same room are filled in one step.  The plan is exactly
that of placing the pieces one by one.

Its steps are runs of places in the sorted order of the pieces.  A step leaves
a sequence with less than half the room it had, and each length splits at most
two groups of sequences, so there are at most about ``2 c log2(c)`` runs for
capacity ``c`` (some 100,000 for 4096): a bounded table that every task can hold.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.rows import number_rows, text_parts
from pitwall.llm.token_counts import byte_letters
from pitwall.plans.warehouse import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Words whose token ids a Python worker keeps.
CACHED_WORDS = 150_000

_PIECES = "id long, piece int, start long, length long, ids_crc32 long"


class RoomTree:
    """Segment tree over the rooms 0..capacity: finds the smallest room of at least a given size that is in use."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)

    def set(self, room: int, used: bool) -> None:
        node = room + self.size
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.size
        while not self.used[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.size


def plan(counts: Sequence[tuple[int, int]], capacity: int = CAPACITY) -> np.ndarray:
    """Runs of a best-fit-decreasing packing of ``counts`` ((length, pieces) with 1 <= length <= capacity).

    Columns: first (place of the run's first piece, longest first), length,
    each (pieces per sequence), sequence (the first one), offset (of the first
    piece in each sequence).
    """
    runs: list[tuple[int, int, int, int, int]] = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    tree = RoomTree(capacity)
    opened = place = 0

    def put(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            groups[room].append((first, sequences))
            tree.set(room, True)

    for length, left in sorted(counts, reverse=True):
        while left:
            room = tree.tightest(length)
            each = (capacity if room is None else room) // length
            if room is None:
                room, first, sequences = capacity, opened, -(-left // each)
                opened += sequences
            else:
                first, sequences = groups[room].pop()
                if not groups[room]:
                    tree.set(room, False)
            full = min(sequences, left // each)
            if full:
                runs.append((place, length, each, first, capacity - room))
                put(room - each * length, first, full)
                place, left = place + full * each, left - full * each
            if full < sequences:
                if left and left < each:
                    runs.append((place, length, left, first + full, capacity - room))
                    put(room - left * length, first + full, 1)
                    place, left, full = place + left, 0, full + 1
                put(room, first + full, sequences - full)
    return np.array(runs, np.int64).reshape(-1, 5)


#: A word of Latin letters and then ASCII symbols: two tokenizer units that can be encoded apart.
_SIMPLE = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-@\[-`{-~]*)").fullmatch


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers.

    White space separates tokens, so the ids of a text are those of its words
    in turn.  A simple word needs only the tokenizer's merges, not its rules for
    cutting and cleaning texts.  The first ``CACHED_WORDS`` words met stay, most
    of the frequent ones among them; others are looked up again.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]

    def _unit(self, unit: str) -> bytes:
        """The ids of lower-case letters or of symbols that stand together."""
        tokens = self.merge(unit if unit.isascii() else unit.encode().decode("latin-1").translate(self.letters))
        return b"".join([self.packed[token.id] for token in tokens])

    def _look_up(self, words: Iterable[str]) -> dict[str, bytes]:
        found, units, other = {}, {"": b""}, []
        for word in words:
            if m := _SIMPLE(word):
                letters, symbols = m.groups()
                unit = letters.lower()
                ids = units.get(unit)
                if ids is None:
                    ids = units[unit] = self.get(unit) or self._unit(unit)
                if symbols:
                    if symbols not in units:
                        units[symbols] = self._unit(symbols)
                    ids += units[symbols]
                found[word] = ids
            else:
                other.append(word)
        for start in range(0, len(other), 5000):
            some = other[start : start + 5000]
            for word, ids in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                found[word] = np.array(ids.ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self.update(found | units)
        return found

    def texts(self, texts: pa.Array | Sequence[str]) -> Iterator[bytes]:
        """The ids of each text (null: none)."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.split_pattern(pc.replace_substring(column.fill_null(""), "\n", " "), " ")
        # Arrow splits the texts and puts the ids together; Python sees each different word once.
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.get, different))
        new = [i for i, known in enumerate(ids) if known is None]
        found = self._look_up([different[i] for i in new])
        for i in new:
            ids[i] = found[different[i]]
        _, ends, data = pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].to_pybytes()


_words: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's word table of a tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _words:
        _words.clear()
        _words[key] = WordIds(tokenizer_json)
    return _words[key]


def pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and the end-of-document id, cut into pieces of at most ``capacity``.

    Returns id, piece, start, length, ids_crc32 and, with ``with_ids``, the ids
    as binary little-endian unsigned 32-bit numbers.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(source.value)
        for part in text_parts(batches):
            rows = []
            for key, ids in zip(part.column(0).to_pylist(), words.texts(part.column(1))):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[at : at + 4 * capacity]
                    rows.append((key, i, at // 4, len(some) // 4, zlib.crc32(some), some)[: len(names)])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, _PIECES + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns id_col, piece, start, length, ids_crc32, sequence_id and offset;
    with ``with_ids`` also the piece's token ids before sequence_id, as binary
    little-endian unsigned 32-bit numbers.
    Null and empty texts are one end-of-document token.  A text longer than
    ``capacity`` is cut into full pieces and a rest; no other is cut.  Repeated
    rows and rows without an id are packed like any other; other columns are
    ignored; an empty table gives an empty result.
    """
    cut = materialize(pieces(docs, tokenizer_json, id_col, text_col, capacity, with_ids).withColumn("__piece", F.monotonically_increasing_id()))
    counts = cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most ``capacity`` rows
    runs = docs.sparkSession.sparkContext.broadcast(plan([(r["length"], r["n"]) for r in counts], capacity))
    placed = number_rows(cut.drop("ids"), [F.desc("length"), F.col("id"), F.col("piece")], "place")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, length, each, sequence, offset = runs.value.T
        for batch in batches:
            place = batch.column("place").to_numpy()
            run = np.searchsorted(first, place, side="right") - 1
            into, nth = np.divmod(place - first[run], each[run])
            columns = [pa.array(sequence[run] + into), pa.array(offset[run] + nth * length[run])]
            yield pa.record_batch([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["__piece"] if with_ids else cut.drop("__piece").columns
    packed = placed.select(*kept, "place").mapInArrow(assign, ("__piece long" if with_ids else _PIECES) + ", sequence_id long, offset long")
    if with_ids:
        # The ids are most of the data: they are neither sorted nor numbered, only joined with their places.
        packed = cut.join(packed, "__piece").drop("__piece")
    return packed.withColumnRenamed("id", id_col)


def sequences(docs: DataFrame, packed: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The packed token ids: (sequence_id, ids) with ids an array of at most ``capacity`` ints.

    Needs an id that no two documents share.
    """
    cut = pieces(docs, tokenizer_json, id_col, text_col, capacity, with_ids=True).withColumnRenamed("id", id_col)
    both = packed.select(id_col, "piece", "sequence_id", "offset").join(cut, [id_col, "piece"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(x["ids"] for x in row), "<u4").astype(np.int32) for row in batch.column("parts").to_pylist()]
            yield pa.record_batch([batch.column("sequence_id"), pa.array(ids, pa.list_(pa.int32()))], ["sequence_id", "ids"])

    grouped = both.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return grouped.mapInArrow(join_up, "sequence_id long, ids array<int>")
