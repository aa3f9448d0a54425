"""Byte-level BPE encoding and decoding over whole tables.

A word starts as the tokens of its bytes.  Again and again, the neighbours whose
joint token has the lowest rank are joined, until no two neighbours form a token.
The words of a batch are joined together: those of one length are the rows of a
matrix, and each step takes one token from every row, so the rows stay aligned
and meet the next shorter words.

A corpus repeats its words.  Spark counts them, and the frequent ones are joined
once each, into a table of bounded size that all tasks share.  The others are
joined once for each batch that has them.

Tokens are looked up by position.  A pair of tokens has a slot in one array, so a
lookup takes the same time whatever the size of the vocabulary.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import text_parts
from pitwall.plans.warehouse import materialize

#: What the tokenizer takes for white space; the JVM's own class has only the ASCII part.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a text is split into words, each of which is encoded by itself.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: At most this many frequent words are joined ahead, none of them longer than ``LONGEST_WORD`` bytes.
FREQUENT_WORDS, LONGEST_WORD = 1 << 17, 32
#: Words of more bytes than this are joined one by one.
LONG = 256
#: Bytes of text whose words a task joins together.
PART = 1 << 24

_words = regex.compile(WORDS).findall
#: A space ends the word before it, unless white space precedes it.
_chunks = regex.compile(f"(?<=[^{SPACE}])(?= )").split


@dataclass(frozen=True)
class Ranks:
    """The tokens of a rank file, by rank."""

    tokens: tuple[bytes, ...]

    @classmethod
    def parse(cls, content: str) -> Ranks:
        """Read the lines of a rank file: a token in base 64 and its rank, which is also its id."""
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in content.splitlines() if line.strip())}
        if sorted(ranks) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        return cls(tuple(ranks[i] for i in range(len(ranks))))

    def pairs(self) -> dict[tuple[int, int], int]:
        """Every pair of tokens that forms a token, with the token formed."""
        ids = {token: i for i, token in enumerate(self.tokens)}
        halves = ((ids.get(token[:cut]), ids.get(token[cut:]), i) for i, token in enumerate(self.tokens) for cut in range(1, len(token)))
        return {(a, b): i for a, b, i in halves if a is not None and b is not None}


#: Token ids have fewer bits than this.
_ID_BITS = 20
_NO_PAIR, _PLACES = 1 << _ID_BITS, 1 << 31


def _pair_table(pairs: dict[tuple[int, int], int], tokens: int) -> tuple[list[int], list[int]]:
    """(starts, table): the pair (a, b) stands at ``table[starts[a] + b]``.

    The second tokens of each first token are spread over the places that others
    leave free; an entry names its first token, so a pair that forms nothing is
    told from one that does.
    """
    rows: dict[int, list[int]] = {}
    for left, right in pairs:
        rows.setdefault(left, []).append(right)
    # The table stays mostly empty, so a few trials find a start for each first token, the busiest first.
    room = 4 * len(pairs) + 1
    starts, table = [0] * tokens, [_NO_PAIR << _ID_BITS] * (room + tokens)
    for left, rights in sorted(rows.items(), key=lambda row: (-len(row[1]), row[0])):
        start = left * 7919 % room
        while any(table[start + right] >> _ID_BITS != _NO_PAIR for right in rights):
            start = (start + 611_953) % room
        starts[left] = start
        for right in rights:
            table[start + right] = (left << _ID_BITS) + pairs[left, right]
    return starts, table


class Joiner:
    """Joins the bytes of words to tokens by the ranks of a vocabulary."""

    def __init__(self, ranks: Ranks):
        starts, table = _pair_table(ranks.pairs(), len(ranks.tokens))
        self.starts, self.table = np.array(starts, np.int32), np.array(table, np.int64)
        singles = {token[0]: i for i, token in enumerate(ranks.tokens) if len(token) == 1}
        self.singles = np.array([singles[b] for b in range(256)], np.int32)

    def _joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that neighbours form, or numbers too large for a token."""
        # The first token's bits cancel out if the entry is of this pair.
        return self.table[self.starts[left] + right] ^ (left.astype(np.int64) << _ID_BITS)

    def _join_long(self, ids: np.ndarray) -> np.ndarray:
        """The tokens of one word, with its pairs in a heap by rank and place."""
        tokens, after, before = ids.tolist(), [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(to, i, tokens[i], tokens[i + 1]) for i, to in enumerate(self._joint(ids[:-1], ids[1:]).tolist()) if to < _NO_PAIR]
        heapq.heapify(heap)
        while heap:
            to, i, left, right = heapq.heappop(heap)
            gone = after[i]
            if tokens[i] != left or gone < 0 or tokens[gone] != right:
                continue
            tokens[i], tokens[gone], after[i] = to, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] >= 0:
                    a, b = tokens[at], tokens[after[at]]
                    joint = int(self.table[self.starts[a] + b]) ^ (a << _ID_BITS)
                    if joint < _NO_PAIR:
                        heapq.heappush(heap, (joint, at, a, b))
        return np.array([token for token in tokens if token >= 0], np.int32)

    def join(self, words: pa.Array) -> pa.Array:
        """The tokens of each word (list of int); no word is empty."""
        sizes = pc.binary_length(words).to_numpy()
        starts = np.cumsum(sizes) - sizes
        letters = self.singles[np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)]
        # Parts of the result: the words' places, how many tokens each has, and the tokens.
        joined = [(np.array([i]), len(ids), ids) for i in np.flatnonzero(sizes > LONG) for ids in [self._join_long(letters[starts[i] : starts[i] + sizes[i]])]]
        order = np.argsort(sizes, kind="stable")
        ends = np.searchsorted(sizes[order], np.arange(LONG + 2))
        place, ids = np.empty(0, np.int64), np.empty((0, min(LONG, max(sizes, default=0))), np.int32)
        for width in range(ids.shape[1], 0, -1):
            own = order[ends[width] : ends[width + 1]]
            place, ids = np.concatenate([place, own]), np.concatenate([ids, letters[starts[own][:, None] + np.arange(width)]])
            if width == 1:
                joined.append((place, 1, ids.ravel()))
                break
            joint = self._joint(ids[:, :-1], ids[:, 1:])
            at = joint.argmin(axis=1)  # the first pair of lowest rank
            to = joint[np.arange(len(at)), at]
            more = to < _NO_PAIR
            joined.append((place[~more], width, ids[~more].ravel()))
            place, ids, at = place[more], ids[more], at[more]
            rows, kept = np.arange(len(at)), np.ones(ids.shape, bool)
            ids[rows, at] = to[more]
            kept[rows, at + 1] = False
            ids = ids[kept].reshape(-1, width - 1)
        places = np.concatenate([np.empty(0, np.int64), *[place for place, _, _ in joined]])
        counts = np.concatenate([np.zeros(1, np.int64), *[np.full(len(place), size) for place, size, _ in joined]])
        tokens = np.concatenate([np.empty(0, np.int32), *[ids for _, _, ids in joined]])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(tokens)).take(pa.array(np.argsort(places)))


def _chained(ids: pa.Array, places: pa.Array, ends: np.ndarray) -> pa.Array:
    """The lists of ``ids`` at ``places``, put together up to each of ``ends``."""
    taken = ids.take(places)
    return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[np.concatenate([[0], ends])]), taken.values)


def _split_chunks(texts: pa.Array) -> pa.Array:
    """Each text cut before the spaces that start a word."""
    if pc.any(pc.match_substring(texts, "\0")).as_py():
        return pa.array([_chunks(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    return pc.split_pattern(pc.replace_substring_regex(texts, f"([^{SPACE}]) ", "\\1\0 "), "\0")


def _encode_texts(texts: pa.Array, joiner: Joiner, known: dict[str, pa.Array]) -> pa.Array:
    """The tokens of each text; ``known`` has words and their tokens."""
    split = _split_chunks(texts.fill_null(""))
    chunks = split.flatten().dictionary_encode()
    # Python sees each different chunk once.
    found = list(map(_words, chunks.dictionary.to_pylist()))
    words = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
    # A word's tokens stand in the shared table or, after it, among those joined now.
    place = pc.index_in(words.dictionary, value_set=known["word"])
    new = place.is_null()
    ids = pa.concat_arrays([known["ids"], joiner.join(words.dictionary.filter(new))])
    place = pc.if_else(new, pc.add(pc.cumulative_sum(new.cast(pa.int32())), len(known["ids"]) - 1), place)
    of_chunks = _chained(ids, place.take(words.indices), np.cumsum(list(map(len, found)), dtype=np.int64))
    return _chained(of_chunks, chunks.indices, np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64))


def _encoder(joiner: Broadcast, known: Broadcast):
    """A function of a text column that gives the texts' tokens."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = text_parts([pa.record_batch([texts.cast(pa.string())], ["text"])], PART)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_encode_texts(part.column(0), joiner.value, known.value) for part in parts)])

    return encoded


def split_words(text: Column) -> Column:
    """The words of a text, as an array; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), 0)


def frequent_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(word): the most frequent words of all texts that are not too long, at most ``FREQUENT_WORDS`` of them.

    A word is in if at most so many words are as frequent, so the choice does not
    depend on any order.
    """
    counts = docs.select(F.explode(split_words(F.col(text_col))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.where((F.col("n") > 1) & (F.octet_length("word") <= LONGEST_WORD)))
    # Counts by powers of two: a few dozen rows.
    sizes = {row["power"]: row["words"] for row in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("words")).collect()}
    least, words = max(sizes, default=0) + 1, 0
    while least - 1 in range(max(sizes, default=0) + 1) and words + sizes.get(least - 1, 0) <= FREQUENT_WORDS:
        least -= 1
        words += sizes.get(least, 0)
    return counts.where(F.col("n") >= 2**least).select("word")


def encode(docs: DataFrame, ranks: Ranks, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of the whole text in ``ids_col`` (array of int).

    The ids are those of the vocabulary's own encoder without special tokens.  Null
    and empty texts have no ids.  All rows and columns stay, repeated ones too; a
    column already named ``ids_col`` is replaced.  Letters and digits newer than the
    JVM's version of Unicode count as symbols where words are split.
    """
    share = docs.sparkSession.sparkContext.broadcast
    joiner, columns = share(Joiner(ranks)), {"word": pa.string(), "ids": pa.list_(pa.int32())}
    nothing = share({name: pa.array([], kind) for name, kind in columns.items()})
    # A frequent word is a text of its own here.
    known = frequent_words(docs, text_col).withColumn("ids", _encoder(joiner, nothing)("word")).toArrow()
    table = share({name: pa.concat_arrays([pa.array([], kind), *known[name].cast(kind).chunks]) for name, kind in columns.items()})
    return docs.withColumn(ids_col, _encoder(joiner, table)(F.col(text_col)))


def decode(ids: Column, ranks: Ranks) -> Column:
    """The bytes that an array of token ids stands for; an unknown id gives null."""
    tokens = pa.array(ranks.tokens, pa.large_binary())

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        flat = ids.flatten()
        valid = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))).fill_null(False)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(), dtype=np.int64)])
        _, starts, data = tokens.take(pc.if_else(valid, flat, 0)).buffers()
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.frombuffer(starts, np.int64)[ends]), data])
        unknown = np.concatenate([[0], np.cumsum(~valid.to_numpy(zero_copy_only=False))])[ends]
        return pc.if_else(pc.and_(ids.is_valid(), pa.array(np.diff(unknown) == 0)), texts, None).cast(pa.binary())

    return decoded(ids.cast("array<int>"))
