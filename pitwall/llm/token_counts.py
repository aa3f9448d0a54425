"""Token counts of a byte-level BPE tokenizer from a finite-state transducer.

The tokenizer's merges are compiled into a deterministic transducer over bytes.
It reads a word once, and each transition carries by how much the number of
tokens of the text so far changes.  A state holds what can still become a
longer token: for each open start, the node in the trie of tokens, the last
token before it and the tokens up to there, relative to the count now.  Of the
ways to cut a text, the right one is that whose neighbouring tokens are each
what the merges make of the two together, so a state needs no more than that.
States are compiled when a text first reaches them.

A space after a non-space character always ends a word, in whatever state the
text before it ended.  So a chunk's state map is constant: it leads from every
state to the word boundary and adds the chunk's tokens.  Such maps compose by
adding up, and the running sums of a text's chunks are their prefix scan; equal
chunks share one map.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import text_slices

#: How the tokenizer cuts a text into words before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
_CHUNK_STARTS = regex.compile(r"(?<=\S)(?= )")
_LOOSE_SPACE = regex.compile(r"\s ").search
#: Word counts, chunk maps and compiled states that a Python worker keeps (of each).
CACHED = 250_000
CACHED_STATES = 250_000
#: A transition is one number: the change in tokens above these bits, and in them the next state, shifted by a byte.
_STATE_BITS = 40
_STATE_MASK = (1 << _STATE_BITS) - 1


def byte_letters() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Known(dict):
    """A function's values by argument; the first ``CACHED`` stay."""

    def __init__(self, function: Callable[[str], int]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> int:
        value = self.function(key)
        if len(self) < CACHED:
            self[key] = value
        return value


class TokenCounter:
    """Counts the tokens of texts as a byte-level BPE tokenizer file (JSON) gives them."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.ids = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.bytes = {i: word for word, i in self.ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        to_id = spec["model"]["vocab"]
        self.merges = {(to_id[a], to_id[b]): (rank, to_id[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.made_of = {to: pair for pair, (_, to) in reversed(self.merges.items())}
        self.edges: tuple[dict, dict] = ({}, {})
        self.singles = [self.ids[bytes([b])] for b in range(256)]
        # The trie of tokens: child by (node << 8 | byte), each node's token or -1, and whether it has children.
        self.trie: dict[int, int] = {}
        self.token_at: list[int] = [-1]
        self.inner = [True]
        for word, i in self.ids.items():
            if self.merged(word) == [i]:
                node = 0
                for b in word:
                    edge = node << 8 | b
                    if edge not in self.trie:
                        self.inner[node] = True
                        self.trie[edge] = len(self.token_at)
                        self.token_at.append(-1)
                        self.inner.append(False)
                    node = self.trie[edge]
                self.token_at[node] = i
        self.fits: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget the compiled states and chunk maps."""
        self.start = ((0, -1, 0),)
        self.number = {self.start: 0}
        self.states = [self.start]
        # One flat table of numbers: containers for each state would cost far more in garbage collection.
        self.steps: dict[int, int] = {}
        self.words = Known(self.word)
        self.chunks = Known(self.chunk)

    def merged(self, word: bytes) -> list[int]:
        """The tokens of a word, merged pair by pair."""
        ids = [self.singles[b] for b in word]
        while len(ids) > 1:
            best = min(((self.merges[p][0], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges), default=None)
            if best is None:
                break
            pair = (ids[best[1]], ids[best[1] + 1])
            out, i = [], 0
            while i < len(ids):
                if i + 1 < len(ids) and (ids[i], ids[i + 1]) == pair:
                    out.append(self.merges[pair][1])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at the right (1) or left (0) end of a token while it is merged, with the rank that ends each."""
        if token not in self.edges[side]:
            parts = self.made_of.get(token)
            if parts is None:
                self.edges[side][token] = [(token, math.inf)]
            else:
                inner = self._edge(parts[side], side)
                rank = self.merges[parts][0]
                self.edges[side][token] = [*inner[:-1], (inner[-1][0], rank), (token, math.inf)]
        return self.edges[side][token]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens can be neighbours: no merge crosses their border while they are built.

        Merges go by rank and, of one rank, from left to right.
        """
        if left < 0:
            return True
        if (left, right) not in self.fits:
            ending, starting = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            fit = True
            while fit and i < len(ending) and j < len(starting):
                (a, a_until), (b, b_until) = ending[i], starting[j]
                rank = self.merges.get((a, b), (math.inf,))[0]
                fit = rank == math.inf or rank >= a_until or rank > b_until
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = fit
        return self.fits[left, right]

    def _compile(self, edge: int) -> int:
        """The transition for (state << 8 | byte)."""
        trie, byte = self.trie, edge & 255
        last = tokens = None
        moved = []
        for node, before, count in self.states[edge >> 8]:
            to = trie.get(node << 8 | byte)
            if to is None:
                continue
            if self.inner[to]:
                moved.append((to, before, count))
            if last is None:
                token = self.token_at[to]
                if token >= 0 and self._fit(before, token):
                    last, tokens = token, count + 1
        to = (*[(node, before, count - tokens) for node, before, count in moved], (0, last, 0))
        number = self.number.get(to)
        if number is None:
            number = self.number[to] = len(self.states)
            self.states.append(to)
        step = self.steps[edge] = tokens << _STATE_BITS | number << 8
        return step

    def word(self, word: str) -> int:
        """The tokens of one word, by one pass of the transducer over its bytes."""
        known = self.steps.get
        state = total = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            edge = state | byte
            step = known(edge)
            if step is None:
                step = self._compile(edge)
            state = step & _STATE_MASK
            total += step >> _STATE_BITS
        return total

    def chunk(self, chunk: str) -> int:
        """What a chunk's state map adds."""
        if chunk[1:].isalpha():
            if chunk[0] == " " or chunk[0].isalpha():
                return self.word(chunk)
        elif chunk[-1:] in (".", ",") and chunk[1:-1].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            return self.words[chunk[:-1]] + 1
        if self.special and self.special.search(chunk):
            parts = self.special.split(chunk)
            return len(parts) - 1 + sum(self.words[w] for p in parts for w in WORDS(p))
        return sum(map(self.words.__getitem__, WORDS(chunk)))

    def scan(self, text: str) -> np.ndarray:
        """The number of tokens up to the end of each chunk of a text."""
        if len(self.states) > CACHED_STATES:
            self.clear()
        if _LOOSE_SPACE(text):
            chunks = _CHUNK_STARTS.split(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *map(" ".__add__, rest)]
        return np.cumsum(np.fromiter(map(self.chunks.__getitem__, chunks), np.int64, len(chunks)))


_counters: dict[int, TokenCounter] = {}


def token_counter(tokenizer_json: str) -> TokenCounter:
    """The worker's counter of a tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(tokenizer_json)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    Null and empty texts have no bytes and no tokens.  Repeated rows and rows
    without an id are counted like any other; other columns are ignored; an
    empty table gives an empty result.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(source.value)
        for part, texts in text_slices(batches):
            tokens = [int(counter.scan(t)[-1]) for t in texts]
            yield pa.record_batch([*part.columns[:2], pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
