"""Documents that contain benchmark items, found by their terms and judged by latent semantic similarity.

Terms are weighted by how few passages of the corpus hold them.  Whatever holds
half an item's weight within a range of words also holds a known part of the
item's heaviest terms there, so an inverted index of these finds every such
place, wherever in the item the common part lies.  There the heaviest common
subsequence of the item's terms and the document's is taken: most of the item's
weight is a copy; a smaller part is a paraphrase if it is similar to the whole
item in the latent space and, where the benchmark has answers, the answer is near.

That space comes from a randomised SVD of the TF-IDF matrix of the corpus's
passages.  It is computed from two passes over the whole corpus: each task sums
up its part of the product of the matrix with a thin one.

All words of the items are terms; common ones just weigh little.  A document is
read as text once; what later passes need, the places of the terms, is stored.
Benchmarks of any size are searched in blocks, so what every task holds stays
bounded, and repeated items are searched once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import text_slices
from pitwall.plans.warehouse import materialize

#: Items searched at a time.
BLOCK = 5000
#: Rows of the TF-IDF matrix that terms are hashed to, and latent coordinates.
ROWS, RANK = 4096, 48
PASSAGE = 32
#: Passages multiplied at a time, and the share of them from which on a term counts as common.
BLOCK_PASSAGES, DENSE = 4096, 0.01
#: The share of each item's weight whose terms are indexed; more than a match may miss.
INDEXED = 0.75
#: An item with n words is looked for within so many times n words, and so many more.
STRETCH, SLACK = 2, 8
LEAST_COSINE = 0.4
COPIED, PARAPHRASED = 0.8, 0.5
CACHED_WORDS = 300_000

_drop = re.compile(r"[\W_]+").sub


class Vocabulary(dict):
    """The number of a word's term, by the word as it stands in a text; -1 for other words."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> int:
        term = self.terms.get(word if word.isalnum() else _drop("", word), -1)
        if len(self) < CACHED_WORDS:
            self[word] = term
        return term

    def places(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The places, in words, and the numbers of a text's terms."""
        words = text.lower().split()
        terms = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        at = np.flatnonzero(terms >= 0)
        return at.astype(np.int32), terms[at]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, a bit of ``a`` at a time in one integer."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    rest = full
    for x in b.tolist():
        if x in places:
            both = rest & places[x]
            rest = ((rest + both) | (rest - both)) & full
    return len(a) - rest.bit_count()


def heaviest_common(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """The weight of the heaviest common subsequence of two lists of terms, and how many of ``b`` it takes from the start."""
    best = np.zeros(len(b) + 1)
    for term in a.tolist():
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights[term] * (b == term)))
    return float(best[-1]), int(np.argmax(best >= best[-1] - 1e-9))


@dataclass
class Items:
    """The different items of a block of a benchmark as terms."""

    #: All ids of each item.
    ids: list[list]
    #: The number of words within which each item is looked for.
    ranges: np.ndarray
    terms: list[np.ndarray]
    #: Empty for items without an answer.
    answers: list[np.ndarray]
    vocabulary: dict[str, int]

    @classmethod
    def read(cls, rows: list[tuple[object, str, str | None]]) -> Items:
        ids = defaultdict(list)
        for key, text, answer in rows:
            ids[text or "", answer].append(key)
        split = [text.lower().split() for text, _ in ids]
        known = {x for words in split for x in words} | {x for _, answer in ids for x in (answer or "").lower().split()}
        vocabulary = {w: i for i, w in enumerate(sorted({_drop("", x) for x in known} - {""}))}
        words = Vocabulary(vocabulary)
        terms = [words.places(text)[1] for text, _ in ids]
        answers = [words.places(answer or "")[1] for _, answer in ids]
        ranges = np.array([STRETCH * len(x) + SLACK for x in split], np.int64)
        return cls(list(ids.values()), ranges, terms, answers, vocabulary)


class ItemIndex:
    """Inverted index of the items' heaviest terms.

    A match misses at most 1 - ``PARAPHRASED`` of an item's weight.  The indexed
    terms weigh more than that, so it holds at least the difference of them.
    """

    def __init__(self, items: Items, weights: np.ndarray):
        self.ranges, self.weights = items.ranges, weights
        self.totals = np.array([weights[own].sum() for own in items.terms])
        self.needed = np.zeros(len(items.terms))
        entries = []
        for i, own in enumerate(items.terms):
            if len(own):
                heaviest = own[np.argsort(-weights[own], kind="stable")]
                sums = np.cumsum(weights[heaviest])
                last = min(int(np.searchsorted(sums, INDEXED * sums[-1])), len(own) - 1)
                self.needed[i] = sums[last] - (1 - PARAPHRASED) * sums[-1] - 1e-6
                entries += [(term, i) for term in np.unique(heaviest[: last + 1]).tolist()]
        entries.sort()
        self.items = np.array([i for _, i in entries], np.int16)
        self.starts = np.searchsorted([t for t, _ in entries], np.arange(len(weights) + 1))

    def candidates(self, places: np.ndarray, terms: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, first place, last place) of all parts that may hold an item, each up to twice its range long."""
        counts = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(np.arange(len(terms)), counts)
        item = self.items[np.arange(len(at)) + np.repeat(self.starts[terms] - np.cumsum(counts) + counts, counts)]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order].astype(np.int64)
        place, size, reach = places[at], int(places[-1]) + 1, self.ranges[item]
        ends = places[np.searchsorted(document, document[at], "right") - 1]
        stop = np.searchsorted(item * size + place, item * size + np.minimum(place + reach, ends), "right")
        sums = np.concatenate([[0.0], np.cumsum(self.weights[terms[at]])])
        good = np.flatnonzero(sums[stop] - sums[:-1] >= self.needed[item])
        if not len(good):
            return
        # Neighbouring places of one item in one document are covered together.
        key = np.stack([item[good], document[at[good]]])
        new = np.concatenate([[True], (np.diff(key) != 0).any(axis=0) | (np.diff(place[good]) > reach[good[1:]])])
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(good)) - 1
        for (i, d), a, b, r in zip(key[:, firsts].T.tolist(), place[stop[good[firsts]] - 1].tolist(), place[good[lasts]].tolist(), reach[good[firsts]].tolist()):
            for start in range(a - r, max(b, a - r) + 1, r):
                yield d, i, start, start + 2 * r


def _stored_places(docs: DataFrame, vocabulary: dict[str, int], id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, places, terms) of each document with a term, as binary 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(shared.value)
        for part, texts in text_slices(batches):
            found = [words.places(t) for t in texts]
            columns = [pa.array([f[k].tobytes() for f in found], pa.binary()) for k in (0, 1)]
            yield pa.record_batch([*part.columns[:2], *columns], ["id", "text_key", "places", "terms"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return materialize(rows.mapInArrow(read, "id long, text_key long, places binary, terms binary").where(F.length("terms") > 0))


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of documents with the places and terms of all one after the other, and each term's document.

    Documents start at multiples of ``PASSAGE``, further apart than a window.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            places = [np.frombuffer(p, np.int32) for p in part.column("places").to_pylist()]
            terms = np.concatenate([np.frombuffer(t, np.int32) for t in part.column("terms").to_pylist()])
            sizes = np.array([len(p) for p in places])
            lengths = np.array([p[-1] // PASSAGE + 2 for p in places], np.int64) * PASSAGE
            starts = np.cumsum(lengths) - lengths
            yield part, np.concatenate(places) + np.repeat(starts, sizes), terms, np.repeat(np.arange(len(places)), sizes)


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of float64 vectors held as binary, added up in a few tasks that each hold one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("data").to_pylist():
                total = np.frombuffer(data) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()])], ["data"])

    return sum((np.frombuffer(r["data"]) for r in parts.repartition(8).mapInArrow(add, "data binary").collect()), np.zeros(1))


def term_weights(stored: DataFrame, terms: int) -> np.ndarray:
    """Each term's inverse passage frequency over the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms + 1)
        for _, places, found, _ in _joined(batches):
            passages = places // PASSAGE
            pairs = np.sort(passages * terms + found)
            held[:terms] += np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] % terms, minlength=terms)
            held[terms] += np.count_nonzero(np.diff(passages, prepend=-1))
        yield pa.record_batch([pa.array([held.tobytes()])], ["data"])

    held = np.broadcast_to(_summed(stored.mapInArrow(count, "data binary")), terms + 1)
    return np.log((held[terms] + 1) / (held[:terms] + 1)) + 1


def _add_product(total: np.ndarray, thin: np.ndarray, passage: np.ndarray, rows: np.ndarray, value: np.ndarray) -> None:
    """Add (A' A) thin to ``total`` for the matrix A with ``value`` at (passage, rows); entries at one place add up.

    The columns of common terms hold most of the entries and are multiplied as a dense matrix, the others entry by entry.
    """
    size = int(passage[-1]) + 1
    counts = np.bincount(rows, minlength=len(thin))
    common = np.flatnonzero(counts > DENSE * size)
    column = np.full(len(thin), -1)
    column[common] = np.arange(len(common))
    column = column[rows]
    inside = column >= 0
    dense = np.bincount(passage[inside] * len(common) + column[inside], value[inside], size * len(common)).astype(np.float32).reshape(size, len(common))
    products = dense @ thin[common]
    order = np.flatnonzero(~inside)
    if len(order):
        firsts = np.flatnonzero(np.diff(passage[order], prepend=-1))
        products[passage[order][firsts]] += np.add.reduceat(value[order, None] * thin[rows[order]], firsts)
        order = order[np.argsort(rows[order], kind="stable")]
        firsts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        total[rows[order][firsts]] += np.add.reduceat(value[order, None] * products[passage[order]], firsts)
    total[common] += dense.T @ products


def _gram_times(stored: DataFrame, weights: np.ndarray, thin: np.ndarray) -> np.ndarray:
    """(A' A) thin for the matrix A of all passages: one row each, TF-IDF scaled to length one."""
    shared = stored.sparkSession.sparkContext.broadcast((weights, thin.astype(np.float32)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thin = shared.value
        total = np.zeros(thin.shape)
        for _, places, terms, _ in _joined(batches):
            starts = np.flatnonzero(np.diff(places // PASSAGE, prepend=-1))
            passage = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(terms)))
            value = weights[terms]
            value = (value / np.sqrt(np.add.reduceat(value**2, starts))[passage]).astype(np.float32)
            for start in range(0, len(starts), BLOCK_PASSAGES):
                part = slice(starts[start], starts[start + BLOCK_PASSAGES] if start + BLOCK_PASSAGES < len(starts) else None)
                _add_product(total, thin, passage[part] - start, terms[part] % ROWS, value[part])
        yield pa.record_batch([pa.array([total.tobytes()])], ["data"])

    return np.broadcast_to(_summed(stored.mapInArrow(multiply, "data binary")), thin.size).reshape(thin.shape)


def latent_terms(stored: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Each term's weighted latent coordinates, of equal spread, from a randomised SVD of the passages."""
    start = np.random.default_rng(11).normal(size=(ROWS, RANK))
    basis, _ = np.linalg.qr(_gram_times(stored, weights, start))
    squares, turn = np.linalg.eigh(basis.T @ _gram_times(stored, weights, basis))
    used = squares > 1e-9 * max(squares.max(initial=0), 1e-9)
    coordinates = (basis @ turn)[:, used] / np.sqrt(squares[used])
    return (weights[:, None] * coordinates[np.arange(len(weights)) % ROWS]).astype(np.float32)


def _cosine(a: np.ndarray, b: np.ndarray) -> float:
    return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-12))


def _search(stored: DataFrame, items: Items, weights: np.ndarray, latent: np.ndarray) -> DataFrame:
    shared = stored.sparkSession.sparkContext.broadcast((items, ItemIndex(items, weights), latent))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, index, latent = shared.value
        for part, places, terms, document in _joined(batches, 200):
            bounds = np.searchsorted(document, np.arange(part.num_rows + 1))
            found: dict[tuple[int, int], tuple[float, int, int]] = {}
            for d, i, start, end in index.candidates(places, terms, document):
                own = items.terms[i]
                a, b = np.clip(np.searchsorted(places, (start, end + 1)), bounds[d], bounds[d + 1])
                held = own[np.isin(own, terms[a:b])]
                if index.weights[held].sum() < PARAPHRASED * index.totals[i]:
                    continue
                at = a + np.flatnonzero(np.isin(terms[a:b], held))
                weight, last = heaviest_common(held, terms[at], index.weights)
                share = weight / index.totals[i]
                if share < PARAPHRASED or share <= found.get((d, i), (0,))[0]:
                    continue
                first = last - heaviest_common(held[::-1], terms[at[:last]][::-1], index.weights)[1]
                answer, near = items.answers[i], terms[a:b]
                a, b = at[first], at[last - 1] + 1
                if share < COPIED:
                    similar = _cosine(latent[own].sum(axis=0), latent[terms[a:b]].sum(axis=0)) >= LEAST_COSINE
                    if not similar or common_length(answer, near) < COPIED * len(answer):
                        continue
                origin = places[bounds[d]] - np.frombuffer(part.column("places")[d].as_py(), np.int32)[0]
                found[d, i] = (share, int(places[a] - origin), int(places[b - 1] - origin))
            rows = [(document, key, *match) for (document, i), match in found.items() for key in items.ids[i]]
            chosen = part.select(["id", "text_key"]).take(pa.array([r[0] for r in rows], pa.int64()))
            columns = [pa.array([r[k] for r in rows], t) for k, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.int64()), (4, pa.int64()))]
            yield pa.record_batch([*chosen.columns, *columns], ["id", "text_key", "item", "share", "first_word", "last_word"])

    return stored.mapInArrow(search, "id long, text_key long, item long, share double, first_word long, last_word long")


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """One row for each document and benchmark item in it.

    Returns id, text_key (a 64-bit hash of the text), item, share (of the item's
    weight, in order), first_word and last_word (where in the document).
    Null and empty texts and items without terms match nothing.  Repeated rows
    give a row each, and so do repeated items; other columns are ignored; an
    empty table gives an empty result.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    rows = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"), answer.cast("string").alias("answer")).where("text is not null")
    blocks = -(-rows.count() // BLOCK)
    found = docs.sparkSession.createDataFrame([], "id long, text_key long, item long, share double, first_word long, last_word long")
    for block in range(blocks):
        some = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        items = Items.read([tuple(r) for r in sorted(some, key=str)])
        if not items.vocabulary:
            continue
        stored = _stored_places(docs, items.vocabulary, id_col, text_col)
        weights = term_weights(stored, len(items.vocabulary))
        found = found.unionByName(materialize(_search(stored, items, weights, latent_terms(stored, weights))))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``; all columns stay as they are."""
    found = find_items(docs, benchmark, id_col, text_col).select(F.coalesce("id", F.lit(0)).alias("__id"), F.col("text_key").alias("__text")).distinct()
    keyed = docs.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(0)), "__text": F.xxhash64(text_col)})
    return keyed.join(found, ["__id", "__text"], "left_anti").select(*docs.columns)
