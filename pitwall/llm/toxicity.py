"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms.  The factorization machine
also gives each pair of terms a weight, the product of two learned vectors, so a
combination such as an insult with the mention of a group can count although
neither term does alone.

Terms are the lower-cased words and word beginnings of the whole text, hashed to
buckets.  A bounded sample of the labelled texts is read once.  The model's terms
are the buckets that tell the classes apart, and those frequent ones of which two
together do so although each alone may not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import text_slices
from pitwall.plans.warehouse import materialize

BUCKETS = 1 << 18
#: Single terms: at most this many buckets, those with the largest z value of at least ``LEAST_Z``.
MAX_TERMS = 8192
LEAST_Z = 4.0
#: Terms of pairs: the most frequent buckets are tried, and at most ``MAX_PAIRS`` pairs kept that matter by ``LEAST_PAIR_Z``.
PAIR_TERMS, MAX_PAIRS, LEAST_PAIR_Z = 2048, 256, 6.0
#: The sample: at most this many labelled rows of each class, by hash of the id.
MAX_FITTED = 20_000
FACTORS = 16
STEM = 4

#: Words whose terms a Python worker keeps.
CACHED_WORDS = 300_000

_runs = re.compile(r"[^\W\d_]+").findall


class Terms(dict):
    """The buckets of the terms in a word between white space; with ``place``, their rows in the model instead."""

    def __init__(self, place: np.ndarray | None = None):
        super().__init__()
        self.place = place

    def __missing__(self, word: str) -> tuple[int, ...]:
        runs = _runs(word)
        terms = runs + [f"{r[:STEM]}-" for r in runs if len(r) > STEM]
        found = [zlib.crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS for t in terms]
        if self.place is not None:
            found = [i for i in self.place[found].tolist() if i >= 0] if found else found
        if len(self) < CACHED_WORDS:
            self[word] = tuple(found)
        return tuple(found)

    def of(self, text: str) -> np.ndarray:
        """The distinct terms of a text, sorted."""
        words = set(text.lower().split())
        return np.array(sorted(set(chain.from_iterable(map(self.__getitem__, words)))), np.int64)


@dataclass
class Machine:
    """A fitted factorization machine; ``place`` leads from a bucket to its row of weights, or to -1."""

    place: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def __post_init__(self) -> None:
        self.terms = Terms(self.place)

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        return float(probability(self.bias, self.linear, self.factors, self.terms.of(text)))


def probability(bias: float, linear: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> float:
    v = factors[terms]
    pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
    return 1 / (1 + np.exp(-np.clip(bias + linear[terms].sum() + pairs, -30, 30)))


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, terms: int, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, linear weights and factors by AdaGrad on the weighted log loss, one row at a time."""
    rng = np.random.default_rng(7)
    share = np.clip(np.average(labels, weights=weights), 1e-4, 1 - 1e-4)
    bias, linear, factors = float(np.log(share / (1 - share))), np.zeros(terms), rng.normal(0, 0.05, (terms, FACTORS))
    seen_bias, seen, seen_factors = 1.0, np.ones(terms), np.ones((terms, FACTORS))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            error = weights[i] * (probability(bias, linear, factors, at) - labels[i])
            seen_bias += error**2
            bias -= rate * error / seen_bias**0.5
            if not len(at):
                continue
            v = factors[at]
            step = error + decay * linear[at]
            seen[at] += step**2
            linear[at] -= rate * 5 * step / np.sqrt(seen[at])
            step = error * (v.sum(axis=0) - v) + decay * v
            seen_factors[at] += step**2
            factors[at] -= rate * step / np.sqrt(seen_factors[at])
    return bias, linear, factors


def sample_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> tuple[DataFrame, dict[int, int]]:
    """(id_col, label) of at most ``MAX_FITTED`` rows of each class, and how many rows each class has in all."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    sizes = {row["label"]: row["n"] for row in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = F.xxhash64(id_col)
    chosen = known.limit(0)
    for label, n in sorted(sizes.items()):
        # A little more than is needed passes the first cut, so that little is sorted.
        near = known.where((F.col("label") == label) & (F.pmod(order, F.lit(1_000_000)) <= min(1.0, 1.1 * MAX_FITTED / n) * 1_000_000))
        chosen = chosen.unionByName(near.orderBy(F.pmod(order, F.lit(1_000_000)), id_col).limit(MAX_FITTED))
    return chosen, sizes


def _all_terms(labelled: DataFrame) -> DataFrame:
    """(label, terms): the buckets of each text's terms as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for part, texts in text_slices(batches):
            yield pa.record_batch([part.column(0), pa.array([terms.of(t).astype("<i4").tobytes() for t in texts], pa.binary())], ["label", "terms"])

    return labelled.mapInArrow(read, "label int, terms binary")


def _term_counts(sample: DataFrame) -> DataFrame:
    """(bucket, clean, toxic): the texts of each class that hold each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, terms in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[label, np.frombuffer(terms, "<i4")] += 1
        used = np.flatnonzero(held.any(axis=0))
        yield pa.record_batch([pa.array(used), pa.array(held[0, used]), pa.array(held[1, used])], ["bucket", "clean", "toxic"])

    return sample.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _z(held1: np.ndarray, of1: np.ndarray, held0: np.ndarray, of0: np.ndarray) -> np.ndarray:
    """By how many standard errors two shares differ."""
    p = (held0 + held1 + 1) / (of0 + of1 + 2)
    return np.abs(held1 / np.maximum(of1, 1) - held0 / np.maximum(of0, 1)) / np.sqrt(p * (1 - p) * (1 / np.maximum(of1, 1) + 1 / np.maximum(of0, 1)))


def telling_pairs(rows: list[np.ndarray], labels: np.ndarray, terms: int) -> np.ndarray:
    """The terms below ``terms`` that matter in pairs.

    Of texts that hold one term of such a pair, the toxic ones hold the other more
    or less often than the clean ones, whichever of the two one starts from.  A
    telling term with just any other doesn't pass: from its own side nothing changes.
    """
    both = np.zeros((2, terms, terms), np.float32)
    for label in (0, 1):
        chosen = np.flatnonzero(labels == label)
        for start in range(0, len(chosen), 2000):
            part = np.zeros((min(2000, len(chosen) - start), terms), np.float32)
            for i, row in enumerate(chosen[start : start + 2000]):
                part[i, rows[row][rows[row] < terms]] = 1
            both[label] += part.T @ part
    alone = both.diagonal(axis1=1, axis2=2)
    z = _z(both[1], alone[1][:, None], both[0], alone[0][:, None])
    z = np.triu(np.minimum(z, z.T), 1)
    best = np.argsort(-z, axis=None, kind="stable")[:MAX_PAIRS]
    return np.unique(np.unravel_index(best[z.ravel()[best] >= LEAST_PAIR_Z], z.shape))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Machine:
    """Fit the machine on the texts of a bounded sample of the rows of ``labels`` whose label is 0 or 1.

    Null texts count as empty, other labels and rows without an id not at all.
    Without rows of both classes the score is the same for every text: 1 if all
    rows are toxic, else 0.
    """
    chosen, sizes = sample_labels(labels, id_col, label_col)
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    # The sample's ids are few by its bound, so the texts needn't be shuffled to meet them.
    labelled = texts.join(F.broadcast(chosen), id_col).select("label", "text")
    sample = materialize(_all_terms(labelled))
    found = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(found) < 2:
        return Machine(np.full(BUCKETS, -1, np.int64), 30.0 if 1 in found else -30.0, np.zeros(0), np.zeros((0, FACTORS)))
    # One row for each bucket at most, however many texts there are.
    counts = np.array([tuple(row) for row in _term_counts(sample).collect()], np.int64).reshape(-1, 3)
    counts = counts[np.lexsort((counts[:, 0], -counts[:, 1] - counts[:, 2]))]
    z = _z(counts[:, 2], found[1], counts[:, 1], found[0])
    telling = np.argsort(-z, kind="stable")[:MAX_TERMS]
    telling = telling[z[telling] >= LEAST_Z]
    frequent = min(PAIR_TERMS, len(counts))
    tried = np.concatenate([np.arange(frequent), telling[telling >= frequent]])
    place = np.full(BUCKETS, -1, np.int64)
    place[counts[tried, 0]] = np.arange(len(tried))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [place[np.frombuffer(terms, "<i4")] for terms in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([r[r >= 0].astype("<i4").tobytes() for r in rows], pa.binary())], ["label", "terms"])

    rows = sample.mapInArrow(select, "label int, terms binary").collect()
    # A fixed order, so that the fit doesn't depend on which task ends first.
    rows.sort(key=lambda row: (row["label"], bytes(row["terms"])))
    classes = np.array([row["label"] for row in rows])
    texts = [np.frombuffer(row["terms"], "<i4") for row in rows]
    kept = np.zeros(len(tried), bool)
    kept[np.flatnonzero(np.isin(tried, telling))] = True
    kept[telling_pairs(texts, classes, frequent)] = True
    number = np.where(kept, np.cumsum(kept) - 1, -1)
    place[place >= 0] = number[place[place >= 0]]
    texts = [number[t][kept[t]] for t in texts]
    weights = np.array([sizes[label] / found[label] for label in (0, 1)])[classes]
    return Machine(place, *fit_weights(texts, classes, weights / weights.mean(), int(kept.sum())))


def score(docs: DataFrame, machine: Machine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that the text is toxic.

    Null and empty texts get the score of a text without terms.  All rows and
    columns stay; a column that is already named ``score_col`` is replaced.  An
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def scored(texts):
        return texts.fillna("").map(shared.value.score)

    return docs.withColumn(score_col, scored(F.col(text_col)))
