"""Quality rules: base limits on text statistics, then robust multivariate outliers.

For each language and source the minimum-covariance-determinant (MCD) estimate
describes what its usual documents look like: centre and spread of the half of
the documents that lie closest together, so that up to almost half may be odd.
From each of three starts, concentration steps (measure all distances, keep the
nearest half, estimate again) lead to a core; the one with the smallest
determinant is used.  Documents too many spreads away, by Mahalanobis distance,
are rejected.  Every step runs over all documents as partial aggregates, so a
source of any size is never gathered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import text_slices
from pitwall.plans.warehouse import materialize

WINDOW = 5
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Each statistic's least spread, so that one that hardly varies in a source doesn't reject small deviations.
LEAST_SPREAD = {"word_length": 0.1, "symbols": 0.08, "dup_lines": 0.25, "repeats": 0.12}
#: The estimate of a source is averaged with its language's, which weighs as much as this many documents.
PRIOR_DOCUMENTS = 100
CORE = 0.5
STEPS = 4
#: The nearest part of a normal sample of four statistics has a smaller spread than the whole.  These factors make up
#: for it: for the nearest half, and for what lies within ``NEAR``, the squared distance of 97.5 % of the sample.
HALF_FACTOR, NEAR_FACTOR, NEAR = 2.109, 1.0645, 11.143
#: Squared distance beyond which a document is rejected: four normal statistics exceed it once in 1,000 times.
LIMIT = 18.5

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """The words that lie in a window of five words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    many = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i : i + len(many)] |= many
    return int(covered.sum())


def count(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for every row."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            columns = np.array([count(t) for t in texts], np.int64).reshape(-1, len(_COUNTS)).T
            yield pa.record_batch([*part.columns[:3], *map(pa.array, columns)], ["id", "lang", "source", *_COUNTS])

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(text_col).alias("text"),
    )
    return rows.mapInArrow(counted, "id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def _vector() -> list[Column]:
    """The statistics as numbers that don't grow with the text, roughly symmetric in usual documents."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n).alias("word_length"),
        F.log1p(F.col("n_symbols") / n).alias("symbols"),
        F.log1p(100 * F.col("n_dup_lines") / n).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / n).alias("repeats"),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's centre and inverse covariance."""
    away = [F.col(c) - F.col("centre")[i] for i, c in enumerate(LEAST_SPREAD)]
    k = len(away)
    return sum((away[i] * away[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k)), F.lit(0.0))


def _estimates(moments: DataFrame) -> DataFrame:
    """(lang, origin, start, centre, covariance, inverse, volume) from (lang, origin, start, centre, covariance)."""
    floor = np.diag(np.square(list(LEAST_SPREAD.values())))
    names = ["lang", "origin", "start", "centre", "covariance"]

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spreads = [np.array(c, float).reshape(floor.shape) + floor for c in batch.column("covariance").to_pylist()]
            inverse = pa.array([np.linalg.inv(s).ravel().tolist() for s in spreads], pa.list_(pa.float64()))
            volume = pa.array([float(np.linalg.slogdet(s)[1]) for s in spreads], pa.float64())
            yield pa.record_batch([*batch.columns, inverse, volume], [*names, "inverse", "volume"])

    schema = "lang string, origin string, start int, centre array<double>, covariance array<double>, inverse array<double>, volume double"
    return materialize(moments.select(*names).mapInArrow(invert, schema))


def _starts(rows: DataFrame) -> DataFrame:
    """Three first estimates of each group around its medians.

    Their covariances are those of the statistics taken as independent, of
    their directions from the centre, and of their values with far ones drawn in.
    """
    group, names = ["lang", "origin"], list(LEAST_SPREAD)
    k = len(names)
    middle = materialize(rows.groupBy(*group).agg(F.array(*[F.percentile_approx(c, 0.5) for c in names]).alias("centre")))
    away = [F.percentile_approx(F.abs(F.col(c) - F.col("centre")[i]), 0.5) * 1.4826 for i, c in enumerate(names)]
    spread = [F.sqrt(a * a + LEAST_SPREAD[c] ** 2) for a, c in zip(away, names)]
    scales = materialize(rows.join(middle, group).groupBy(*group, "centre").agg(F.array(*spread).alias("spread")))
    scaled = rows.join(scales, group).select(*group, "centre", "spread", *[((F.col(c) - F.col("centre")[i]) / F.col("spread")[i]).alias(c) for i, c in enumerate(names)])
    length = F.greatest(sum((F.col(c) ** 2 for c in names), F.lit(0.0)), F.lit(1e-12))
    pairs = [(i, j) for i in range(k) for j in range(k)]
    values = {
        0: [F.lit(float(i == j)) for i, j in pairs],
        1: [k * F.avg(F.col(names[i]) * F.col(names[j]) / length) for i, j in pairs],
        2: [F.avg(F.tanh(names[i]) * F.tanh(names[j])) for i, j in pairs],
    }
    found = scaled.groupBy(*group, "centre", "spread").agg(*[F.array(*v).alias(f"c{start}") for start, v in values.items()])
    real = [F.array(*[F.col(f"c{s}")[i * k + j] * F.col("spread")[i] * F.col("spread")[j] for i, j in pairs]) for s in values]
    starts = F.explode(F.array(*[F.struct(F.lit(s).alias("start"), c.alias("covariance")) for s, c in enumerate(real)]))
    return _estimates(found.select(*group, "centre", starts.alias("s")).select(*group, "s.start", "centre", "s.covariance"))


def _moments(factor: float, near: Column) -> list[Column]:
    """Aggregates for the centre and the covariance of the rows that are ``near``."""
    some = [F.when(near, F.col(c)) for c in LEAST_SPREAD]
    return [F.array(*map(F.avg, some)).alias("centre"), F.array(*[F.covar_pop(a, b) * factor for a in some for b in some]).alias("covariance")]


def usual_documents(rows: DataFrame) -> DataFrame:
    """The MCD estimate (lang, origin, centre, covariance, n) of each group (lang, origin) of statistic vectors."""
    group = ["lang", "origin"]
    found = _starts(rows)
    for _ in range(STEPS):
        measured = rows.join(found, group).withColumn("distance", _distance()).select(*group, "start", "distance", *LEAST_SPREAD)
        reach = materialize(measured.groupBy(*group, "start").agg(F.percentile_approx("distance", CORE).alias("reach")))
        near = measured.join(reach, [*group, "start"])
        found = _estimates(near.groupBy(*group, "start").agg(*_moments(HALF_FACTOR, F.col("distance") <= F.col("reach"))))
    best = materialize(found.groupBy(*group).agg(F.min_by(F.struct("centre", "inverse"), F.struct("volume", "start")).alias("best")).select(*group, "best.*"))
    measured = rows.join(best, group).withColumn("distance", _distance()).drop("centre")
    # The core alone wastes half of the usual documents; all that are near it give the final estimate.
    return materialize(measured.groupBy(*group).agg(*_moments(NEAR_FACTOR, F.col("distance") <= NEAR), F.count(F.lit(1)).alias("n")))


def _judges(rows: DataFrame) -> DataFrame:
    """(lang, source, centre, inverse) for each source of ``rows``: its own estimate averaged with its language's."""
    origins = F.explode(F.array(F.lit(""), F.concat(F.lit("="), "source")))
    found = usual_documents(rows.select("lang", origins.alias("origin"), *LEAST_SPREAD))
    own = found.where("origin <> ''")
    whole = found.where("origin = ''").select("lang", F.col("centre").alias("lang_centre"), F.col("covariance").alias("lang_covariance"))
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    mixed = own.join(whole, "lang").select(
        "lang",
        "origin",
        F.lit(0).alias("start"),
        *[F.transform(F.arrays_zip(F.col(c).alias("a"), F.col(f"lang_{c}").alias("b")), lambda p: weight * p["a"] + (1 - weight) * p["b"]).alias(c) for c in ("centre", "covariance")],
    )
    return _estimates(mixed).select("lang", F.expr("substring(origin, 2)").alias("source"), "centre", "inverse")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(id_col, the five counts, base_failed, distance, kept) for every row of ``docs``.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated
    windows; so null and empty texts fail.  ``distance`` (null if it failed) is
    the squared distance from the usual documents of the row's language and
    source (in a small source, those of its language count as well); ``kept`` is
    false beyond ``LIMIT``.  A null language or source counts
    as one of its own.  Repeated rows and rows without an id are judged like any
    other; other columns are ignored; an empty table gives an empty result.
    """
    counted = statistics(docs, id_col, text_col, lang_col, source_col)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stored = materialize(counted.select("*", failed.alias("base_failed"), *_vector()))
    judged = stored.join(_judges(stored.where("not base_failed")), ["lang", "source"], "left")
    distance = F.when(~F.col("base_failed"), _distance())
    return judged.select(F.col("id").alias(id_col), *_COUNTS, "base_failed", distance.alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)
    )
