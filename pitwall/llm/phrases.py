"""Collocations: phrases whose words occur together far more often than their parts alone.

The texts of a language form a weighted de Bruijn graph.  With phrases of up to
three words, a node is two words in a row, and an edge is three: it leads from the
node of its first two to the node of its last two and weighs as much as it occurs.

The graph is built from short runs of words to long ones, and only what occurs as
often as a phrase must is kept: a run can't be more frequent than the runs in it.
Words are counted first, and the frequent ones get numbers.  Then runs of two
frequent words are counted, then runs of three whose two pairs are both frequent.
Tasks know the frequent runs from a bitmap of fixed size, by hash: a rare run that
shares its place with a frequent one is counted in vain, but none is missed.

Where one edge carries at least half of a node's flow in or out, the two are one
path: the shorter phrase is part of a fixed longer one, and only the latter stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import text_parts
from pitwall.plans.warehouse import materialize

#: Bytes of text that a task counts up before it hands the counts on.
PART = 1 << 24
#: Places of the bitmap of frequent runs (a prime), and how many of them Spark puts in one row.
PLACES, ROW_PLACES = 134_217_689, 1 << 15

_SPACE, _END = 32, 10
#: Letters A to Z in lower case, tabs as spaces, and the marks that end a piece of text as line ends.
_PLAIN = bytes(_END if b in b".,;:!?\n\x0b\x0c\r" else _SPACE if b == 9 else b for b in bytes(range(256)).lower())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in turn, and whether each is the first of a piece of text."""
    texts = texts.fill_null("").cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer((texts.buffers()[2] or pa.py_buffer(b""))[int(ends[0]) : int(ends[-1])].to_pybytes().translate(_PLAIN), np.uint8)
    text_starts = (ends[:-1] - ends[0])[np.diff(ends) > 0]
    inside = (data != _SPACE) & (data != _END)
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    starting[text_starts] = inside[text_starts]
    starts = np.flatnonzero(starting)
    first = np.zeros(len(starts) + 1, bool)
    first[np.searchsorted(starts, text_starts)] = True
    first[np.searchsorted(starts, np.flatnonzero(data == _END))] = True
    sizes = np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])), first[:-1]


def _by_language(docs: DataFrame, lang_col: str, text_col: str, count: Callable[[str, pa.Array, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """The rows that ``count`` makes of the words of each language in each part of the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, PART):
            langs = part.column(0).dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                yield from count(lang, *split_words(part.column(1).filter(pc.equal(langs.indices, i)))).to_batches(max_chunksize=50_000)

    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).mapInArrow(counted, schema)


def frequent_words(docs: DataFrame, min_count: int, lang_col: str, text_col: str) -> DataFrame:
    """(lang, gram, a): the words that occur at least ``min_count`` times in a language.

    The row with the empty gram has the number of all words of the language.
    """

    def count(lang: str, words: pa.Array, first: np.ndarray) -> pa.Table:
        found = words.value_counts()
        gram, n = pa.concat_arrays([found.field(0), pa.array([""])]), pa.concat_arrays([found.field(1), pa.array([len(words)], pa.int64())])
        return pa.table({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})

    counts = _by_language(docs, lang_col, text_col, count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("a"))
    return materialize(counts.where((F.col("a") >= min_count) | (F.col("gram") == "")))


class Vocabulary:
    """Numbers, from 1, of the frequent words of all languages."""

    def __init__(self, words: pa.Table):
        words = words.sort_by("lang")
        self.words = pa.concat_arrays([pa.array([""]), *words["gram"].cast(pa.string()).chunks])
        langs = words["lang"].to_numpy()
        found, starts = np.unique(langs, return_index=True)
        self.ranges = {lang: (int(start) + 1, int(end) + 1) for lang, start, end in zip(found, starts, [*starts[1:], len(langs)])}

    def numbers(self, lang: str, words: pa.Array) -> np.ndarray:
        """The words' numbers; 0 for a rare word."""
        start, end = self.ranges.get(lang, (1, 1))
        return pc.add(pc.index_in(words, value_set=self.words[start:end]).cast(pa.int64()), start).fill_null(0).to_numpy()


def _places(columns: list, size: int):
    """The bitmap's place of each run of numbered words; columns of Arrow or of Spark alike."""
    place = columns[0] % PLACES
    for column in columns[1:size]:
        place = (place * 8_388_593 + column) % PLACES
    return place


def count_runs(docs: DataFrame, size: int, min_count: int, vocabulary: Broadcast, shorter: Broadcast | None, lang_col: str, text_col: str) -> DataFrame:
    """(lang, w0, w1, ..., a): the runs of ``size`` words that occur at least ``min_count`` times, by the words' numbers.

    ``shorter`` is the bitmap of the frequent runs of one word less.
    """
    names = [f"w{i}" for i in range(size)]

    def count(lang: str, words: pa.Array, first: np.ndarray) -> pa.Table:
        ids = vocabulary.value.numbers(lang, words)
        runs = max(len(ids) - size + 1, 0)
        may = np.ones(runs, bool)
        for i in range(size):
            may &= ids[i : i + runs] > 0
            if i:
                may &= ~first[i : i + runs]
        if shorter is not None:
            at = _places([ids[i : i + runs + 1] for i in range(size - 1)], size - 1) if runs else np.empty(1, np.int64)
            known = (shorter.value[at >> 3] >> (at & 7) & 1).astype(bool)
            may &= known[:-1] & known[1:]
        found = pa.table({name: ids[i : i + runs][may] for i, name in enumerate(names)})
        return found.group_by(names, use_threads=False).aggregate([([], "count_all")]).select([*names, "count_all"]).rename_columns([*names, "n"])

    # Two numbers share a column on their way through the shuffle.
    found = _by_language(docs, lang_col, text_col, count, ", ".join(f"{name} long" for name in [*names, "n"]))
    pairs = [(F.shiftleft(names[i], 32).bitwiseOR(F.col(names[i + 1])) if i + 1 < size else F.col(names[i])).alias(f"p{i}") for i in range(0, size, 2)]
    keys = [f"p{i}" for i in range(0, size, 2)]
    counts = found.select(*pairs, "n").groupBy(*keys).agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    halves = [(F.col(f"p{i - i % 2}") if i % 2 == 0 and i + 1 == size else F.shiftright(f"p{i}", 32) if i % 2 == 0 else F.col(f"p{i - 1}").bitwiseAND(F.lit((1 << 32) - 1))).alias(f"w{i}") for i in range(size)]
    return materialize(counts.select(*halves, "a"))


def frequent_places(runs: DataFrame, size: int) -> np.ndarray:
    """The bitmap of the places of ``runs``."""
    place = _places([F.col(f"w{i}") for i in range(size)], size)
    rows = runs.select(F.floor(place / ROW_PLACES).alias("row"), (place % ROW_PLACES).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((PLACES // ROW_PLACES + 1, ROW_PLACES // 8), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def frequent_grams(docs: DataFrame, longest: int, min_count: int, lang_col: str, text_col: str) -> DataFrame:
    """(lang, gram, a) for all runs of 1 to ``longest`` words that occur at least ``min_count`` times.

    The row with the empty gram has the number of all words of the language.
    """
    share = docs.sparkSession.sparkContext.broadcast
    found = words = frequent_words(docs, min_count, lang_col, text_col)
    vocabulary = share(Vocabulary(words.where(F.col("gram") != "").select("lang", "gram").toArrow()))
    shorter = None
    for size in range(2, longest + 1):
        runs = count_runs(docs, size, min_count, vocabulary, shorter, lang_col, text_col)
        found = found.unionByName(_spelled(runs, size, vocabulary))
        if size < longest:
            shorter = share(frequent_places(runs, size))
    return materialize(found)


def _spelled(runs: DataFrame, size: int, vocabulary: Broadcast) -> DataFrame:
    """(lang, gram, a) for runs of numbered words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        langs, starts = pa.array(list(known.ranges), pa.string()), np.array([start for start, _ in known.ranges.values()])
        for batch in batches:
            gram = pc.binary_join_element_wise(*[known.words.take(batch.column(i)) for i in range(size)], " ")
            lang = langs.take(pa.array(np.searchsorted(starts, batch.column(0).to_numpy(), "right") - 1))
            yield pa.record_batch([lang, gram, batch.column(size)], ["lang", "gram", "a"])

    return runs.mapInArrow(spell, "lang string, gram string, a long")


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _without_parts_of_paths(phrases: DataFrame, longest: int, share: int) -> DataFrame:
    """``phrases`` without those that lie inside a longer one with at least ``share`` percent of their count."""
    words = F.split("gram", " ")
    parts = [
        F.when(F.size(words) >= start + length - 1, F.when(F.size(words) > length, _part(words, start, length)))
        for length in range(2, longest)
        for start in range(1, longest - length + 2)
    ]
    if not parts:
        return phrases
    inside = phrases.select("lang", F.explode(F.array_compact(F.array(*parts))).alias("gram"), F.col("a").alias("__longer"))
    most = inside.groupBy("lang", "gram").agg(F.max("__longer").alias("__longer"))
    joined = phrases.join(most, ["lang", "gram"], "left")
    return joined.where(F.col("__longer").isNull() | (100 * F.col("__longer") < share * F.col("a"))).drop("__longer")


def mine_phrases(
    docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, share: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    A phrase has 2 to ``longest`` words within a piece of text between punctuation
    marks or line ends, and occurs ``a`` times.  Cut in two, its parts occur ``l``
    and ``r`` times; ``score`` is ``floor(1000000 * a * a / (l * r))`` at the cut
    that gives the least.  Equal scores go by ``a`` and then by the phrase's bytes.
    ``n`` is the number of words of the language.

    Null and empty texts have no words; a null language is ``und``; repeated rows
    count again; other columns are ignored.  An empty table gives an empty result.
    """
    if longest < 2:
        raise ValueError("phrases have at least two words")
    grams = frequent_grams(docs, longest, min_count, lang_col, text_col)
    phrases = _without_parts_of_paths(grams.where(F.contains("gram", F.lit(" "))), longest, share)
    words = F.split("gram", " ")
    cuts = phrases.select("lang", "gram", "a", words.alias("__words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("__cut")).select(
        "lang", "gram", "a", "__cut", _part(F.col("__words"), 1, F.col("__cut")).alias("__left"), _part(F.col("__words"), F.col("__cut") + 1, F.size("__words")).alias("__right")
    )
    # A part occurs at least as often as its phrase, so the frequent grams hold them all.
    left = grams.select("lang", F.col("gram").alias("__left"), F.col("a").alias("l"))
    right = grams.select("lang", F.col("gram").alias("__right"), F.col("a").alias("r"))
    score = F.expr("(1000000 * cast(a as decimal(38,0)) * a) div (cast(l as decimal(38,0)) * r)")
    scored = cuts.join(left, ["lang", "__left"]).join(right, ["lang", "__right"])
    lowest = scored.groupBy("lang", "gram", "a").agg(F.min(F.struct(score.alias("score"), "__cut", "l", "r")).alias("__at"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", F.col("gram").alias("phrase"), "a", "__at.l", "__at.r", "__at.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = grams.where(F.col("gram") == "").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
