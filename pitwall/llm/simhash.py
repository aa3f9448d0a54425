"""Near-duplicate documents by SimHash fingerprints, found with the pigeonring filter.

A fingerprint is a bitwise majority over the hashes of a text's word shingles.
Two texts are linked when their fingerprints differ in at most two bits.

Candidates: the 64 bits form a ring of seven segments.  If two fingerprints
differ in at most 2 bits, some chain of consecutive segments starts where every
prefix of ``l`` segments holds at most ``2 l / 7`` differences.  So the first
three segments (27 or 28 bits) are equal, which is an equi-join key, and the
first six hold at most one difference, which prunes a pair before the full
Hamming check.

Equal fingerprints are one node, so copies never form pairs.  A key shared by
many different fingerprints is not paired either: each of its fingerprints
names itself and its 64 one-bit neighbours, and fingerprints that name a common
value are exactly those at most two bits apart.  At most 65 fingerprints can
name one value, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.rows import text_slices
from pitwall.plans.warehouse import materialize

SEED = 42
SEGMENTS = 7
MAX_BITS = 2
#: Keys with more fingerprints than this are linked through common one-bit neighbours instead of pairs.
PAIRED_UP_TO = 48

_EDGES = [round(i * 64 / SEGMENTS) for i in range(SEGMENTS + 1)]


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; 0 when it has no word.

    A-Z is lower-cased, words are separated by ASCII white space, shingles are
    ``shingle_words`` consecutive words joined by a space (a shorter text is one
    shingle), hashed with XXH64 and seed 42.  A bit is 1 when it is set in over
    half of the hashes, repeated shingles included.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 or len(words) == shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, text_key, fingerprint) for every row; text_key is a 64-bit hash of the text, fingerprint a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([part.column(0), part.column(1), pa.array(values)], ["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "id long, text_key long, fingerprint long")


def _mask(start: int, segments: int) -> int:
    """The bits of ``segments`` consecutive segments of the ring from ``start``, as a signed long."""
    bits = 0
    for s in range(start, start + segments):
        low, high = _EDGES[s % SEGMENTS], _EDGES[s % SEGMENTS + 1]
        bits |= (1 << high) - (1 << low)
    return bits - (1 << 64) if bits >> 63 else bits


def _chain_masks(segments: int, start: Column) -> Column:
    return F.element_at(F.array(*[F.lit(_mask(s, segments)).cast("long") for s in range(SEGMENTS)]), start + 1)


def links(values: DataFrame) -> DataFrame:
    """Edges (u, v) that connect all distinct ``fingerprint`` values at most two bits apart.

    Every pair within two bits is joined by an edge or through a common
    neighbour; no edge joins values that such pairs don't connect.
    """
    zero_chain = -(-SEGMENTS // MAX_BITS) - 1
    one_chain = -(-2 * SEGMENTS // MAX_BITS) - 1
    keyed = values.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"))
    keyed = materialize(keyed.withColumn("bits", F.col("fingerprint").bitwiseAND(_chain_masks(zero_chain, F.col("start")))))
    sizes = materialize(keyed.groupBy("start", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    small = keyed.join(sizes.where(F.col("n") <= PAIRED_UP_TO), ["start", "bits"]).select("start", "bits", "fingerprint")
    other = small.select("start", "bits", F.col("fingerprint").alias("other"))
    differ = F.col("fingerprint").bitwiseXOR(F.col("other"))
    pairs = (
        small.join(other, ["start", "bits"])
        .where("fingerprint > other")
        .where(F.bit_count(differ.bitwiseAND(_chain_masks(min(one_chain, SEGMENTS - 1), F.col("start")))) <= 1)
        .where(F.bit_count(differ) <= MAX_BITS)
        .select(F.col("fingerprint").alias("u"), F.col("other").alias("v"))
    )
    large = keyed.join(sizes.where(F.col("n") > PAIRED_UP_TO), ["start", "bits"]).select("fingerprint").distinct()
    flips = [F.lit(0).cast("long"), *[F.lit((1 << b) if b < 63 else -(1 << 63)).cast("long") for b in range(64)]]
    named = large.select("fingerprint", F.explode(F.array(*flips)).alias("flip"))
    stars = (
        named.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("named"))
        .agg(F.collect_set("fingerprint").alias("near"))
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("u"), F.array_min("near").alias("v"))
    )
    return pairs.unionByName(stars)


def components(prints: DataFrame) -> DataFrame:
    """(fingerprint, root, first_id): each distinct fingerprint, its component and the component's smallest id."""
    values = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("own_first")))
    roots = connected_components(links(values)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = rooted.groupBy("root").agg(F.min("own_first").alias("first_id"))
    return materialize(rooted.join(firsts, "root").select("fingerprint", "root", "first_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    id reachable over links of at most two differing bits, the row's own
    included.  Null and wordless texts have fingerprint zero and are linked like
    any other.  Repeated rows each get a row; a null id keeps its row and never
    is a component id unless the whole component has none.  Other columns are
    ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    found = prints.join(components(prints), "fingerprint")
    return found.select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first_id").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: the one with the smallest id.

    All columns stay as they are.  Repeated rows count as near duplicates of
    each other; in a group without any id the row with the smallest text hash
    stays.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    kept = (
        prints.join(components(prints), "fingerprint")
        .where(F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy("root")
        .agg(F.min(F.struct(F.coalesce("id", F.lit(0)).alias("__id"), F.col("text_key").alias("__text"))).alias("k"))
        .select("k.*")
    )
    keyed = docs.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(0)), "__text": F.xxhash64(text_col)})
    return keyed.join(kept, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select(*docs.columns)
