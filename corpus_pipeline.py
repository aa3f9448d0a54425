"""The training-corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the corpus tables) and works on all
that its predecessor kept.  The order drops documents before the costlier steps:
toxic documents, near duplicates and documents with benchmark items go; personal
data in the rest is replaced; what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, packing, pseudonyms, queries, simhash, toxicity
from pitwall.llm.rows import read_table
from pitwall.plans.warehouse import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = toxicity.score(docs, queries.toxicity_model(spark, folder), score_col="__score")
    return scored.where(F.col("__score") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and their new length."""
    replaced = pseudonyms.pseudonymize(docs, queries.pseudonym_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their token ids and places: a sequence is the ids of its pieces in order of offset."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
