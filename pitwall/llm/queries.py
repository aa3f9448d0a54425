"""The corpus operators with their production settings, each over its whole table.

Each function takes a session and the folder of the corpus tables and returns a
DataFrame.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
import warnings
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_pairs, decontamination, html_extraction, licenses, packing, phrases, pseudonyms, quality, sharding, simhash, token_counts, toxicity, whitening
from pitwall.llm.rows import read_table

SHARDS = 40
TOKEN_LIMIT = 512
#: Pseudonyms are only as secret as the key in this environment variable.
KEY_VARIABLE = "PSEUDONYM_KEY"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, which is then sent to the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def _passing_key() -> str:
    warnings.warn(f"{KEY_VARIABLE} is not set: pseudonyms use a random key, so they can't be undone or linked with those of other runs", stacklevel=3)
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The deployment's key, or else a random one that is kept until the process ends."""
    return os.environ.get(KEY_VARIABLE) or _passing_key()


def held_out(id_col: str = "doc_id"):
    """Whether labels of a document are kept from fitting: a fifth of the ids, by hash."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Machine:
    """The toxicity model fitted on the labelled documents that are not held out."""
    return toxicity.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of all documents along a Hilbert curve, with row counts at most one apart."""
    found = sharding.shard(read_table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_pages(read_table(spark, folder, "pages"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in all documents, with coverage and span."""
    return licenses.scan(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge(read_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed the context of 512."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, one row for each item found."""
    found = decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "first_word", "last_word")


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by format-preserving pseudonyms."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(), count_col="n_replaced")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, both as digests."""
    ranks = byte_pairs.Ranks.parse(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.col("ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened values of every embedding; a deviation past 64 bits is null."""
    whitened = whitening.whiten(read_table(spark, folder, "embeddings"), components=16)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of two or three words in each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"), longest=3, min_count=10, top=2000)
