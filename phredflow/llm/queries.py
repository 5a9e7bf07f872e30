"""Corpus jobs over a tables folder: each reads whole tables and returns one row per document, piece or match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phredflow.llm import exact_copies, language, mixing, neighbours, packing, quality, repeated_bytes, repeated_lines, sharding, simhash, token_files
from phredflow.tables import read


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere too."""
    cleaned = repeated_bytes.remove_repeated_bytes(read(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_copies.exact_copies(read(spark, tables_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines and sentences that occur earlier, and where they were."""
    return repeated_lines.remove_repeated_lines(read(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from each document."""
    totals, _ = mixing.mix_sources(read(spark, tables_dir, "documents"))
    return totals.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    embeddings = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from compressed files."""
    files, code = token_files.write_token_files(read(spark, tables_dir, "documents"))
    return token_files.token_checksums(files, code)


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_copies(read(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return language.held_out_languages(read(spark, tables_dir, "documents"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return quality.held_out_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's token pieces in sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of each document; the shards' sizes in bytes are near equal."""
    placed = sharding.place_in_shards(read(spark, tables_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
