"""Corpus jobs over a folder of stored tables; each takes (spark, tables) and returns a DataFrame.

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), benchmark
(item_id, text), pages (page_id, url, html) and embeddings (vec_id, embedding). Jobs
that need a public tokenizer read its file from a folder, by default the one TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.llm import (decontamination, filter_audit, jaccard_join, lexical_search, neighbours, packing, page_text, piece_codec, sharding,
                             site_quality, surrogates, token_counts)
from sectorwatch.llm.tables import tables_of

SHARDS = 24
SURROGATE_KEY = "corpus-surrogates"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of the folder, read on the driver; it is sent to the tasks."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def document_shards(spark: SparkSession, tables: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle, with its size and checksum.

    A null text counts as empty. grown_shard is null: a shard count change deals all rows anew.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = tables_of(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("content"))
    placed = sharding.shuffled_shards(rows, shards, ["doc_id", "text_crc32", "size", "content"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, similarity of at least 0.8."""
    return jaccard_join.near_duplicates(tables_of(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    return packing.packed(packing.stored_pieces(tables_of(spark, tables, "documents"), definition))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extracted(tables_of(spark, tables, "pages"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(tables_of(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(tables_of(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents repeat benchmark items."""
    return decontamination.benchmark_overlaps(tables_of(spark, tables, "documents"), tables_of(spark, tables, "benchmark"))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each document, and the chances that it is of low quality or toxic."""
    return site_quality.judged(tables_of(spark, tables, "documents"), tables_of(spark, tables, "labels"), ["doc_id"])


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return surrogates.pseudonymised(tables_of(spark, tables, "documents"), SURROGATE_KEY).select("doc_id", "text", "n_entities")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    coded = piece_codec.encoded_and_decoded(tables_of(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each quality filter removes from every source, in every order of the filters."""
    return filter_audit.filter_interactions(tables_of(spark, tables, "documents"), tables_of(spark, tables, "labels"))


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty highest-scoring documents for every benchmark item."""
    return lexical_search.ranked_documents(tables_of(spark, tables, "documents"), tables_of(spark, tables, "benchmark"))
