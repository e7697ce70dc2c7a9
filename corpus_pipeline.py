"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame; run() stores each stage's
result and hands it to the next. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.llm import decontamination, jaccard_join, packing, site_quality, surrogates
from sectorwatch.llm.jobs import SURROGATE_KEY, tokenizer_file
from sectorwatch.llm.tables import stored, tables_of


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents of low quality and toxic ones."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", "source", "lang", F.struct(*others).alias("row"))
    kept = site_quality.judged(rows, tables_of(spark, tables, "labels"), ["text", "row"], doc_id="row.doc_id").where("keep")
    return kept.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that repeat benchmark items."""
    return decontamination.without_overlaps(docs, tables_of(spark, tables, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data and secrets, and counts characters anew."""
    changed = surrogates.pseudonymised(docs, SURROGATE_KEY)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places all documents in training sequences."""
    return packing.packed(packing.stored_pieces(docs, tokenizer_file("word_bpe_49k.json").decode()))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = tables_of(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
