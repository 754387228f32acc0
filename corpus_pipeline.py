"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage reads the previous stage's output. Results are materialized as Parquet in the shared
folder, so no stage is recomputed and losing an executor only reruns its in-flight tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from claimloom.llm.boilerplate import remove_boilerplate
from claimloom.llm.decontamination import mark_contaminated
from claimloom.llm.jaccard import drop_near_duplicates
from claimloom.llm.quality import score_quality, train_quality_model
from claimloom.llm.queries import QUALITY_THRESHOLD, is_held_out, load_standard_bpe
from claimloom.llm.runtime import with_derived_columns
from claimloom.sources.tables import (
    read_repartitioned,
    read_table,
    materialize,
    table_path,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Keep all if none are labelled."""
    labels = read_table(spark, table_path(sf_dir, "labels")).filter(~is_held_out(5))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.filter(col("score") >= QUALITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that had only boilerplate."""
    cleaned = remove_boilerplate(docs, host="source")
    is_unchanged = col("n_dropped") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    marked = mark_contaminated(docs, read_table(spark, table_path(sf_dir, "benchmark")))
    return marked.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no tokens."""
    encoded = with_derived_columns(
        docs,
        load_standard_bpe(spark).round_trip("text"),
        lambda result: {
            "n_tokens": size(result["token_ids"]).cast("long"),
            "token_ids": result["token_ids"],
            "decodes_exactly": result["decoded"]
            == coalesce("text", lit("")).cast("binary"),
        },
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decodes_exactly"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_near_duplicates", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. ``sf_dir`` must contain ``documents``, ``labels`` and ``benchmark``."""
    docs = read_repartitioned(spark, table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
