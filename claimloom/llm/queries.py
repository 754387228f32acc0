"""Queries that run each corpus operator over its full input table in a data directory.

Vocabularies are read from the directory in the ``TOKENIZER_DIR`` environment variable, unless
overridden by a query's ``tokenizer_dir`` argument.
"""

import hashlib
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from claimloom.llm.boilerplate import remove_boilerplate
from claimloom.llm.bpe import ByteLevelBpe, read_ranks
from claimloom.llm.decontamination import mark_contaminated
from claimloom.llm.html_text import extract_text
from claimloom.llm.jaccard import find_near_duplicates
from claimloom.llm.language_model import score_language
from claimloom.llm.neighbours import HashIndex
from claimloom.llm.quality import score_quality, train_quality_model
from claimloom.llm.secret_scan import SIGNATURES, scan_secrets
from claimloom.llm.texts import iter_lists
from claimloom.llm.token_files import read_token_files, write_token_files
from claimloom.session import scratch_folder
from claimloom.sources.tables import read_repartitioned, read_table, table_path

# Minimum score for a high-quality document. Set low because false negatives cost more.
QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 2

# DuckDB equivalent of ``texts_without_boilerplate``.
TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH pages AS (
    SELECT DISTINCT source, text, md5(text) AS page FROM documents WHERE text IS NOT NULL
), split AS (
    SELECT source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT source, page, string_split(text, chr(10)) AS parts FROM pages)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM split
), counted AS (
    SELECT *,
        count(DISTINCT page) OVER (PARTITION BY source, bare) AS line_pages,
        count(DISTINCT page) OVER (PARTITION BY source) AS host_pages
    FROM lines
), cleaned AS (
    SELECT source, page, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '') AS text
    FROM (
        SELECT *, bare <> '' AND line_pages >= 5 AND line_pages / host_pages > 0.02 AS is_dropped
        FROM counted
    )
    GROUP BY source, page
)
SELECT d.doc_id, d.source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped,
    c.text
FROM documents d
LEFT JOIN cleaned c ON c.source IS NOT DISTINCT FROM d.source AND c.page = md5(d.text)
"""


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_standard_bpe(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteLevelBpe:
    """Load the byte-level BPE tokenizer with the 50,000-token vocabulary."""
    return ByteLevelBpe(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    )


def is_held_out(num_folds: int) -> Column:
    """Return a predicate that selects one in ``num_folds`` documents by the CRC32 of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    def compute_digests(round_trips: pa.Array) -> pa.Array:
        ids, decoded = round_trips.flatten()
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256(
                token_ids.astype("<u4") for token_ids in iter_lists(ids)
            ),
            "decoded_sha256": _sha256(decoded.to_pylist()),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    digest_udf = arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    digests = digest_udf(
        load_standard_bpe(spark, tokenizer_dir).round_trip("text")
    ).alias("trip")
    return (
        _read_repartitioned(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "trip.*")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with a 20% holdout, then score every document."""
    labels = _table(spark, data_dir, "labels").filter(~is_held_out(5))
    model = train_quality_model(_table(spark, data_dir, "documents"), labels)
    return score_quality(
        _read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of signature matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [signature.kind for signature in SIGNATURES]
    return scan_secrets(_read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component id."""
    result = find_near_duplicates(_table(spark, data_dir, "documents"))
    return result.documents.select("doc_id", "n_shingles", "component_id")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with word- and byte-level language models fit on 90% of the corpus."""
    return score_language(
        _table(spark, data_dir, "documents"), ~is_held_out(10)
    ).select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_file_offsets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    path = scratch_folder(spark, "tokens")
    vocab_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        _table(spark, data_dir, "documents"), path, vocab_path, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path, packed=True).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = extract_text(_read_repartitioned(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "title", "text", n_chars)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat in over 2% of the documents from the same source."""
    cleaned_df = remove_boilerplate(_table(spark, data_dir, "documents"), host="source")
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the matching benchmark items."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    item_ids = array_distinct("overlaps.item_id")
    lengths = transform("overlaps", lambda overlap: overlap["end"] - overlap["start"])
    return mark_contaminated(docs, _table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        size(item_ids).cast("long").alias("n_items"),
        coalesce(array_max(lengths), lit(0)).cast("long").alias("longest_overlap"),
        array_join(item_ids.cast("array<string>"), ",").alias("items"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return HashIndex.build(vectors, k=10).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def _read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_repartitioned(spark, table_path(data_dir, name))


def _sha256(contents: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
