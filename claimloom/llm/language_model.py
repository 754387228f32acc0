"""Score documents with a PPM byte model and a unigram word model, both trained on the corpus.

Neither model is collected on a single node. Documents are hash-partitioned into blocks of bounded
size, and each block emits its distinct words and byte n-grams with their training counts. Spark
sums the counts, converts them to log probabilities, and joins these back to the blocks. This
pre-aggregation limits a frequent word or context to one row per block, however often it occurs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from claimloom.llm.ppm import MAX_ORDER, TrieLevel, byte_ngrams, ngram_log_probabilities
from claimloom.llm.runtime import choose_group_count, materialize, prepare_workers
from claimloom.llm.texts import split_words, lengths_to_offsets, iter_slice_bounds
from claimloom.operators.joins import join_aggregate

_KINDS = ("word", "gram")
_MIN_BLOCK_BYTES, _SLICE_BYTES = 2**19, 2**21
_ROW_BYTES = 32


def score_language(
    docs: DataFrame,
    training_filter: Column,
    order: int = 4,
    smoothing: float = 0.1,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Train on the rows matching ``training_filter`` and score the ``text`` of every row.

    A-Z are lowercased. The result has one row per input row, regardless of its id:

    - ``doc_id``, and ``is_training``, which is false where ``training_filter`` is null.
    - ``score``: the log10 probability of the text's bytes and end marker under PPM with contexts
      of up to ``order`` bytes; and ``bits_per_byte``, the corresponding code length.
    - ``n_tokens``: the number of words, split on ASCII whitespace, plus one end token. ``n_known``
      of them occur among the ``train_tokens`` tokens of the training rows.
    - ``base_score``: the unigram log10 probability of the tokens, with ``smoothing`` added to
      every count and to one extra entry for all out-of-vocabulary tokens.

    Null text is treated as empty, and duplicate rows are counted each time. Without training rows,
    the byte distribution is uniform.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 2 and {MAX_ORDER}")
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        coalesce(training_filter, lit(False)).alias("is_training"),
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = choose_group_count(
        docs.sparkSession, total_bytes, _MIN_BLOCK_BYTES, block_bytes
    )
    texts = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), num_blocks))

    term_counts = materialize(
        texts.groupBy("block").applyInArrow(
            lambda block: _count_block_terms(block, order),
            "block long, word binary, gram long, count long",
        )
    )
    word_entries, train_tokens = _build_word_entries(term_counts, smoothing)
    entries = word_entries.unionByName(
        _build_ngram_entries(term_counts, order, num_blocks), True
    )
    scored = (
        texts.groupBy("block")
        .cogroup(materialize(entries).groupBy("block"))
        .applyInArrow(
            lambda block, block_entries: _score_block(block, block_entries, order),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, is_training boolean, "
            "n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
        )
    )
    return scored.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _build_word_entries(
    term_counts: DataFrame, smoothing: float
) -> tuple[DataFrame, int]:
    """Return ``(block, word, log10, known)`` unigram entries and the training token count."""
    block_words = term_counts.filter(col("word").isNotNull())
    totals = materialize(block_words.groupBy("word").agg(F.sum("count").alias("count")))
    is_known = col("count") > 0
    train_tokens, vocab_size = totals.agg(
        coalesce(F.sum("count"), lit(0)), count_if(is_known)
    ).first()
    log_prob = log10(
        (col("count") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    )
    joined = block_words.select("block", "word").join(totals, "word")
    return (
        joined.select(
            "block", "word", log_prob.alias("log10"), is_known.alias("known")
        ),
        train_tokens,
    )


def _build_ngram_entries(
    term_counts: DataFrame, order: int, num_shards: int
) -> DataFrame:
    """Return ``(block, gram, log10)`` entries for the PPM model.

    The trie is sharded by the two nearest context bytes, so a branch has at most
    ``256 ** (order - 1)`` n-grams. Every shard receives the parent level (at most 65,536 entries).
    """
    block_ngrams = term_counts.filter(col("gram").isNotNull())
    totals = materialize(
        block_ngrams.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    bigram_counts = (
        totals.filter(col("count") > 0)
        .groupBy(shiftright("gram", 8 * (order - 1)))
        .agg(F.sum("count"))
        .toArrow()
    )
    bigram_level = TrieLevel(
        1, *(column.to_numpy() for column in bigram_counts.columns)
    )

    def estimate_log_probs(shard: pa.Table) -> pa.Table:
        ngrams = shard["gram"].to_numpy()
        counts = shard["count"].to_numpy()
        leaves = TrieLevel(order, ngrams[counts > 0], counts[counts > 0])
        return pa.table(
            {
                "gram": ngrams,
                "log10": ngram_log_probabilities(ngrams, leaves, bigram_level),
            }
        )

    shard_key = shiftright("gram", 8 * (order - 2)).bitwiseAND(0xFFFF)
    model = (
        totals.withColumn("shard", pmod(xxhash64(shard_key), num_shards))
        .groupBy("shard")
        .applyInArrow(estimate_log_probs, "gram long, log10 double")
    )
    return join_aggregate(block_ngrams.select("block", "gram"), model, ["gram"])


def _iter_term_batches(
    texts: pa.ChunkedArray, kind: str, order: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of words or n-grams with per-text offsets. Every text has at least one term."""
    for start, end in iter_slice_bounds(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), _SLICE_BYTES
    ):
        batch = texts[start:end].combine_chunks()
        if kind == "gram":
            ngrams, offsets = byte_ngrams(pc.ascii_lower(batch), order)
            yield pa.array(ngrams), offsets
        else:
            words, offsets = split_words(batch)
            # The end token is represented by an empty byte string.
            token_indices = np.insert(np.arange(len(words)), offsets[1:], len(words))
            tokens = pa.concat_arrays([words, pa.array([b""])]).take(token_indices)
            yield tokens, offsets + np.arange(len(offsets))


def _count_block_terms(block: pa.Table, order: int) -> pa.Table:
    tables = []
    for kind in _KINDS:
        partial_counts = []
        for is_training in (True, False):
            texts = block["text"].filter(pc.equal(block["is_training"], is_training))
            for terms, _ in _iter_term_batches(texts, kind, order):
                distinct, counts = terms.value_counts().flatten()
                partial_counts.append(
                    pa.table({kind: distinct, "n": counts.to_numpy() * is_training})
                )
        groups = pa.concat_tables(partial_counts).group_by(kind, use_threads=False)
        tables.append(
            groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "count"})
        )
    term_counts = pa.concat_tables(tables, promote_options="default")
    return term_counts.append_column(
        "block", pa.repeat(block["block"][0], len(term_counts))
    )


def _score_block(block: pa.Table, entries: pa.Table, order: int) -> pa.Table:
    def aggregate_per_text(kind: str, *column_names: str) -> np.ndarray:
        """Return each text's term count and the sums of the given model columns over its terms."""
        lookup = entries.select([kind, *column_names]).filter(entries[kind].is_valid())
        columns = [lookup[name].to_numpy().astype(float) for name in column_names]
        batch_results = []
        for terms, offsets in _iter_term_batches(block["text"], kind, order):
            indices = pc.index_in(terms, lookup[kind]).to_numpy()
            sums = [
                np.add.reduceat(column[indices], offsets[:-1]) for column in columns
            ]
            batch_results.append([np.diff(offsets), *sums])
        return np.hstack(batch_results)

    n_tokens, n_known, base_score = aggregate_per_text("word", "known", "log10")
    n_symbols, score = aggregate_per_text("gram", "log10")
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "is_training": block["is_training"],
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "base_score": base_score,
            "score": score,
            "bits_per_byte": -score * np.log2(10) / n_symbols,
        }
    )
