"""Test language scores against reference PPM and unigram implementations."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from claimloom.llm import queries
from claimloom.llm.language_model import score_language
from claimloom.llm.ppm import (
    END,
    START,
    TrieLevel,
    byte_ngrams,
    ngram_log_probabilities,
)
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_byte_ngrams(text, order):
    data = bytes([START] * order) + (text or "").encode().lower() + bytes([END])
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def reference_log_prob(trie, context, byte):
    log_prob, excluded = 0.0, set()
    for start in range(len(context) + 1):
        counts = {
            b: n for b, n in trie.get(context[start:], {}).items() if b not in excluded
        }
        if byte in counts:
            return log_prob + math.log10((counts[byte] - 0.5) / sum(counts.values()))
        if counts:
            log_prob += math.log10(len(counts) / 2 / sum(counts.values()))
        excluded |= set(counts)
    return log_prob - math.log10(256 - len(excluded))


def compute_reference_scores(rows, is_training, order=4):
    trie, counts = defaultdict(Counter), Counter()
    for text in (text for doc_id, text in rows if is_training(doc_id)):
        counts.update(tokenize(text))
        for context, byte in extract_byte_ngrams(text, order):
            for start in range(order + 1):
                trie[context[start:]][byte] += 1
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = sum(
            n * reference_log_prob(trie, *ngram)
            for ngram, n in Counter(extract_byte_ngrams(text, order)).items()
        )
        values = (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
            score,
        )
        yield dict(zip(COLUMNS, values))


@pytest.mark.parametrize(
    "context", [b"abra", b"xbra", b"xxxa", b"xxxx", bytes([START] * 4)]
)
def test_conditional_probabilities_sum_to_one(context):
    train_ngrams = byte_ngrams(pa.array(["abracadabra", "cobras abroad", ""]), 4)[0]
    leaves = TrieLevel(4, *np.unique(train_ngrams, return_counts=True))
    ngrams = int.from_bytes(context, "little") + (np.arange(256) << 32)
    log_probs = ngram_log_probabilities(
        ngrams, leaves, leaves.parent().parent().parent()
    )
    assert np.sum(10**log_probs) == pytest.approx(1)


@pytest.mark.parametrize("order, block_bytes", [(2, 2**25), (4, 9000), (6, 30_000)])
def test_edge_case_rows_match_reference_across_block_sizes(spark, order, block_bytes):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[:7],
                *(prose(n, 150) for n in range(20)),
            ]
        )
    )
    rows += [
        rows[-1],
        (3, "same id"),
        (None, "no id: not trained on"),
        (300, "unseen ☃ bytes"),
    ]
    is_training = col("doc_id") % 3 != 0
    scored_df = score_language(
        documents(spark, rows), is_training, order, block_bytes=block_bytes
    )
    expected = compute_reference_scores(
        rows, lambda doc_id: doc_id and doc_id % 3, order
    )
    assert_same_rows(scored_df.select(*COLUMNS), list(expected))


def test_text_longer_than_block_is_not_truncated(spark):
    docs_df = documents(
        spark, [(1, "ab " * 1_000_000), (2, "ab"), (3, "ab " * 1_000_000)]
    )
    scored_rows = score_language(docs_df, lit(True), block_bytes=2**20).collect()
    assert sorted(row.n_known for row in scored_rows) == [2, 1_000_001, 1_000_001]


def test_byte_distribution_is_uniform_without_training_rows(spark):
    scored_rows = score_language(
        documents(spark, [(1, "four"), (2, None)]), lit(False)
    ).collect()
    assert [row.bits_per_byte for row in scored_rows] == [pytest.approx(8)] * 2
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scored_rows} == {
        (0, 0, 0.0)
    }
    assert score_language(documents(spark, []), lit(True)).isEmpty()


def test_language_scores_query_matches_reference(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_tables, "documents")
    ]
    expected = compute_reference_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10
    )
    assert_same_rows(
        queries.language_scores(spark, small_tables).select(*COLUMNS), list(expected)
    )
