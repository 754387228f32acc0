"""Tests for quality model training, full-text scoring and evaluation without label leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import quality, queries
from claimloom.llm.quality import (
    CHUNK,
    predict_probabilities,
    score_quality,
    train_quality_model,
)
from tests.helpers import column, pairwise_auc, read_stored_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_tuples,
    prose,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, count):
    return " ".join(f"{word.upper()}###" for word in words(seed, count))


def train(spark, rows, labels, **kwargs):
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return train_quality_model(
        documents(spark, rows), labels, **{"steps": 60, **kwargs}
    )


@pytest.fixture(scope="module")
def examples():
    rows = [(n, (prose if n % 2 else junk)(n, 20 + n)) for n in range(120)]
    return rows, [(n, n % 2) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train(spark, *examples)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    float64_model = quality.QualityModel(
        *(rng.normal(0, 0.2, weights.shape) for weights in model)
    )
    chunks = rng.integers(257, size=(6, CHUNK))
    labels = np.array([1, 0, 1])

    def compute_loss(weights):
        logits = quality._forward(weights, chunks).votes.reshape(3, 2).mean(axis=1)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        quality.loss_gradients(float64_model, chunks, labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                float64_model._replace(**{name: getattr(float64_model, name) + s})
            )
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


@pytest.mark.parametrize("length", [1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_byte(length):
    texts = [b"." * pos + b"x" + b"." * (length - pos - 1) for pos in range(length)]
    chunked = quality._ChunkedTexts(pa.array(texts))
    has_marker = (chunked.chunks(slice(None)) == ord("x")).any(axis=1)
    assert np.logical_or.reduceat(has_marker, chunked.offsets[:-1]).all()


def test_low_quality_text_after_long_clean_prefix_lowers_score(model):
    texts = [
        prose("a", 20_000),
        junk("b", 50),
        f"{prose('a', 2000)} {junk('b', 20_000)}",
    ]
    clean_score, junk_score, mixed_score = predict_probabilities(model, pa.array(texts))
    assert clean_score > 0.9 and junk_score < 0.1 and mixed_score < 0.1


def test_scores_all_edge_case_rows(spark, model):
    rows = make_edge_case_rows()
    scored_df = score_quality(documents(spark, rows), model)
    assert collect_tuples(scored_df, "doc_id", "text") == sort_rows(rows)
    scores = dict(collect_tuples(scored_df, "text", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""], rel=1e-4)
    assert score_quality(documents(spark, []), model).isEmpty()


def test_training_ignores_row_order_and_invalid_or_duplicate_labels(
    spark, examples, model
):
    rows, labels = examples
    ignored_labels = [(None, 1), (999, 0), (1, None), (3, 7), (5, 1)]
    retrained_model = train(
        spark, [*rows[::-1], (None, "no id")], labels + ignored_labels
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model, retrained_model)
    )


def test_training_sample_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(quality, "_fit", lambda chunks, *_: chunks.shape)
    rows = [(n % 20, prose(n, 2000)) for n in range(60)]
    labels = [(n, 1) for n in range(20)]
    assert train(spark, rows, labels, sample_documents=5, sample_chunks=3) == (
        15,
        CHUNK,
    )


def test_scores_default_to_one_half_without_labels(spark):
    untrained_model = train(spark, [(1, "text"), (2, None)], [])
    assert predict_probabilities(
        untrained_model, pa.array(["text", None])
    ).tolist() == [0.5, 0.5]


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, large_tables):
    labels = column(read_stored_rows(large_tables, "labels"), "doc_id", "quality")
    rows = queries.quality_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert pairwise_auc((row.score, labels[row.doc_id]) for row in held_out_rows) > 0.98
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )
