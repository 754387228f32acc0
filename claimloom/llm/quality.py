"""Document quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. A chunk's bytes pass through an embedding, a
convolution, global max pooling and a hidden layer to produce one logit. The probability is the
sigmoid of the mean chunk logit, so the whole text contributes regardless of its length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from claimloom.llm.runtime import prepare_workers
from claimloom.llm.texts import (
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

CHUNK, _OVERLAP = 256, 16
_WIDTH, _STRIDE = 16, 4
_CHANNELS, _FILTERS, _HIDDEN = 8, 48, 32
# Padding token for texts shorter than a chunk, distinct from the 256 byte values.
_PADDING = 256
_CHUNKS_PER_BATCH = 64
_DOCUMENTS_PER_STEP = 32
_CHUNKS_PER_STEP = 4
_LEARNING_RATE = 0.01


class QualityModel(NamedTuple):
    """The network's weights (about 10,000 parameters)."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    vote: np.ndarray
    vote_bias: np.ndarray


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's ``text`` is high quality.

    The score depends only on that text. All rows are preserved and no shuffle is needed. Null text
    is scored as an empty string.
    """
    prepare_workers(docs.sparkSession)
    score_udf = arrow_udf(
        lambda texts: pa.array(predict_probabilities(model, texts)), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 6000,
    sample_chunks: int = 8,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit the network to ``labels`` (doc_id, quality) on a bounded sample of the labelled ``docs``.

    Samples up to ``sample_documents`` rows by id hash, and up to ``sample_chunks`` evenly spaced
    chunks per row. Null ids and labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 0 (low quality). With no labelled documents, the model predicts 0.5 for every text.
    """
    prepare_workers(docs.sparkSession)
    sample_key = xxhash64("doc_id", lit(seed))
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(sample_documents)
    )
    sample_chunks_udf = arrow_udf(
        lambda texts: _sample_chunks_evenly(texts, sample_chunks), "array<smallint>"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", sample_chunks_udf("text").alias("symbols"))
        .orderBy(sample_key, "symbols")
        .limit(sample_documents)
        .toArrow()
    )
    symbols, offsets = flatten_lists(sample["symbols"].combine_chunks())
    chunks = symbols.to_numpy().reshape(-1, CHUNK)
    return _fit(chunks, offsets // CHUNK, sample["quality"].to_numpy(), steps, seed)


def predict_probabilities(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Return each text's quality probability, processing chunks in mini-batches."""
    chunked = _ChunkedTexts(texts)
    logits = np.empty(chunked.offsets[-1])
    for start in range(0, len(logits), _CHUNKS_PER_BATCH):
        batch = slice(start, start + _CHUNKS_PER_BATCH)
        logits[batch] = _forward(model, chunked.chunks(batch)).votes
    return _sigmoid(
        np.add.reduceat(logits, chunked.offsets[:-1]) / np.diff(chunked.offsets)
    )


class _ChunkedTexts:
    """A batch of texts split into overlapping chunks.

    Every text has at least one chunk, and its last chunk is aligned to the end of the text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, byte_offsets = flatten_bytes(texts)
        lengths = np.diff(byte_offsets)
        stride = CHUNK - _OVERLAP
        counts = np.maximum(1, -(-(lengths - _OVERLAP) // stride))
        self.offsets = lengths_to_offsets(counts)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        chunk_idx = np.arange(len(text_idx)) - self.offsets[text_idx]
        self._starts = byte_offsets[text_idx] + np.clip(
            lengths[text_idx] - CHUNK, 0, chunk_idx * stride
        )
        self._lengths = lengths[text_idx]
        self._runs = sliding_window_view(np.pad(data, (0, CHUNK)), CHUNK)

    def chunks(self, indices: slice | np.ndarray) -> np.ndarray:
        symbols = self._runs[self._starts[indices]].astype(np.int16)
        symbols[np.arange(CHUNK) >= self._lengths[indices, None]] = _PADDING
        return symbols


def _sample_chunks_evenly(texts: pa.Array, max_chunks: int) -> pa.Array:
    chunked = _ChunkedTexts(texts)
    counts = np.diff(chunked.offsets)
    sample_sizes = np.minimum(counts, max_chunks)
    offsets = lengths_to_offsets(sample_sizes)
    text_idx = np.repeat(np.arange(len(sample_sizes)), sample_sizes)
    sample_idx = np.arange(len(text_idx)) - offsets[text_idx]
    indices = chunked.offsets[text_idx] + (2 * sample_idx + 1) * counts[text_idx] // (
        2 * sample_sizes[text_idx]
    )
    return list_array(chunked.chunks(indices).ravel(), offsets * CHUNK)


class _Activations(NamedTuple):
    windows: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    votes: np.ndarray


def _forward(model: QualityModel, chunks: np.ndarray) -> _Activations:
    embedded = model.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, _WIDTH * _CHANNELS, axis=1)[
        :, :: _STRIDE * _CHANNELS
    ]
    responses = windows.reshape(-1, _WIDTH * _CHANNELS) @ model.filters
    responses = responses.reshape(len(chunks), -1, _FILTERS)
    pooled = responses.max(axis=1)
    hidden = np.maximum(pooled @ model.hidden + model.hidden_bias, 0)
    return _Activations(
        windows, responses, pooled, hidden, hidden @ model.vote + model.vote_bias
    )


def loss_gradients(
    model: QualityModel, chunks: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute the gradients of the mean log loss. All documents must have the same chunk count."""
    activations = _forward(model, chunks)
    chunks_per_doc = len(chunks) // len(labels)
    errors = (
        _sigmoid(activations.votes.reshape(-1, chunks_per_doc).mean(axis=1)) - labels
    )
    grad_logits = np.repeat(errors / len(chunks), chunks_per_doc).astype(
        model.vote.dtype
    )
    grad_hidden = np.outer(grad_logits, model.vote) * (activations.hidden > 0)
    grad_pooled = grad_hidden @ model.hidden.T
    # Max pooling backpropagates each filter's gradient only to its argmax window.
    chunk_idx = np.arange(len(chunks))[:, None]
    window_idx = activations.responses.argmax(axis=1)
    symbols = sliding_window_view(chunks, _WIDTH, axis=1)[
        chunk_idx, window_idx * _STRIDE
    ].ravel()
    kernels = model.filters.reshape(_WIDTH, _CHANNELS, _FILTERS).transpose(1, 2, 0)
    grad_channels = [
        np.bincount(symbols, (grad_pooled[:, :, None] * kernel).ravel(), _PADDING + 1)
        for kernel in kernels
    ]
    return QualityModel(
        embedding=np.stack(grad_channels, axis=1),
        filters=np.einsum(
            "cfw,cf->wf", activations.windows[chunk_idx, window_idx], grad_pooled
        ),
        hidden=activations.pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        vote=activations.hidden.T @ grad_logits,
        vote_bias=grad_logits.sum(keepdims=True),
    )


def _fit(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> QualityModel:
    """Train with Adam and linear learning rate decay on randomly sampled documents and chunks."""
    rng = np.random.default_rng(seed)

    def init_weights(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    model = QualityModel(
        embedding=init_weights(0.3, _PADDING + 1, _CHANNELS),
        filters=init_weights(
            (_WIDTH * _CHANNELS) ** -0.5, _WIDTH * _CHANNELS, _FILTERS
        ),
        hidden=init_weights(_FILTERS**-0.5, _FILTERS, _HIDDEN),
        hidden_bias=init_weights(0, _HIDDEN),
        vote=init_weights(0, _HIDDEN),
        vote_bias=init_weights(0, 1),
    )
    if not len(labels):
        return model
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, steps + 1):
        doc_idx = rng.integers(len(labels), size=_DOCUMENTS_PER_STEP)
        chunk_doc_idx = np.repeat(doc_idx, _CHUNKS_PER_STEP)
        batch = chunks[rng.integers(offsets[chunk_doc_idx], offsets[chunk_doc_idx + 1])]
        gradients = loss_gradients(model, batch, labels[doc_idx])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
