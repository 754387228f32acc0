"""Byte-level prediction by partial matching (PPM), with counts frozen after training.

A byte is predicted from the longest context in which it occurred in training. Each longer context
that was followed only by other bytes costs an escape (Howard's method D), and those bytes are
excluded from shorter contexts. After the empty context, the model falls back to a uniform
distribution over the remaining bytes.

An n-gram packs a byte and its context into one integer: the predicted byte is the most significant,
followed by the context from newest to oldest. A right shift moves towards the root of the trie.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.texts import flatten_bytes

# Sentinel bytes that never occur in UTF-8. START pads the initial context; END terminates a text.
START, END = 0xFE, 0xFF
MAX_ORDER = 6


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and end marker, and the per-text offsets."""
    data, offsets = flatten_bytes(texts)
    sentinels = np.tile(np.array([END] + [START] * order, np.uint8), len(offsets))
    padded = np.pad(
        np.insert(data, np.repeat(offsets, order + 1), sentinels)[1:], (0, 8)
    )
    windows = np.ndarray(len(padded) - 8, "<i8", padded, strides=(1,))
    text_indices = np.arange(len(offsets))
    starts = offsets[1:] + text_indices[1:] * (order + 1)
    ngrams = np.delete(
        windows[:-order], (starts[:, None] - np.arange(1, order + 1)).ravel()
    )
    ngrams &= 256 ** (order + 1) - 1
    return ngrams, offsets + text_indices


class TrieLevel(NamedTuple):
    """Distinct n-grams and their counts for contexts of ``depth`` bytes."""

    depth: int
    grams: np.ndarray
    counts: np.ndarray

    def parent(self) -> "TrieLevel":
        """Return the parent level by dropping the oldest context byte and summing the counts."""
        ngrams, inverse = np.unique(self.grams >> 8, return_inverse=True)
        return TrieLevel(
            self.depth - 1, ngrams, np.bincount(inverse, self.counts).astype(np.int64)
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up the count of each n-gram at this depth."""
        return _sum_by_key(self.grams, self.counts, ngrams)

    def node_sums(self, values: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Sum ``values`` over all bytes observed after each n-gram's context."""
        context_mask = 256**self.depth - 1
        return _sum_by_key(self.grams & context_mask, values, ngrams & context_mask)


def ngram_log_probabilities(
    ngrams: np.ndarray, leaves: TrieLevel, bigrams: TrieLevel
) -> np.ndarray:
    """Return the log10 probability of each n-gram's predicted byte given its context.

    ``bigrams`` is the complete depth-1 level of the trie. ``leaves`` is the deepest level, and only
    needs the branches that match the two most recent context bytes of ``ngrams``.
    """
    levels = [leaves]
    while levels[-1].depth > 2:
        levels.append(levels[-1].parent())
    levels += [bigrams, bigrams.parent()]

    log_probs = np.zeros(len(ngrams))
    is_unmatched = np.ones(len(ngrams), bool)
    excluded_distinct = excluded_total = np.zeros(len(ngrams), np.int64)
    for level, parent in zip(levels, [*levels[1:], None]):
        count = level.count(ngrams)
        all_distinct = level.node_sums(np.ones_like(level.counts), ngrams)
        distinct = all_distinct - excluded_distinct
        total = level.node_sums(level.counts, ngrams) - excluded_total
        is_active = is_unmatched & (distinct > 0)
        weight = np.where(count > 0, 2 * count - 1, distinct)
        log_probs[is_active] += np.log10(weight[is_active] / (2 * total[is_active]))
        is_unmatched &= count == 0
        # A context's bytes include those of all longer contexts, so they are the full exclusion set.
        excluded_distinct = all_distinct
        if parent is not None:
            excluded_total = level.node_sums(parent.count(level.grams >> 8), ngrams)
        ngrams = ngrams >> 8
    log_probs[is_unmatched] -= np.log10(256 - excluded_distinct[is_unmatched])
    return log_probs


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    order = np.argsort(keys)
    keys = keys[order]
    prefix_sums = np.concatenate([[0], np.cumsum(values[order])])
    return (
        prefix_sums[keys.searchsorted(lookup_keys, "right")]
        - prefix_sums[keys.searchsorted(lookup_keys, "left")]
    )
