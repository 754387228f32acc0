"""Histograms stored as arrays of counts, and distance metrics to compare them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    count_if,
    floor,
    least,
    lit,
    log,
    transform,
    try_divide,
    when,
    zip_with,
)

# Lower bound on bin proportions, which keeps the stability index finite when a bin is empty.
MIN_BIN_PROPORTION = 1e-6


def score_bin(score: Column, num_bins: int) -> Column:
    """Return the equal-width bin index of a score in [0, 1]; 1 falls into the last bin."""
    return least(floor(score * num_bins), lit(num_bins - 1)).cast("int")


def edge_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending edges strictly below the value, or null if null."""

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        upper_bin = binary_search(mid + 1, high)
        return when(value > edges[mid], upper_bin).otherwise(binary_search(low, mid))

    return when(value.isNotNull(), binary_search(0, len(edges)))


def histogram(bin_index: Column, num_bins: int) -> Column:
    """Aggregate rows into an array of counts per bin."""
    return array(*[count_if(bin_index == i) for i in range(num_bins)])


def histogram_total(counts: Column) -> Column:
    """Return the total row count of a histogram."""
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def stability_index(baseline: Column, current: Column) -> Column:
    """Compute the population stability index (PSI); null if either histogram is null or empty."""

    def psi_term(p: Column, q: Column) -> Column:
        p, q = (
            when(proportion < MIN_BIN_PROPORTION, MIN_BIN_PROPORTION).otherwise(
                proportion
            )
            for proportion in (p, q)
        )
        return (q - p) * log(q / p)

    return _array_sum(
        zip_with(_normalize_counts(baseline), _normalize_counts(current), psi_term)
    )


def cdf_gap(baseline: Column, current: Column) -> Column:
    """Compute the binned Kolmogorov-Smirnov distance; null if either histogram is null or empty."""
    diffs = zip_with(
        _normalize_counts(baseline), _normalize_counts(current), lambda p, q: q - p
    )
    return array_max(
        transform(diffs, lambda _, i: F.abs(_array_sum(F.slice(diffs, 1, i + 1))))
    )


def _normalize_counts(counts: Column) -> Column:
    return transform(counts, lambda count: try_divide(count, histogram_total(counts)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
