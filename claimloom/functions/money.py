"""Exact monetary sums, so running totals can be subtracted without losing precision."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, log2, rint, when

from claimloom.functions.columns import sum_columns, zero_if_null

_MAX_REGULAR_AMOUNT = 1e9

# Amounts of 2**59 or more are integers. They are grouped into bands of 32 binary orders of
# magnitude, each of which fits in a decimal once scaled down by a power of two.
_OUTSIZED_BITS, _BAND_BITS = 59, 32
_LARGE_AMOUNT_THRESHOLD = 2.0**_OUTSIZED_BITS


def is_finite_amount(amount: Column) -> Column:
    """Check whether an amount is a finite number."""
    return F.abs(amount) < float("inf")


def find_magnitude_bands(df: DataFrame, amount_col: str = "claim_amount") -> list[int]:
    """Return the magnitude bands in a column: at most 31, and none for realistic amounts.

    Parquet statistics usually exclude such large values, so no rows need to be scanned.
    """
    amount = col(amount_col)
    large_amounts_df = df.filter(
        (amount >= _LARGE_AMOUNT_THRESHOLD) | (amount <= -_LARGE_AMOUNT_THRESHOLD)
    ).filter(is_finite_amount(amount))
    return sorted(large_amounts_df.agg(collect_set(_magnitude_band(amount))).first()[0])


def split_amount(amount: Column, bands: Sequence[int] = ()) -> list[Column]:
    """Split an amount into cents, a decimal fallback and one part per band; at most one is non-null.

    Whole cents sum exactly in fast double arithmetic. Rare amounts that are very large or have
    sub-cent precision use slower decimals. For NaN and infinities, all parts are null.
    """
    cents = rint(amount * 100)
    is_large = F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD
    is_regular = (F.abs(amount) < _MAX_REGULAR_AMOUNT) & (cents / 100 == amount)
    decimal_amount = when(~is_regular & ~is_large, amount.try_cast("decimal(28,10)"))
    scaled_parts = [
        when(is_large & (_magnitude_band(amount) == band), amount / _band_scale(band))
        for band in bands
    ]
    return [
        when(is_regular, cents),
        decimal_amount,
        *(part.try_cast("decimal(28,0)") for part in scaled_parts),
    ]


def combine_amount_parts(
    cents: Column,
    decimal_amount: Column,
    *scaled_parts: Column,
    bands: Sequence[int] = ()
) -> Column:
    """Combine summed ``split_amount`` parts into one amount; 0 if all are null."""
    large_amounts = [
        zero_if_null(part.cast("double")) * _band_scale(band)
        for part, band in zip(scaled_parts, bands)
    ]
    return sum_columns(
        [
            *reversed(large_amounts),
            zero_if_null(decimal_amount.cast("double")),
            zero_if_null(cents) / 100,
        ]
    )


def _magnitude_band(amount: Column) -> Column:
    excess_bits = greatest(log2(F.abs(amount)) - _OUTSIZED_BITS, lit(0.0))
    return (excess_bits / _BAND_BITS).try_cast("int")


def _band_scale(band: int) -> float:
    return 2.0 ** (_BAND_BITS * band)
