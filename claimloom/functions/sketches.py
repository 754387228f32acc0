"""Mergeable, bounded-size sketches for approximate distinct counts and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# Sketches of 2**13 registers have a standard error of about 1.2%.
_SKETCH_BITS = 13

_PARTITIONS_PER_MERGE = 512


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch."""
    # Hash first, because the sketch would skip empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order."""
    # A self-union discards the order-dependent running estimate, so only the registers are used.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def merge_salt() -> Column:
    """Return a salt grouping key, so no single task merges sketches from every input partition."""
    return floor(spark_partition_id() / _PARTITIONS_PER_MERGE).alias("merge_group")


def quantile_sketch(value: Column, sketch_size: int) -> Column:
    """Aggregate non-null values into a KLL sketch with rank error of about ``3 / sketch_size``."""
    return kll_sketch_agg_double(value.cast("double"), sketch_size)


def merged_quantiles(
    sketch: Column, count: Column, probabilities: Sequence[float], sketch_size: int
) -> Column:
    """Aggregate sketches of ``count`` values each into quantiles; null if all are empty."""
    merged = kll_merge_agg_double(sketch, sketch_size)
    return when(
        F.sum(count) > 0,
        kll_sketch_get_quantile_double(merged, lit(list(probabilities))),
    )
