"""Sort rows within each key, range-partitioning hot keys to avoid skew.

A window partitioned by provider sends all rows of the largest provider to one task. An
``Ordering`` samples the rows and picks *boundaries* (``cuts``) along the sort order of each hot
key. The boundaries split the key into numbered *ranges*, which are windowed separately::

    range   0       1        2       3        4
          ----- boundary 0 ----- boundary 1 -----

Odd ranges hold the rows that fall exactly on a boundary. These rows all tie, so they need no
sorting and can be salted across many tasks; heavily duplicated sort values end up here. Other keys
are not split and have a null range. The operators in the ``running``, ``trailing`` and
``previous`` modules propagate results between ranges through a table with one row per range.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    flatten,
    get,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from claimloom.functions.columns import with_pushdown_barrier
from claimloom.operators.joins import broadcast_left_join

POSITION = "_position"
HOT = "_hot"
RANGE = "_range"
LANE = "_lane"
LOCATION_COLUMNS = (POSITION, HOT, RANGE, LANE)
_BOUNDARIES_COLUMN = "_cuts"

# Minimum target number of rows per range; the session setting overrides the default.
MIN_RANGE_ROWS_SETTING = "spark.claimloom.minRangeRows"
MIN_RANGE_ROWS = 20_000

# Caps the size of the sample, the boundaries and every per-range table, regardless of input size.
MAX_RANGE_BOUNDARIES = 100_000
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 32

# Sort value for null timestamps, early enough to fall outside any lookback window.
_NULL_TIME_SENTINEL = -(2**62)


@dataclass(frozen=True, eq=False)
class Ordering:
    """Partition keys, a non-null sort expression, and the range boundaries of the hot keys.

    Boundaries affect only load balancing, never results, so an ordering sampled from one DataFrame
    can be reused on others with a similar distribution. ``most_cuts`` is the maximum number of
    boundaries for any key. ``has_floods`` is true if the rows tied on a boundary exceed the target
    range size.
    """

    keys: tuple[str, ...]
    order: Column
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_floods: bool = False

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Column,
        row_count: int | None = None,
    ) -> "Ordering":
        """Estimate range boundaries. Counts and samples ``df``, so it should be cheap to scan."""
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_range = max(
            int(spark.conf.get(MIN_RANGE_ROWS_SETTING, str(MIN_RANGE_ROWS))),
            row_count
            // min(MAX_RANGE_BOUNDARIES, RANGES_PER_PARTITION * num_partitions)
            + 1,
        )
        if row_count <= rows_per_range:
            return cls(tuple(keys), order)

        stride = min(SAMPLES_PER_RANGE, rows_per_range)
        boundaries = (
            df.sample(stride / rows_per_range, seed=0)
            .select(*keys, order.alias(POSITION))
            .withColumn(
                "_rank", row_number().over(Window.partitionBy(*keys).orderBy(POSITION))
            )
            .filter(col("_rank") % stride == 0)
            .groupBy(*keys, lit(True).alias(HOT))
            .agg(
                sort_array(collect_set(POSITION)).alias(_BOUNDARIES_COLUMN),
                count("*").alias("picks"),
            )
            .toArrow()
        )
        if not boundaries.num_rows:
            return cls(tuple(keys), order)
        distinct_counts = [
            len(key_boundaries) for key_boundaries in boundaries[_BOUNDARIES_COLUMN]
        ]
        boundaries_df = spark.createDataFrame(boundaries.drop_columns("picks"))
        return cls(
            tuple(keys),
            order,
            boundaries_df,
            max(distinct_counts),
            distinct_counts != boundaries["picks"].to_pylist(),
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is split into ranges."""
        return self.cuts is not None

    def delayed(self, delay: Column, offsets: Sequence[int]) -> "Ordering":
        """Return this ordering shifted by ``delay``, which takes one of the ``offsets``."""
        shifted_ordering = replace(self, order=self.order + delay)
        if not self.has_hot_keys:
            return shifted_ordering
        shifted_boundaries = transform(
            lit(list(offsets)),
            lambda offset: transform(
                _BOUNDARIES_COLUMN, lambda boundary: boundary + offset
            ),
        )
        boundaries_df = self.cuts.withColumn(
            _BOUNDARIES_COLUMN, sort_array(array_distinct(flatten(shifted_boundaries)))
        )
        return replace(
            shifted_ordering,
            cuts=boundaries_df,
            most_cuts=self.most_cuts * len(offsets),
        )

    def mark_hot(self, df: DataFrame) -> DataFrame:
        """Add ``HOT``: true for hot keys, null otherwise. This is the first step of ``locate``."""
        if not self.has_hot_keys:
            return df.withColumn(HOT, lit(None).cast("boolean"))
        if self.keys:
            return broadcast_left_join(df, self.cuts, self.keys)
        return df.withColumns(
            {
                HOT: lit(True),
                _BOUNDARIES_COLUMN: self.cuts.select(_BOUNDARIES_COLUMN).scalar(),
            }
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``LOCATION_COLUMNS``, which ``window`` partitions and sorts by.

        ``LANE`` is a hash of the key and range, salted for rows on a boundary. It also sorts
        faster than the ids, which share a common prefix.
        """
        df = df if HOT in df.columns else self.mark_hot(df)
        df = df.withColumn(POSITION, self.order)
        if not self.has_hot_keys:
            unsplit_df = df.withColumn(RANGE, lit(None).cast("int"))
            return unsplit_df.withColumn(LANE, xxhash64(*self.keys, RANGE))

        # Count the boundaries below each position with a binary search unrolled into projections.
        df = df.withColumn(RANGE, lit(0))
        num_below = col(RANGE)
        for bit in reversed(range(self.most_cuts.bit_length())):
            is_past_boundary = get(
                _BOUNDARIES_COLUMN, num_below + (2**bit - 1)
            ) < col(POSITION)
            df = df.withColumn(
                RANGE, when(is_past_boundary, num_below + 2**bit).otherwise(num_below)
            )
        is_on_boundary = (
            get(_BOUNDARIES_COLUMN, num_below).eqNullSafe(col(POSITION)).cast("int")
        )
        # Stop Catalyst from inlining the search, which would triple the expression size per step.
        range_id = with_pushdown_barrier(when(col(HOT), 2 * num_below + is_on_boundary))
        df = df.withColumn(RANGE, range_id).drop(_BOUNDARIES_COLUMN)

        # Unlike a random salt, the input partition id is stable across task retries.
        salt = (
            [when(is_on_range_boundary(), spark_partition_id())]
            if self.has_floods
            else []
        )
        return df.withColumn(LANE, xxhash64(*self.keys, RANGE, *salt))

    def window(self, descending: bool = False) -> WindowSpec:
        """Return a window over each range or unsplit key, for use on the output of ``locate``."""
        range_cols = [RANGE] if self.has_hot_keys else []
        order = desc(POSITION) if descending else asc(POSITION)
        return Window.partitionBy(LANE, *self.keys, *range_cols).orderBy(order)


def is_on_range_boundary() -> Column:
    """Return whether a row from ``Ordering.locate`` falls exactly on a range boundary."""
    return coalesce(col(RANGE) % 2 == 1, lit(False))


def time_sort_key(time_col: str) -> Column:
    """Convert a timestamp to a sort key in microseconds, with nulls first."""
    return coalesce(unix_micros(time_col), lit(_NULL_TIME_SENTINEL))


def build_time_ordering(
    df: DataFrame, key: str, time_col: str = "event_ts", row_count: int | None = None
) -> Ordering:
    """Build an ordering that sorts each key's rows by timestamp."""
    return Ordering.sample(df, [key], time_sort_key(time_col), row_count)
