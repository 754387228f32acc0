"""Running sums, minima and maxima over an ordering, in one shuffle and linear time."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, when

from claimloom.operators.joins import broadcast_left_join
from claimloom.operators.ordering import (
    HOT,
    LOCATION_COLUMNS,
    RANGE,
    Ordering,
    is_on_range_boundary,
)

_CARRY_PREFIX = "_carried_"


@dataclass(frozen=True)
class Frame:
    """A window frame from a key's first row in sort order to ``reach`` past the current row."""

    descending: bool
    reach: int


UP_TO_CURRENT_ROW = Frame(descending=False, reach=Window.currentRow)
FROM_CURRENT_ROW = Frame(descending=True, reach=Window.currentRow)
ALL_ROWS = Frame(descending=False, reach=Window.unboundedFollowing)
# These two frames exclude the current row and its ties, and require an integer sort expression.
PRECEDING_ROWS = Frame(descending=False, reach=-1)
FOLLOWING_ROWS = Frame(descending=True, reach=-1)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a window frame, with a function to combine two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    frame: Frame


def total(value: Column, frame: Frame = UP_TO_CURRENT_ROW) -> RunningAggregate:
    """Define a sum of the non-null values in the frame. The sum is null if there are none."""
    return RunningAggregate(F.sum, lambda a, b: coalesce(a + b, a, b), value, frame)


def minimum(value: Column, frame: Frame = UP_TO_CURRENT_ROW) -> RunningAggregate:
    """Define a minimum of the non-null values in the frame."""
    return RunningAggregate(F.min, least, value, frame)


def maximum(value: Column, frame: Frame = UP_TO_CURRENT_ROW) -> RunningAggregate:
    """Define a maximum of the non-null values in the frame."""
    return RunningAggregate(F.max, greatest, value, frame)


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add the named running aggregates to every row."""
    return accumulate_over_ranges(ordering.locate(df), ordering, aggregates).drop(
        *LOCATION_COLUMNS
    )


def accumulate_over_ranges(
    located_df: DataFrame,
    ordering: Ordering,
    aggregates: Mapping[str, RunningAggregate],
    carry_df: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates to the output of ``Ordering.locate``.

    Pass ``carry_df`` to reuse a precomputed result of ``build_carry_table``.
    """
    values_df = located_df.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    within_range_df = values_df.withColumns(
        {
            name: _aggregate_within_range(name, agg, ordering)
            for name, agg in aggregates.items()
        }
    )
    if not ordering.has_hot_keys:
        return within_range_df

    carry_df = (
        build_carry_table(located_df, ordering, aggregates)
        if carry_df is None
        else carry_df
    )
    combined_cols = {
        name: agg.combine(
            when(~is_on_range_boundary(), col(name)), col(_CARRY_PREFIX + name)
        )
        for name, agg in aggregates.items()
    }
    joined_df = broadcast_left_join(within_range_df, carry_df, [*ordering.keys, RANGE])
    return joined_df.withColumns(combined_cols).drop(
        *(_CARRY_PREFIX + name for name in aggregates)
    )


def build_carry_table(
    located_df: DataFrame,
    ordering: Ordering,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per hot-key range with the partial aggregates carried from other ranges."""
    carry_cols = {
        _CARRY_PREFIX + name: _carried(name, agg, ordering)
        for name, agg in aggregates.items()
    }
    return (
        located_df.filter(col(HOT))
        .withColumns({name: agg.value for name, agg in aggregates.items()})
        .groupBy(*ordering.keys, RANGE)
        .agg(*[agg.aggregate(name).alias(name) for name, agg in aggregates.items()])
        .withColumns(carry_cols)
        .drop(*aggregates)
    )


def _aggregate_within_range(
    name: str, agg: RunningAggregate, ordering: Ordering
) -> Column:
    window = ordering.window(agg.frame.descending)
    frame = window.rangeBetween(Window.unboundedPreceding, agg.frame.reach)
    return agg.aggregate(name).over(frame)


def _carried(name: str, agg: RunningAggregate, ordering: Ordering) -> Column:
    """Return the partial aggregate for the part of the frame outside the current range.

    Rows on a boundary may be salted across tasks, so for them this covers the entire frame.
    """

    def aggregate_preceding_ranges(descending: bool) -> Column:
        sort_order = desc(RANGE) if descending else asc(RANGE)
        window = Window.partitionBy(*ordering.keys).orderBy(sort_order)
        return agg.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    carry = aggregate_preceding_ranges(agg.frame.descending)
    if agg.frame.reach >= Window.currentRow:
        carry = agg.combine(carry, when(is_on_range_boundary(), col(name)))
    if agg.frame == ALL_ROWS:
        carry = agg.combine(carry, aggregate_preceding_ranges(descending=True))
    return carry
