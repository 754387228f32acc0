"""Per-key aggregates over each row's trailing window ``(t - horizon, t]``.

Spark re-aggregates a sliding frame for every row, which is quadratic for a hot key. Both
operators here use only expanding frames, so their cost is independent of the rows per window.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from claimloom.functions.columns import (
    with_pushdown_barrier,
    to_indicator,
    zero_if_null,
)
from claimloom.functions.time import micros, period_number
from claimloom.operators.ordering import HOT, LOCATION_COLUMNS, Ordering, time_sort_key
from claimloom.operators.running import (
    FOLLOWING_ROWS,
    ALL_ROWS,
    PRECEDING_ROWS,
    UP_TO_CURRENT_ROW,
    RunningAggregate,
    accumulate_over_ranges,
    build_carry_table,
    maximum,
    minimum,
    total,
)

_DELAY = "_delay"
_PERIOD = "_period"
_ECHO = "_echo"
_KEY, _KEY_NUMBER = "_key", "_key_number"

TrailingSumSpecs = Mapping[str, tuple[Column, timedelta]]


def trailing_sums(
    df: DataFrame,
    ordering: Ordering,
    sum_specs: TrailingSumSpecs,
    include_current: bool = True,
    carry_df: DataFrame | None = None,
) -> DataFrame:
    """Add a trailing sum column for each spec; the sum is 0 if the window has no values.

    If ``include_current`` is false, the window excludes the current row's timestamp.

    Each sum is the running total minus the expired values. For an unsplit key, the expired total
    comes from an earlier frame of the same window partition. For a hot key that frame may lie in
    another range, so each row gets a negated copy (a retraction) at its expiry time. The values
    should sum without rounding error, as counts and the output of ``money.split_amount`` do.
    """
    deltas_df, ordering, running_totals = _changes(
        df, ordering, sum_specs, include_current
    )
    expired_sums = {
        f"_expired_{name}": F.sum(name).over(
            ordering.window().rangeBetween(Window.unboundedPreceding, -micros(horizon))
        )
        for name, (_, horizon) in sum_specs.items()
    }
    window_sums = {
        name: zero_if_null(name)
        - zero_if_null(when(col(HOT).isNull(), col(expired_col)))
        for name, expired_col in zip(sum_specs, expired_sums)
    }
    summed_df = accumulate_over_ranges(
        deltas_df.withColumns(expired_sums), ordering, running_totals, carry_df
    )
    originals_df = summed_df.filter(col(_DELAY) == 0)
    return originals_df.withColumns(window_sums).drop(
        _DELAY, *expired_sums, *LOCATION_COLUMNS
    )


def trailing_sums_by_keys(
    df: DataFrame,
    keys: Mapping[str, str],
    sum_specs: TrailingSumSpecs,
    include_current: bool = True,
    time_col: str = "event_ts",
) -> DataFrame:
    """Add a ``PREFIX_NAME`` trailing sum for each spec and each key column ``keys[PREFIX]``.

    Rows with a null timestamp are dropped. All keys share one sample and, if any is hot, one
    narrow pass to build their carry tables, so the input is scanned at most three times
    regardless of the number of keys.
    """

    def explode_keys(input_df: DataFrame) -> DataFrame:
        return input_df.select(
            "*", posexplode(array(*keys.values())).alias(_KEY_NUMBER, _KEY)
        )

    ordering = Ordering.sample(
        explode_keys(df), [_KEY_NUMBER, _KEY], time_sort_key(time_col), df.count()
    )
    df = df.withColumn(time_col, with_pushdown_barrier(col(time_col))).dropna(
        subset=time_col
    )
    carry_df = None
    if ordering.has_hot_keys:
        per_range_df = build_carry_table(
            *_changes(explode_keys(df), ordering, sum_specs, include_current)
        )
        carry_df = df.sparkSession.createDataFrame(per_range_df.toArrow())
    for key_index, (prefix, key) in enumerate(keys.items()):
        keyed_df = df.withColumnRenamed(key, _KEY).withColumn(
            _KEY_NUMBER, lit(key_index)
        )
        renames = {_KEY: key, **{name: f"{prefix}_{name}" for name in sum_specs}}
        summed_df = trailing_sums(
            keyed_df, ordering, sum_specs, include_current, carry_df
        )
        df = summed_df.drop(_KEY_NUMBER, *(f"{prefix}_{name}" for name in sum_specs))
        df = df.withColumnsRenamed(renames)
    return df


def _changes(
    df: DataFrame,
    ordering: Ordering,
    sum_specs: TrailingSumSpecs,
    include_current: bool,
) -> tuple[DataFrame, Ordering, dict[str, RunningAggregate]]:
    """Return the rows with location and delta columns, their ordering and the running totals."""
    frame = UP_TO_CURRENT_ROW if include_current else PRECEDING_ROWS
    expiry_delays = {
        name: micros(horizon) + frame.reach for name, (_, horizon) in sum_specs.items()
    }
    if min(expiry_delays.values()) <= 0:
        raise ValueError("A horizon is too short to hold any instant")
    if ordering.has_hot_keys:
        delays = [0, *sorted(set(expiry_delays.values()))]
        exploded_delays = explode(when(col(HOT), lit(delays)).otherwise(lit([0])))
        ordering = ordering.delayed(col(_DELAY), delays)
        df = ordering.mark_hot(df).withColumn(_DELAY, exploded_delays)
    else:
        df = df.withColumn(_DELAY, lit(0))

    delay = col(_DELAY)
    deltas = {
        name: when(delay == 0, value).when(delay == expiry_delays[name], -value)
        for name, (value, _) in sum_specs.items()
    }
    running_totals = {name: total(col(name), frame) for name in sum_specs}
    return ordering.locate(df).withColumns(deltas), ordering, running_totals


def trailing_aggregates(
    df: DataFrame,
    key: str,
    horizon: timedelta,
    aggregates: Mapping[str, RunningAggregate],
    time_col: str = "event_ts",
    **stddev_cols: Column,
) -> DataFrame:
    """Add non-invertible trailing aggregates, such as min and max.

    Time is bucketed into periods of one horizon. A window consists of a prefix (head) of the row's
    own period and a suffix (tail) of the previous one. Each row is therefore copied into the next
    period, and every period is scanned once forwards for the heads and once backwards for the
    tails. Timestamps must not be null.

    Each extra keyword argument adds the sample standard deviation of its column, which is null
    for fewer than two values.
    """
    replicated_df = df.withColumn(_ECHO, explode(lit([0, 1]))).withColumn(
        _PERIOD, period_number(time_col, horizon) + col(_ECHO)
    )
    offset = pmod(unix_micros(time_col), lit(micros(horizon)))
    ordering = Ordering.sample(replicated_df, [key, _PERIOD], offset)

    is_original = col(_ECHO) == 0
    anchor_aggs = {}
    partial_aggs = {}
    output_cols = {}
    for name, agg in aggregates.items():
        partial_aggs[f"_head_{name}"] = replace(
            agg, value=when(is_original, agg.value), frame=UP_TO_CURRENT_ROW
        )
        partial_aggs[f"_tail_{name}"] = replace(
            agg, value=when(~is_original, agg.value), frame=FOLLOWING_ROWS
        )
        output_cols[name] = agg.combine(col(f"_head_{name}"), col(f"_tail_{name}"))
    for name, value in stddev_cols.items():
        offset_and_value = when(value.isNotNull(), struct(offset, value.alias("value")))
        segments = {
            f"_head_{name}": (is_original, UP_TO_CURRENT_ROW, minimum),
            f"_tail_{name}": (~is_original, FOLLOWING_ROWS, maximum),
        }
        for segment, (in_segment, frame, anchor_fn) in segments.items():
            anchor_aggs[f"{segment}_anchor"] = anchor_fn(
                when(in_segment, offset_and_value), ALL_ROWS
            )
            shifted = when(in_segment, value - col(f"{segment}_anchor.value"))
            terms = {
                "count": to_indicator(shifted.isNotNull()),
                "sum": shifted,
                "squares": shifted**2,
            }
            partial_aggs |= {
                f"{segment}_{stat}": total(term, frame) for stat, term in terms.items()
            }
        output_cols[name] = _merge_stddev(*segments)

    located_df = ordering.locate(replicated_df)
    anchored_df = (
        accumulate_over_ranges(located_df, ordering, anchor_aggs)
        if anchor_aggs
        else located_df
    )
    aggregated_df = (
        accumulate_over_ranges(anchored_df, ordering, partial_aggs)
        .filter(is_original)
        .withColumns(output_cols)
    )
    return aggregated_df.drop(
        _ECHO, _PERIOD, *LOCATION_COLUMNS, *anchor_aggs, *partial_aggs
    )


def _merge_stddev(head: str, tail: str) -> Column:
    """Merge the head and tail moments into a sample standard deviation (Chan et al.).

    Each segment is shifted by an anchor value that all such segments in its period contain: the
    first value for heads, the last for tails. This avoids catastrophic cancellation regardless of
    the magnitude of the values.
    """

    def compute_moments(segment: str) -> tuple[Column, Column, Column]:
        mean = try_divide(f"{segment}_sum", f"{segment}_count")
        m2 = col(f"{segment}_squares") - mean * col(f"{segment}_sum")
        return zero_if_null(f"{segment}_count").cast("double"), mean, zero_if_null(m2)

    (n, head_mean, head_m2), (m, tail_mean, tail_m2) = compute_moments(
        head
    ), compute_moments(tail)
    mean_delta = (
        col(f"{head}_anchor.value")
        - col(f"{tail}_anchor.value")
        + (head_mean - tail_mean)
    )
    merged_m2 = (
        head_m2 + tail_m2 + zero_if_null(try_divide(mean_delta**2 * n * m, n + m))
    )
    return when(n + m >= 2, sqrt(greatest(merged_m2, lit(0.0)) / (n + m - 1)))
