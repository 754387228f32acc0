"""As-of join: match each row to the latest version of its key at the row's timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from claimloom.functions.time import micros
from claimloom.operators.ordering import build_time_ordering
from claimloom.operators.running import maximum, with_running_aggregates

_AT, _IS_PROBE = "_at", "_is_probe"


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    version_cols: Sequence[str],
    output_col: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add the latest version of each row's key at or before ``time_col`` as a struct column.

    ``version_cols`` lists columns of ``history_df``: the timestamp first, then tie-breakers and
    value columns. ``output_col`` holds the greatest such struct, or null if there is no match or
    the match is older than ``max_age``. Null keys and timestamps never match. Both sides are
    unioned and ordered by time, which avoids join fan-out.
    """
    version_time_col = version_cols[0]
    versions_df = history_df.dropna(subset=[key, version_time_col]).select(
        key,
        col(version_time_col).alias(_AT),
        lit(False).alias(_IS_PROBE),
        struct(*version_cols).alias(output_col),
    )
    probe_df = df.withColumns({_AT: col(time_col), _IS_PROBE: lit(True)})
    union_df = probe_df.unionByName(versions_df, allowMissingColumns=True)
    matched_df = with_running_aggregates(
        union_df,
        build_time_ordering(union_df, key, _AT),
        {output_col: maximum(col(output_col))},
    )
    if max_age is not None:
        age = unix_micros(_AT) - unix_micros(col(output_col)[version_time_col])
        matched_df = matched_df.withColumn(
            output_col, when(age <= micros(max_age), col(output_col))
        )
    return matched_df.filter(col(_IS_PROBE)).drop(_AT, _IS_PROBE)
