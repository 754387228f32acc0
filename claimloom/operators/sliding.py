"""Sliding-window sums using pane-based pre-aggregation.

A pane is a time bucket one slide long. Rows are pre-aggregated per pane and the panes are then
combined into windows, so each row is aggregated once rather than once per window (Li et al.,
"No Pane, No Gain", 2005). After pre-aggregation, even a hot key has at most one row per pane.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lead,
    least,
    lit,
    posexplode,
    struct,
)

from claimloom.functions.time import period_number, period_start

_PANE, _AHEAD = "_pane", "_ahead"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[start, start + length)`` that start at every multiple of ``slide``."""

    length: timedelta
    slide: timedelta
    time: str = "event_ts"

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError("The length of a window must be a multiple of its slide")

    @property
    def panes(self) -> int:
        """The number of panes per window, which equals the number of windows per timestamp."""
        return self.length // self.slide

    def sums(self, df: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
        """Return the window bounds and the sums of ``values`` per key and non-empty window."""
        panes_df = self._pane_sums(df, key, values)
        # Each window is emitted by its last non-empty pane, which avoids a second aggregation.
        next_pane_gap = lead(_PANE).over(_pane_window(key)) - col(_PANE)
        emit_count = least(next_pane_gap, lit(self.panes)).cast("int")
        windows_df = panes_df.select(
            key,
            _PANE,
            F.slice(self._around(key, values), 1, emit_count).alias("_windows"),
        )
        exploded_df = windows_df.select(
            key, _PANE, posexplode("_windows").alias(_AHEAD, "_sums")
        )
        return exploded_df.select(key, *self._bounds(), "_sums.*")

    def attach(
        self, df: DataFrame, keys: Mapping[str, str], values: Mapping[str, Column]
    ) -> DataFrame:
        """Explode each row into the windows that contain it and add their sums for each key.

        ``keys`` maps each key column to the name of the output struct that holds its sums. The
        struct is null for a null key. Rows are joined by pane before they are exploded.
        """
        joined_df = df.withColumn(_PANE, period_number(self.time, self.slide))
        for key, output_col in keys.items():
            panes_df = self._pane_sums(df, key, values)
            windows_df = panes_df.select(
                key, _PANE, self._around(key, values).alias(output_col)
            )
            joined_df = joined_df.join(windows_df, [_PANE, key], "left")
        exploded_df = joined_df.withColumn(
            _AHEAD, explode(lit(list(range(self.panes))))
        )
        sum_cols = [
            get(output_col, col(_AHEAD)).alias(output_col)
            for output_col in keys.values()
        ]
        return exploded_df.select(*df.columns, *self._bounds(), *sum_cols)

    def _pane_sums(
        self, df: DataFrame, key: str, values: Mapping[str, Column]
    ) -> DataFrame:
        pane = period_number(self.time, self.slide).alias(_PANE)
        return df.groupBy(key, pane).agg(
            *[F.sum(v).alias(name) for name, v in values.items()]
        )

    def _around(self, key: str, values: Mapping[str, Column]) -> Column:
        """Return the sums of the windows containing a pane; window ``i`` ends ``i`` panes later."""

        def sum_window(pane_offset: int) -> Column:
            frame = _pane_window(key).rangeBetween(
                pane_offset + 1 - self.panes, pane_offset
            )
            return struct(*[F.sum(name).over(frame).alias(name) for name in values])

        return array(*map(sum_window, range(self.panes)))

    def _bounds(self) -> list[Column]:
        end_pane = col(_PANE) + col(_AHEAD) + 1
        return [
            period_start(end_pane - self.panes, self.slide).alias("window_start"),
            period_start(end_pane, self.slide).alias("window_end"),
        ]


def _pane_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(_PANE)
