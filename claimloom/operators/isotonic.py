"""Exact isotonic regression per key, using range-partitioned pool adjacent violators (PAVA)."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.operators.ordering import RANGE, Ordering
from claimloom.operators.running import maximum, with_running_aggregates

_RANGES_PER_MERGE = 256


def isotonic_rates(
    points_df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    hits_col: str,
    trials_col: str,
    output_col: str,
) -> DataFrame:
    """Add the least-squares fit of ``hits_col / trials_col`` that is non-decreasing in ``x_col``.

    ``points_df`` must have one row per key and ``x_col`` value, and is scanned several times.
    Pooling is order-independent, so each range is pooled separately and only the few resulting
    blocks are merged with those of adjacent ranges.
    """
    ordering = Ordering.sample(points_df, keys, col(x_col))
    blocks_df = ordering.locate(points_df).select(
        *keys, RANGE, x_col, hits_col, trials_col
    )

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x_col)
        blocks = []
        for start, (hits, trials) in enumerate(
            zip(pdf[hits_col].tolist(), pdf[trials_col].tolist())
        ):
            while blocks and blocks[-1][1] * trials >= hits * blocks[-1][2]:
                start, prev_hits, prev_trials = blocks.pop()
                hits = hits + prev_hits
                trials = trials + prev_trials
            blocks.append((start, hits, trials))
        block_starts, block_hits, block_trials = map(list, zip(*blocks))
        return pdf.iloc[block_starts].assign(
            **{hits_col: block_hits, trials_col: block_trials}
        )

    max_range_id = 2 * ordering.most_cuts
    blocks_df = blocks_df.groupBy(*keys, RANGE).applyInPandas(
        pool_adjacent_violators, blocks_df.schema
    )
    while max_range_id:
        max_range_id //= _RANGES_PER_MERGE
        merged_ranges_df = blocks_df.withColumn(
            RANGE, (col(RANGE) / _RANGES_PER_MERGE).cast("int")
        )
        blocks_df = merged_ranges_df.groupBy(*keys, RANGE).applyInPandas(
            pool_adjacent_violators, blocks_df.schema
        )

    # Block rates are increasing, so a running maximum forward-fills each rate to its points.
    block_rates_df = blocks_df.select(
        *keys, x_col, (col(hits_col) / col(trials_col)).alias(output_col)
    )
    union_df = points_df.unionByName(block_rates_df, allowMissingColumns=True)
    return with_running_aggregates(
        union_df, ordering, {output_col: maximum(col(output_col))}
    ).where(col(trials_col).isNotNull())
