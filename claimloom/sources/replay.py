"""Replay stored tables to streaming jobs in their original arrival order.

A stored table's files are unordered, but a job with a watermark must not see newer rows before
older ones. Replay partitions the unmodified rows into consecutive periods and publishes them one
at a time, which also bounds the size of the job's state.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_micros

from claimloom.functions.histograms import edge_bin
from claimloom.functions.time import EPOCH, micros
from claimloom.session import PARQUET_TIMESTAMP_SETTINGS, create_isolated_session
from claimloom.sources.files import Folder
from claimloom.sources.tables import read_repartitioned, read_table

ROWS_PER_CORE_AND_PERIOD = 250_000
MAX_PERIODS = 1_000
_FILES_PER_CORE_AND_PERIOD = 4
_STATE_PARTITIONS_PER_CORE = 2
_PERIOD_COLUMN = "period"

# A task only sorts by period when its rows span more periods than the concurrent writer limit.
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    **PARQUET_TIMESTAMP_SETTINGS,
}

# Each file is read once in full, so dictionary encoding and statistics are not worth the cost.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class ReplaySource:
    """A source table, its arrival timestamp column, and the new folder to replay it into."""

    table: str
    arrival: str
    path: str


def replay(
    spark: SparkSession,
    sources: Sequence[ReplaySource],
    cutoffs: Sequence[datetime] | None = None,
) -> Iterator[int]:
    """Publish the rows up to each of ``cutoffs``, then the rest, yielding each period's index.

    Callers should let their job catch up after each period. By default, periods have roughly
    equal row counts.
    """
    cutoffs = _compute_period_ends(spark, sources) if cutoffs is None else cutoffs
    folders = [Folder(spark, source.path) for source in sources]
    bin_edges = [micros(cutoff - EPOCH) for cutoff in cutoffs]
    # Cap the file size, or a table sorted by arrival would get one file and read task per period.
    max_rows_per_file = ROWS_PER_CORE_AND_PERIOD // _FILES_PER_CORE_AND_PERIOD
    session = create_isolated_session(spark, _WRITE_SETTINGS)
    for source, folder in zip(sources, folders):
        period = edge_bin(unix_micros(source.arrival), bin_edges)
        rows = read_repartitioned(session, source.table).withColumn(
            _PERIOD_COLUMN, period
        )
        writer = rows.write.options(
            maxRecordsPerFile=max_rows_per_file, **_FILE_OPTIONS
        )
        writer.parquet((folder / "_waiting").path, partitionBy=_PERIOD_COLUMN)

    for period_index in range(len(cutoffs) + 1):
        partition = f"{_PERIOD_COLUMN}={period_index}"
        for folder in folders:
            if (folder / "_waiting" / partition).exists():
                (folder / "_waiting" / partition).publish_as(folder / partition)
        yield period_index


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions for a job using the default period size.

    Period size scales with the core count, not the table size. Every partition commits files in
    every batch, so a count sized for the whole table would incur that full overhead in each period.
    """
    max_partitions = _STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _compute_period_ends(
    spark: SparkSession, sources: Sequence[ReplaySource]
) -> list[datetime]:
    """Compute period cutoffs as the minimum of each arrival time quantile across sources."""
    arrivals = [
        read_table(spark, src.table).select(unix_micros(src.arrival)) for src in sources
    ]
    rows_per_period = spark.sparkContext.defaultParallelism * ROWS_PER_CORE_AND_PERIOD
    target_periods = math.ceil(sum(df.count() for df in arrivals) / rows_per_period)
    num_periods = min(max(target_periods, 2), MAX_PERIODS)
    probs = [i / num_periods for i in range(1, num_periods)]
    quantiles = [
        df.toDF("at").approxQuantile("at", probs, 0.1 / num_periods) for df in arrivals
    ]
    return sorted(
        {EPOCH + timedelta(microseconds=min(cutoffs)) for cutoffs in zip(*quantiles)}
    )
