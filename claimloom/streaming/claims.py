"""Claim streaming jobs: raw messages to bronze, and bronze to gold and sliding window features."""

import logging
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.columns import alias_columns
from claimloom.functions.time import DAY, MINUTE, interval, micros
from claimloom.plans.claims import parse_claims
from claimloom.plans.gold import (
    ARRIVAL_STATUSES,
    HORIZON,
    ROW_LEVEL_COLUMNS,
    to_gold_schema,
    between,
    get_epoch_days_between,
    feature_names,
    gold_table,
    prepare_claims,
    with_arrival_status,
    with_trailing_features,
)
from claimloom.plans.windows import WINDOWS, window_features, window_values
from claimloom.schemas import BRONZE_SCHEMA
from claimloom.session import cached
from claimloom.sources.files import Folder, TempFolderTracker
from claimloom.sources.tables import (
    RewritableTable,
    read_parquet_stream,
    create_empty_df,
    day_partition_filter,
)
from claimloom.sources.topics import CLAIMS_TOPIC, subscribe
from claimloom.streaming.runner import (
    STATE_RETENTION,
    Batch,
    get_max_batch_bytes,
    for_each_batch,
    snapshotting_state,
    write_parquet_stream,
)

logger = logging.getLogger(__name__)

ALLOWED_LATENESS = 5 * MINUTE

# A batch spanning more event time than this is a backlog, in which very few rows are provisional.
_BACKLOG = DAY


def ingest_claims(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    topic: str = CLAIMS_TOPIC,
    start_at: str = "latest",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Decode the raw claim topic into the append-only bronze folder, one row per message."""
    messages = subscribe(spark, source, [topic], get_max_batch_bytes(spark), start_at)
    return write_parquet_stream(
        parse_claims(messages, topic).select(*BRONZE_SCHEMA.names),
        bronze,
        checkpoint,
        every,
    )


def stream_gold(
    spark: SparkSession,
    bronze: str,
    gold: str,
    checkpoint: str,
    earlier_bronze: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream from the bronze folder and write a gold row for every claim that arrives on time.

    Existing rows, including backfilled or merged ones, provide the feature history for new claims.
    Claims within ``lateness`` of the latest event are provisional, as earlier ones may still arrive.
    The table's metadata holds cumulative counts for ``ARRIVAL_STATUSES``, with the most recent
    batch's counts under ``last_batch``.
    """
    temp_folders = TempFolderTracker(STATE_RETENTION)
    is_on_time = col("arrival") == "on_time"
    backfilled_until = gold_table(spark, gold).note().get("backfilled_until", {})

    def read_new_claims(path: str) -> DataFrame:
        claims = read_parquet_stream(
            spark, path, BRONZE_SCHEMA, get_max_batch_bytes(spark)
        )
        backfill_cutoff = backfilled_until.get(Folder(spark, path).uri())
        return (
            claims
            if backfill_cutoff is None
            else claims.filter(unix_micros("ingest_ts") > backfill_cutoff)
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = gold_table(spark, gold)
        note = table.note()
        if note.get("stream", batch.stream) != batch.stream:
            raise FileExistsError(f"{gold} belongs to another checkpoint")
        if note.get("batch") == batch.number:
            return
        with cached(
            with_arrival_status(batch_df, lateness).select(
                *ROW_LEVEL_COLUMNS, "arrival"
            )
        ) as classified_df:
            event_micros = when(is_on_time, unix_micros("event_ts"))
            summary_df = classified_df.agg(
                F.min(event_micros), F.max(event_micros), *_arrival_counts()
            )
            min_micros, max_micros, *count_values = summary_df.first()
            counts = dict(zip(ARRIVAL_STATUSES, count_values))
            logger.info("Gold batch %s: %s", batch.number, counts)
            note = note | {
                name: note.get(name, 0) + count for name, count in counts.items()
            }
            note |= {
                "stream": batch.stream,
                "batch": batch.number,
                "last_batch": counts,
            }
            note["lateness"] = micros(lateness)
            if min_micros is None:
                table.update(
                    table.provisional().limit(0), None, table.provisional(), note
                )
            else:
                _add_claims(
                    table,
                    classified_df.filter(is_on_time),
                    min_micros,
                    max_micros,
                    lateness,
                    note,
                )
        temp_folders.add(table.provisional_folder())

    stream = read_new_claims(bronze)
    if earlier_bronze:
        stream = stream.unionByName(read_new_claims(earlier_bronze))
    return for_each_batch(stream, process_batch, checkpoint, every)


def _add_claims(
    table: RewritableTable,
    claims: DataFrame,
    first: int,
    last: int,
    lateness: timedelta,
    note: dict[str, Any],
) -> None:
    """Add claims from ``first`` to ``last`` (epoch microseconds) and recompute the affected rows.

    When claims arrive in order, only provisional rows are affected and no finalized row is rewritten.
    """
    start_micros = first - micros(HORIZON)
    end_micros = last + micros(HORIZON)
    start_ts, first_event_ts, end_ts, watermark_ts = (
        timestamp_micros(lit(ts))
        for ts in (start_micros, first, end_micros, last - micros(lateness))
    )
    finalized_df = table.settled(
        day_partition_filter(get_epoch_days_between(start_micros, end_micros))
    )
    affected_days_df = between(finalized_df, first_event_ts, end_ts).select(
        unix_date("event_day")
    )
    rewrite_filter = day_partition_filter(
        {row[0] for row in affected_days_df.distinct().collect()}
    )

    is_affected = col("event_ts").between(first_event_ts, end_ts)
    history_df = between(
        finalized_df.unionByName(table.provisional()), start_ts, end_ts
    ).drop(*feature_names())
    combined_df = history_df.unionByName(claims, allowMissingColumns=True)
    unchanged_df = (
        table.settled(rewrite_filter)
        .unionByName(table.provisional())
        .filter(~is_affected)
    )
    is_final = col("event_ts") < watermark_ts

    def build_gold_rows(input_df: DataFrame) -> DataFrame:
        recomputed_df = with_trailing_features(input_df).filter(is_affected)
        return to_gold_schema(recomputed_df, "stream").unionByName(unchanged_df)

    if last - first <= micros(_BACKLOG):
        with cached(build_gold_rows(combined_df)) as gold_df:
            table.update(
                gold_df.filter(is_final),
                rewrite_filter,
                gold_df.filter(~is_final),
                note,
            )
        return
    # For a backlog, computing the most recent windows twice is cheaper than caching every row.
    recent_df = combined_df.filter(col("event_ts") >= watermark_ts - lit(HORIZON))
    with cached(build_gold_rows(recent_df).filter(~is_final)) as provisional_df:
        table.update(
            build_gold_rows(combined_df).filter(is_final),
            rewrite_filter,
            provisional_df,
            note,
        )


def stream_windows(
    spark: SparkSession,
    bronze: str,
    entity: str,
    output: str,
    checkpoint: str,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each member's or provider's sliding windows as the watermark closes them.

    Per-batch counts of ``ARRIVAL_STATUSES`` and watermark drops are written to ``<output>/_counts``.
    """
    classified_df = with_arrival_status(
        read_parquet_stream(spark, bronze, BRONZE_SCHEMA), lateness
    )
    on_time_df = classified_df.observe("arrivals", *_arrival_counts()).filter(
        col("arrival") == "on_time"
    )
    windows_df = _windows(
        on_time_df.withWatermark("event_ts", interval(lateness)), entity
    )
    with snapshotting_state(spark, every):
        return write_parquet_stream(
            windows_df, output, checkpoint, every, counts=f"{output}/_counts"
        )


def read_windows(spark: SparkSession, entity: str, path: str) -> DataFrame:
    """Read the windows that ``stream_windows`` has written so far."""
    schema = _windows(
        prepare_claims(create_empty_df(spark, BRONZE_SCHEMA)), entity
    ).schema
    return spark.read.schema(schema).parquet(path)


def _windows(claims: DataFrame, entity: str) -> DataFrame:
    window = F.window("event_ts", interval(WINDOWS.length), interval(WINDOWS.slide))
    sum_exprs = [F.sum(value).alias(name) for name, value in window_values().items()]
    return (
        claims.groupBy(f"{entity}_id", window)
        .agg(*sum_exprs)
        .select(
            f"{entity}_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *alias_columns(window_features(entity)),
        )
    )


def _arrival_counts() -> list[Column]:
    return [
        count_if(col("arrival") == status).alias(status) for status in ARRIVAL_STATUSES
    ]
