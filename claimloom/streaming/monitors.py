"""Live monitoring: dashboard metrics, score drift, and decisions joined to their outcomes."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    unix_date,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimloom.functions.columns import null_if_empty
from claimloom.functions.sketches import distinct_estimate, distinct_sketch
from claimloom.functions.time import (
    EPOCH,
    HOUR,
    MINUTE,
    interval,
    micros,
    period_number,
    utc_day,
)
from claimloom.operators.latest import max_row_per_key
from claimloom.plans.drift import drift_measures, score_histograms
from claimloom.plans.events import DECISIONS, accepted_events, decode_events
from claimloom.plans.outcomes import drop_missing_claim_ids
from claimloom.plans.traffic import decision_counts
from claimloom.schemas import (
    DECISION_SCHEMA,
    DOUBLE,
    INFERENCE_LOG_SCHEMA,
    OUTCOME_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from claimloom.session import cached
from claimloom.sources.tables import (
    RewritableTable,
    read_parquet_stream,
    table_exists,
    create_empty_df,
    day_partition_filter,
    read_table,
    save,
)
from claimloom.sources.topics import DECISIONS_TOPIC, subscribe
from claimloom.streaming.runner import Batch, get_max_batch_bytes, for_each_batch
from claimloom.streaming.settling import PENDING, BufferedAppendTable

logger = logging.getLogger(__name__)

MATCHED_OUTCOME_SCHEMA = build_schema(
    claim_id=STRING,
    decision_ts=TIMESTAMP,
    decision=STRING,
    risk_score=DOUBLE,
    outcome_ts=TIMESTAMP,
    outcome=STRING,
    payout_amount=DOUBLE,
)
_DECISION_COLUMNS = ("claim_id", "decision_ts", "decision", "risk_score")
_OUTCOME_COLUMNS = ("claim_id", "outcome_ts", "outcome", "payout_amount")


class MetricsTable:
    """Running metrics, partitioned by the ``day`` of the last key column.

    For each key, the row with the highest ``row_count`` is treated as the latest.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], row_count: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.row_count = row_count

    def read(self) -> DataFrame:
        """Read the current metrics."""
        return read_table(self.spark, self.path).drop("day")

    def upsert(self, metrics_df: DataFrame) -> None:
        """Upsert metrics by key, rewriting only the affected day partitions."""
        table = RewritableTable(self.spark, self.path, partition_by="day")
        with cached(metrics_df.withColumn("day", utc_day(self.keys[-1]))) as updates_df:
            days = {
                row[0]
                for row in updates_df.select(unix_date("day")).distinct().collect()
            }
            combined_df = (
                updates_df.unionByName(table.read(day_partition_filter(days)))
                if table.number
                else updates_df
            )
            value_columns = [
                name
                for name in updates_df.columns
                if name not in (*self.keys, self.row_count)
            ]
            latest_df = max_row_per_key(
                combined_df, self.keys, [self.row_count, *value_columns]
            )
            table.update(latest_df.select(*updates_df.columns))


def dashboard_table(spark: SparkSession, path: str) -> MetricsTable:
    """Return the table that ``stream_dashboard`` maintains."""
    return MetricsTable(spark, path, ["window_start"], "requests")


def stream_dashboard(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    period: timedelta = 5 * MINUTE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate the prediction log into traffic, decision and latency metrics per ``period``.

    Each window's state is a few counters and two sketches, under 20 KB. That is small enough to
    retain without a watermark, so no row is dropped, regardless of its arrival or event time.
    """
    approx_distinct_counts = [
        distinct_estimate(distinct_sketch(null_if_empty(f"{entity}_id"))).alias(
            f"{entity}s_estimate"
        )
        for entity in ("member", "provider")
    ]
    metrics_df = (
        read_parquet_stream(
            spark, log, INFERENCE_LOG_SCHEMA, get_max_batch_bytes(spark)
        )
        .groupBy(window("ts", interval(period)))
        .agg(
            count("*").alias("requests"),
            *decision_counts(),
            avg("latency_ms").alias("latency_avg"),
            F.max("latency_ms").alias("latency_max"),
            *approx_distinct_counts,
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return _start_upsert_stream(
        dashboard_table(spark, output), metrics_df, checkpoint, every
    )


def drift_table(spark: SparkSession, path: str) -> MetricsTable:
    """Return the table that ``stream_score_drift`` maintains."""
    return MetricsTable(
        spark, f"{path}/hourly", ["model_version", "hour_start"], "current_rows"
    )


def stream_score_drift(
    spark: SparkSession,
    source: str,
    log: str,
    output: str,
    checkpoint: str,
    topic: str = DECISIONS_TOPIC,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Compare each hour of live decision scores with the model's history in the prediction log.

    The baseline histograms are computed once and saved, so they stay the same across restarts.
    State is one histogram per model and hour and is never evicted, so no late decision is dropped.
    """
    baseline_path = f"{output}/baseline"
    if not table_exists(spark, baseline_path):
        baseline_df = score_histograms(read_table(spark, log), "model_uri")
        save(baseline_df.toDF("model_version", "baseline"), baseline_path)
    messages = subscribe(spark, source, [topic], get_max_batch_bytes(spark))
    decisions = accepted_events(decode_events(messages, {topic: DECISIONS}), DECISIONS)
    drift_df = (
        score_histograms(decisions, "model_version", window("ts", interval(HOUR)))
        .join(read_table(spark, baseline_path), "model_version", "left")
        .select(
            "model_version", col("window.start").alias("hour_start"), *drift_measures()
        )
    )
    return _start_upsert_stream(drift_table(spark, output), drift_df, checkpoint, every)


def outcome_matches_table(spark: SparkSession, path: str) -> BufferedAppendTable:
    """Return the ``match_outcomes`` table, whose pending rows are decisions awaiting an outcome."""
    return BufferedAppendTable(spark, path, MATCHED_OUTCOME_SCHEMA)


def match_outcomes(
    spark: SparkSession,
    decisions: str,
    outcomes: str,
    output: str,
    checkpoint: str,
    within: timedelta = HOUR,
    lateness: timedelta = 5 * MINUTE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Left join each decision to every outcome of its claim that occurs up to ``within`` later.

    An unmatched decision is appended with null outcome columns once the watermark passes its join
    window. The watermark trails the slower stream by ``lateness``. Each stream's maximum event time
    is stored with every batch, so restarts do not affect the result. Rows older than the watermark
    are dropped and counted in the batch's metadata.
    """
    table = outcome_matches_table(spark, output)
    ts_columns = ("decision_ts", "outcome_ts")
    decision_micros, outcome_micros = map(unix_micros, ts_columns)

    def get_watermark(metadata: dict) -> Column:
        max_event_times = [metadata.get(column) for column in ts_columns]
        return lit(
            0 if None in max_event_times else min(max_event_times) - micros(lateness)
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.settled.has(batch.name):
            return
        state_df, previous_metadata = table.carried_into(batch)
        is_late = coalesce(decision_micros, outcome_micros) < get_watermark(
            previous_metadata
        )
        max_ts_exprs = [
            greatest(
                F.max(unix_micros(column)),
                lit(previous_metadata.get(column)).cast("long"),
            ).alias(column)
            for column in ts_columns
        ]
        with cached(batch_df):
            metadata = (
                batch_df.agg(*max_ts_exprs, count_if(is_late).alias("late"))
                .first()
                .asDict()
            )
            logger.info(
                "Batch %s has %s rows that come too late",
                batch.number,
                metadata["late"],
            )
            with cached(
                _match_batch(state_df, batch_df.filter(~is_late), within)
            ) as result_df:
                is_pair = decision_micros.isNotNull() & outcome_micros.isNotNull()
                can_match = coalesce(
                    decision_micros + micros(within), outcome_micros
                ) >= get_watermark(metadata)
                keep_in_state = ~is_pair & can_match
                table.commit(
                    batch,
                    result_df,
                    final=~keep_in_state,
                    carry=keep_in_state,
                    note=metadata,
                )

    def read_valid_events(
        path: str, schema: StructType, columns: tuple[str, ...]
    ) -> DataFrame:
        valid_df = drop_missing_claim_ids(
            read_parquet_stream(spark, path, schema)
        ).filter(col("ts") > lit(EPOCH))
        return valid_df.withColumnRenamed("ts", columns[1]).select(*columns)

    events_df = read_valid_events(
        decisions, DECISION_SCHEMA, _DECISION_COLUMNS
    ).unionByName(
        read_valid_events(outcomes, OUTCOME_SCHEMA, _OUTCOME_COLUMNS),
        allowMissingColumns=True,
    )
    return for_each_batch(events_df, process_batch, checkpoint, every)


def _match_batch(
    state_df: DataFrame, batch_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return new matches plus all input events, flagging matches and unmatched decisions pending."""
    is_decision = col("decision_ts").isNotNull()
    new_events_df = batch_df.withColumns({PENDING: is_decision, "is_new": lit(True)})
    events_df = state_df.withColumn("is_new", lit(False)).unionByName(new_events_df)
    # Add the decision's time bucket to the join key so that only rows close in time are compared.
    # A matching decision is in either the outcome's bucket or the previous one.
    outcome_bucket = period_number("outcome_ts", within)
    decisions_df = events_df.filter(is_decision).select(
        *_DECISION_COLUMNS, "is_new", period_number("decision_ts", within).alias("hour")
    )
    outcomes_df = events_df.filter(~is_decision).select(
        *_OUTCOME_COLUMNS,
        col("is_new").alias("outcome_is_new"),
        explode(array(outcome_bucket, outcome_bucket - 1)).alias("hour"),
    )
    delay = unix_micros("outcome_ts") - unix_micros("decision_ts")
    matches_df = (
        decisions_df.join(outcomes_df, ["claim_id", "hour"])
        .filter(
            delay.between(0, micros(within)) & (col("is_new") | col("outcome_is_new"))
        )
        .select(*MATCHED_OUTCOME_SCHEMA.names, lit(True).alias(PENDING))
    )
    matched_keys_df = matches_df.select(
        "claim_id", "decision_ts", lit(True).alias("answered")
    ).distinct()
    still_pending = (col(PENDING) & col("answered").isNull()).alias(PENDING)
    flagged_events_df = events_df.join(
        matched_keys_df, ["claim_id", "decision_ts"], "left"
    )
    return matches_df.unionByName(
        flagged_events_df.select(*MATCHED_OUTCOME_SCHEMA.names, still_pending)
    )


def _start_upsert_stream(
    table: MetricsTable, metrics_df: DataFrame, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    if not table_exists(table.spark, table.path):
        table.upsert(create_empty_df(metrics_df.sparkSession, metrics_df.schema))
    return for_each_batch(
        metrics_df,
        lambda batch_df, _: table.upsert(batch_df),
        checkpoint,
        every,
        "update",
    )
