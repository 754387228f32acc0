"""Streaming jobs for the decision and outcome topics: loading, deduplication and claim status."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    length,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimloom.functions.time import MINUTE, floor_to, micros, period_number, utc_day
from claimloom.plans.events import (
    DECISIONS,
    EVENT_ORDER,
    EVENT_TOPICS,
    OUTCOMES,
    EventKind,
    accepted_events,
    decode_events,
    decode_lines,
    skipped_messages,
)
from claimloom.plans.outcomes import drop_missing_claim_ids
from claimloom.schemas import LONG, MESSAGE_SCHEMA, STRING, TIMESTAMP, build_schema
from claimloom.session import cached
from claimloom.sources.tables import AppendTable, UpsertTable, read_table, table_path
from claimloom.sources.topics import DECISIONS_TOPIC, OUTCOMES_TOPIC, subscribe
from claimloom.streaming.runner import Batch, get_max_batch_bytes, for_each_batch
from claimloom.streaming.settling import PENDING, BufferedAppendTable

logger = logging.getLogger(__name__)

MAX_MALFORMED_LINES_PER_MINUTE = 1000
REDELIVERY_WINDOW = 5 * MINUTE

_DECISION_STATUS_COLUMNS = ("decision_ts", "decision", "risk_score")
_OUTCOME_STATUS_COLUMNS = ("outcome_ts", "outcome", "payout_amount")


class TooManyMalformedLinesError(RuntimeError):
    """Raised when a topic's malformed line rate exceeds the limit, indicating a faulty producer."""


class EventTables:
    """The output tables of the event loaders, stored under one path and partitioned by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.skipped = self._table(
            "skipped_messages", build_schema(MESSAGE_SCHEMA, reason=STRING), "msg_ts"
        )

    def events(self, kind: EventKind) -> AppendTable:
        """Return the decision or outcome table, which includes the source message ID, if any."""
        schema = build_schema(kind.schema, message_id=LONG)
        return self._table(f"{kind.name}_events", schema, "ts", *EVENT_ORDER)

    def broken_lines(self, kind: EventKind) -> AppendTable:
        """Return the table of malformed line counts per batch and minute of arrival."""
        return self._table(
            f"broken_{kind.name}_lines",
            build_schema(minute=TIMESTAMP, lines=LONG),
            "minute",
        )

    def _table(
        self, name: str, schema: StructType, ts_column: str, *sort_by: str
    ) -> AppendTable:
        return AppendTable(
            self.spark, table_path(self.path, name), schema, sort_by, ts_column
        )


def load_events(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    decisions_topic: str = DECISIONS_TOPIC,
    outcomes_topic: str = OUTCOMES_TOPIC,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load decisions and outcomes from one subscription; quarantine bad messages with a reason."""
    kind_by_topic = {decisions_topic: DECISIONS, outcomes_topic: OUTCOMES}
    tables = EventTables(spark, output)

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        decoded_df = decode_events(batch_df, kind_by_topic)
        # Only skipped messages need their raw payload, so null out the rest to save cache space.
        skipped_payload = when(col("reason").isNotNull(), col("msg_value"))
        with cached(decoded_df.withColumn("msg_value", skipped_payload)) as decoded_df:
            for kind in kind_by_topic.values():
                tables.events(kind).append(
                    accepted_events(decoded_df, kind), batch.name
                )
            tables.skipped.append(skipped_messages(decoded_df), batch.name)

    messages = subscribe(spark, source, list(kind_by_topic), get_max_batch_bytes(spark))
    return for_each_batch(messages, load_batch, checkpoint, every)


def load_decision_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topic: str = DECISIONS_TOPIC,
    max_broken: int = MAX_MALFORMED_LINES_PER_MINUTE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load decisions sent as JSON Lines, using each record's own timestamp as its event time."""
    messages = subscribe(spark, source, [topic], get_max_batch_bytes(spark))
    lines = decode_lines(messages, DECISIONS, sent_time=True)
    return _load_lines(
        lines, DECISIONS, EventTables(spark, output), max_broken, checkpoint, every
    )


def load_outcome_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    stored: str | None = None,
    topic: str = OUTCOMES_TOPIC,
    max_broken: int = MAX_MALFORMED_LINES_PER_MINUTE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load outcomes sent as JSON Lines, seeding the output from the ``stored`` table if given."""
    tables = EventTables(spark, output)
    if stored:
        history_df = read_table(spark, stored).withColumn(
            "message_id", lit(None).cast("long")
        )
        tables.events(OUTCOMES).append(history_df, "stored")
    messages = subscribe(spark, source, [topic], get_max_batch_bytes(spark))
    lines = decode_lines(messages, OUTCOMES, sent_time=False)
    return _load_lines(lines, OUTCOMES, tables, max_broken, checkpoint, every)


def _load_lines(
    lines: DataFrame,
    kind: EventKind,
    tables: EventTables,
    max_broken: int,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    counts_table = tables.broken_lines(kind)

    def load_batch(rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            malformed_by_minute = rows.filter("broken").groupBy(
                floor_to("msg_ts", MINUTE).alias("minute")
            )
            counts_table.append(
                malformed_by_minute.agg(count("*").alias("lines")), batch.name
            )
            _check_malformed_lines(counts_table, batch, max_broken)
            tables.events(kind).append(rows.filter("NOT broken"), batch.name)

    return for_each_batch(lines, load_batch, checkpoint, every)


def _check_malformed_lines(counts_table: AppendTable, batch: Batch, limit: int) -> None:
    """Raise if any minute in this batch exceeds the limit, including counts from earlier batches."""
    batch_counts_df = counts_table.read(batch.name)
    days = [
        row[0] for row in batch_counts_df.select(utc_day("minute")).distinct().collect()
    ]
    if not days:
        return
    counts_by_minute = (
        counts_table.read_days(days)
        .join(batch_counts_df, "minute", "left_semi")
        .groupBy("minute")
    )
    peak = (
        counts_by_minute.agg(F.sum("lines").alias("lines"))
        .orderBy(desc("lines"))
        .first()
    )
    logger.warning(
        "Batch %s has broken lines, up to %s in a minute", batch.number, peak.lines
    )
    if peak.lines > limit:
        raise TooManyMalformedLinesError(
            f"{peak.lines} broken lines at {peak.minute}; limit {limit}"
        )


def deduplicated_messages_table(spark: SparkSession, path: str) -> BufferedAppendTable:
    """Return the output table of ``drop_redeliveries``. Its folder can be read as a topic."""
    return BufferedAppendTable(spark, path, MESSAGE_SCHEMA, last_seen=LONG)


def drop_redeliveries(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    within: timedelta = REDELIVERY_WINDOW,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate event messages whose payload was last seen on the topic at most ``within`` earlier.

    Unlike Spark's built-in deduplication, every duplicate extends the window. Only the first
    occurrence in each time bucket of length ``within`` can be kept, so any number of duplicates
    in a bucket are pre-aggregated to one row before the shuffle.
    """
    table = deduplicated_messages_table(spark, output)
    msg_micros = unix_micros("msg_ts")
    dedup_keys = ("topic", "msg_value")

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.settled.has(batch.name):
            return
        state_df, _ = table.carried_into(batch)
        first_message = F.min(struct("msg_ts", "message_id", "msg_key", PENDING))
        buckets_df = (
            state_df.unionByName(
                batch_df.withColumns({"last_seen": msg_micros, PENDING: lit(True)})
            )
            # Payloads share a common prefix, so sorting by their hash first is much faster.
            .withColumns(
                {
                    "hash": xxhash64(*dedup_keys),
                    "period": period_number("msg_ts", within),
                }
            )
            .groupBy("hash", *dedup_keys, "period")
            .agg(first_message.alias("first"), F.max("last_seen").alias("last_seen"))
            .select("*", "first.*")
        )
        gap = msg_micros - lag("last_seen").over(
            Window.partitionBy("hash", *dedup_keys).orderBy("period")
        )
        should_emit = col(PENDING) & coalesce(gap > micros(within), lit(True))
        with cached(
            buckets_df.select(
                *MESSAGE_SCHEMA.names, "last_seen", should_emit.alias(PENDING)
            )
        ) as flagged_df:
            # Rows at the latest timestamp are not final: a later duplicate could win the tie-break.
            max_seen_micros = lit(flagged_df.agg(F.max("last_seen")).first()[0])
            keep_in_state = col("last_seen") + micros(within) >= max_seen_micros
            table.commit(
                batch,
                flagged_df,
                final=msg_micros < max_seen_micros,
                carry=keep_in_state,
                note={},
            )

    messages = subscribe(spark, source, list(EVENT_TOPICS)).filter(
        length("msg_value") > 0
    )
    return for_each_batch(messages, deduplicate_batch, checkpoint, every)


def claim_status_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that ``track_claim_status`` maintains."""
    return UpsertTable(spark, path, _merge_statuses)


def track_claim_status(
    spark: SparkSession,
    source: str,
    decisions: str,
    outcomes: str,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each claim's latest decision and outcome, seeding the table from the stored events."""
    table = claim_status_table(spark, output)
    if not table.exists():
        table.upsert(
            _build_status_rows(
                read_table(spark, decisions), read_table(spark, outcomes)
            )
        )

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        decoded_df = decode_events(batch_df)
        decisions_df, outcomes_df = (
            accepted_events(decoded_df, kind) for kind in (DECISIONS, OUTCOMES)
        )
        table.upsert(_build_status_rows(decisions_df, outcomes_df))

    messages = subscribe(spark, source, list(EVENT_TOPICS), get_max_batch_bytes(spark))
    return for_each_batch(messages, upsert_batch, checkpoint, every)


def _build_status_rows(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    decision_updates = decisions.withColumnRenamed("ts", "decision_ts").select(
        "claim_id", *_DECISION_STATUS_COLUMNS
    )
    outcome_updates = outcomes.withColumnRenamed("ts", "outcome_ts").select(
        "claim_id", *_OUTCOME_STATUS_COLUMNS
    )
    return drop_missing_claim_ids(
        decision_updates.unionByName(outcome_updates, allowMissingColumns=True)
    )


def _merge_statuses(rows: DataFrame) -> DataFrame:
    has_decision = col("decision_ts").isNotNull()
    has_outcome = col("outcome_ts").isNotNull()
    merged_df = rows.groupBy("claim_id").agg(
        F.max(when(has_decision, struct(*_DECISION_STATUS_COLUMNS))).alias("decided"),
        F.max(when(has_outcome, struct(*_OUTCOME_STATUS_COLUMNS))).alias("settled"),
    )
    status = (
        when(~has_outcome, "pending").when(~has_decision, "orphan").otherwise("settled")
    )
    return merged_df.select("claim_id", "decided.*", "settled.*").withColumn(
        "claim_status", status
    )
