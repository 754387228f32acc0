"""Build and maintain the gold table of claims and their model features.

The batch backfill, the incremental merge and the gold stream share these definitions. Each window
ends at its claim's event time, so no feature leaks future data.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    log1p,
    try_divide,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType

from claimloom.functions.columns import (
    with_pushdown_barrier,
    first_matching_condition,
    to_indicator,
    zero_if_null,
)
from claimloom.functions.money import (
    split_amount,
    combine_amount_parts,
    is_finite_amount,
    find_magnitude_bands,
)
from claimloom.functions.time import DAY, EPOCH, MINUTE, micros, period_number, utc_day
from claimloom.operators.trailing import trailing_sums_by_keys
from claimloom.plans.claims import parse_claims, with_event_time
from claimloom.schemas import GOLD_SCHEMA, LONG, STRING, build_schema
from claimloom.session import checkpoint_to_shared_folder
from claimloom.sources.files import Folder
from claimloom.sources.tables import (
    RewritableTable,
    day_partition_filter,
    read_repartitioned,
    read_table,
)

logger = logging.getLogger(__name__)

HORIZON = 30 * MINUTE
SHORT_HORIZONS = {"30m": HORIZON}
LONG_HORIZONS = {"30d": 30 * DAY, "90d": 90 * DAY}

# Trailing-window features stored in gold for each entity.
ENTITY_MEASURES = {
    "member": ("claim_count", "claim_amount_sum", "claim_amount_avg"),
    "provider": ("claim_count", "claim_amount_avg"),
}

# How a claim's ingest time compares with its event time. The gold stream loads only "on_time".
ARRIVAL_STATUSES = ("without_time", "future_dated", "late", "on_time")

# Lineage stored with each gold row: the job that loaded it, the source message if a merge
# inserted it, and the last merge action applied to it.
_LINEAGE_SCHEMA = build_schema(loaded_by=STRING, message_id=LONG, merge_action=STRING)
_STORAGE_SCHEMA = build_schema(
    GOLD_SCHEMA, **{f.name: f.dataType for f in _LINEAGE_SCHEMA}, event_day=DateType()
)


def feature_names(horizons: Mapping[str, timedelta] = SHORT_HORIZONS) -> list[str]:
    """Return the member and provider feature names for the given horizons."""
    return [
        f"{entity}_{measure}_{suffix}"
        for suffix in horizons
        for entity, measures in ENTITY_MEASURES.items()
        for measure in measures
    ]


# The gold columns that come from the claim itself.
ROW_LEVEL_COLUMNS = tuple(
    name for name in GOLD_SCHEMA.names if name not in feature_names()
)


def with_row_features(claims: DataFrame) -> DataFrame:
    """Add the row-level features used in both training and scoring."""
    return claims.withColumns(
        {
            "log_claim_amount": log1p("claim_amount"),
            "is_api": to_indicator(col("channel") == "api"),
            "no_attachments": to_indicator(col("attachments_count") == 0),
        }
    )


def with_entity_activity(
    claims: DataFrame,
    entities: Sequence[str],
    horizons: Mapping[str, timedelta] = SHORT_HORIZONS,
    include_current: bool = True,
    **count_conditions: Column,
) -> DataFrame:
    """Return claims that have an ``event_ts``, with each entity's trailing count, amount sum and mean.

    All features are 0 for a null entity ID. Each extra keyword argument adds a trailing count of
    the claims that match its condition.
    """
    amount = col("claim_amount")
    bands = find_magnitude_bands(claims)
    amount_parts = {
        f"part{index}": part for index, part in enumerate(split_amount(amount, bands))
    }
    counts = {
        "claim_count": lit(1),
        **{
            name: to_indicator(condition)
            for name, condition in count_conditions.items()
        },
    }
    sum_specs = {
        f"{name}_{suffix}": (value, horizon)
        for suffix, horizon in horizons.items()
        for name, value in {
            **counts,
            **amount_parts,
            "amounts": to_indicator(is_finite_amount(amount)),
        }.items()
    }
    entity_keys = {entity: f"{entity}_id" for entity in entities}
    features, temp_columns = {}, []
    for entity in entities:
        for suffix in horizons:
            *part_columns, amount_count_column = (
                f"{entity}_{name}_{suffix}" for name in (*amount_parts, "amounts")
            )
            amount_sum = combine_amount_parts(*map(col, part_columns), bands=bands)
            measures = {name: col(f"{entity}_{name}_{suffix}") for name in counts}
            measures.update(
                claim_amount_sum=amount_sum,
                claim_amount_avg=try_divide(amount_sum, amount_count_column),
            )
            for name, value in measures.items():
                has_entity_id = col(entity_keys[entity]).isNotNull()
                features[f"{entity}_{name}_{suffix}"] = zero_if_null(
                    when(has_entity_id, value)
                )
            temp_columns += [*part_columns, amount_count_column]
    trailing_sums = trailing_sums_by_keys(
        claims, entity_keys, sum_specs, include_current
    )
    return trailing_sums.withColumns(features).drop(*temp_columns)


def with_trailing_features(
    claims: DataFrame,
    horizons: Mapping[str, timedelta] = SHORT_HORIZONS,
    include_current: bool = True,
    **count_conditions: Column,
) -> DataFrame:
    """Return claims that have an ``event_ts``, with member and provider features (two shuffles).

    Without ``include_current``, windows cover only earlier claims, matching feature store lookups.
    """
    return with_entity_activity(
        claims, list(ENTITY_MEASURES), horizons, include_current, **count_conditions
    )


def prepare_claims(bronze: DataFrame) -> DataFrame:
    """Add the ``ROW_LEVEL_COLUMNS`` that bronze rows are missing."""
    return with_row_features(with_event_time(bronze)).withColumn(
        "label", col("label_should_decline")
    )


def with_arrival_status(bronze: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Prepare claims and add ``arrival``, one of ``ARRIVAL_STATUSES``.

    Each claim is classified against its own ingest time, so its status is independent of batch
    boundaries, and a future-dated claim cannot cause others to be marked late.
    """
    event_micros = unix_micros("event_ts")
    ingest_micros = unix_micros("ingest_ts")
    conditions = [
        event_micros.isNull(),
        event_micros > ingest_micros,
        event_micros < ingest_micros - micros(allowed_lateness),
        lit(True),
    ]
    claims = prepare_claims(bronze).withColumn(
        "event_ts", with_pushdown_barrier(col("event_ts"))
    )
    return claims.withColumn(
        "arrival", first_matching_condition(dict(zip(ARRIVAL_STATUSES, conditions)))
    )


def build_gold(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one gold row per bronze row with a parseable event time."""
    return with_trailing_features(prepare_claims(bronze)).select(
        *GOLD_SCHEMA.names, *extra_columns
    )


def gold_table(spark: SparkSession, path: str) -> RewritableTable:
    """Return the gold table, partitioned by event day and shared by the backfill, stream and merge."""
    return RewritableTable(
        spark, path, partition_by="event_day", schema=_STORAGE_SCHEMA
    )


def to_gold_schema(gold: DataFrame, loaded_by: str) -> DataFrame:
    """Conform gold rows to the storage schema, filling in ``loaded_by`` where it is missing."""
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in _LINEAGE_SCHEMA
        if f.name not in gold.columns
    }
    derived_columns = {
        "loaded_by": coalesce("loaded_by", lit(loaded_by)),
        "event_day": utc_day("event_ts"),
    }
    return (
        gold.withColumns(missing_columns)
        .withColumns(derived_columns)
        .select(*_STORAGE_SCHEMA.names)
    )


def get_epoch_days_between(start_micros: int, end_micros: int) -> range:
    """Return the epoch days that overlap an inclusive range of epoch microseconds."""
    return range(start_micros // micros(DAY), end_micros // micros(DAY) + 1)


def read_gold(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the day partitions covering a time range and its lookback, without listing the others."""
    days = get_epoch_days_between(micros(start - HORIZON - EPOCH), micros(end - EPOCH))
    return read_table(spark, path, day_partition_filter(days))


def between(gold: DataFrame, start: Column, end: Column) -> DataFrame:
    """Filter to an inclusive time range, pruning partitions if gold is partitioned by day."""
    if "event_day" in gold.columns:
        gold = gold.filter(col("event_day").between(utc_day(start), utc_day(end)))
    return gold.filter(col("event_ts").between(start, end))


def backfill_gold(spark: SparkSession, bronze: str, gold: str) -> dict[str, int]:
    """Rebuild the whole gold table from bronze and return the written and skipped row counts.

    A gold stream reading the same bronze table resumes with the claims ingested later.
    """
    claims = read_table(spark, bronze)
    table = gold_table(spark, gold)
    row_count, max_ingest_micros = claims.agg(
        count("*"), F.max(unix_micros("ingest_ts"))
    ).first()
    metadata = {"backfilled_until": {Folder(spark, bronze).uri(): max_ingest_micros}}
    table.replace(to_gold_schema(build_gold(claims), "backfill"), metadata)
    written_count = table.read().count()
    counts = {
        "gold_rows": written_count,
        "rows_without_time": row_count - written_count,
    }
    logger.info("Backfilled %s: %s", gold, counts)
    return counts


def merge_into_gold(
    spark: SparkSession, messages: str, gold: str, skip_streamed: bool = True
) -> None:
    """Merge claim messages into the gold table and recompute features for the affected rows.

    A late claim changes the windows of its member's and provider's claims in the next 30 minutes.
    Only affected day partitions are rewritten, and previously merged messages are skipped. If a
    stream writes to the table, ``skip_streamed`` also skips on-time claims, which the stream loads.
    """
    table = gold_table(spark, gold)
    lateness_micros = table.note().get("lateness") if skip_streamed else None
    excluded_statuses = (
        ["without_time"] if lateness_micros is None else ["without_time", "on_time"]
    )
    parsed = parse_claims(read_repartitioned(spark, messages))
    claims = with_arrival_status(parsed, timedelta(microseconds=lateness_micros or 0))
    candidates = claims.filter(~col("arrival").isin(excluded_statuses))
    candidates = checkpoint_to_shared_folder(
        candidates.select(*ROW_LEVEL_COLUMNS, "message_id")
    )
    already_merged = table.read(
        day_partition_filter(_get_affected_days(candidates))
    ).dropna(subset="message_id")
    new_claims = checkpoint_to_shared_folder(
        candidates.join(already_merged, "message_id", "left_anti")
    )
    affected_days = _get_affected_days(new_claims)
    if not affected_days:
        return

    # Also read the previous day's last 30 minutes, the lookback for each day's earliest windows.
    previous_days = {day - 1 for day in affected_days}
    combined = (
        table.read(day_partition_filter(affected_days | previous_days))
        .filter(_event_day_in(affected_days) | _last_affected_day().isin(affected_days))
        .drop(*feature_names())
        .withColumn("is_new", lit(False))
        .unionByName(
            new_claims.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
    )
    merge_action = (
        when(col("is_new"), "inserted")
        .when(col("member_new_30m") + col("provider_new_30m") > 0, "updated")
        .otherwise(col("merge_action"))
    )
    recomputed = with_trailing_features(combined, new=col("is_new"))
    merged = to_gold_schema(
        recomputed.withColumn("merge_action", merge_action), "repair"
    )
    table.update(
        merged.filter(_event_day_in(affected_days)),
        provisional=table.provisional().filter(~_event_day_in(affected_days)),
    )


def _get_affected_days(claims: DataFrame) -> set[int]:
    """Return the epoch days whose windows can include these claims; collects one row per day."""
    boundary_days = array(period_number("event_ts", DAY), _last_affected_day())
    return {
        row[0] for row in claims.select(explode(boundary_days)).distinct().collect()
    }


def _last_affected_day() -> Column:
    return period_number(col("event_ts") + lit(HORIZON), DAY)


def _event_day_in(epoch_days: set[int]) -> Column:
    return unix_date("event_day").isin(epoch_days)
