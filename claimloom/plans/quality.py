"""Data quality checks for bronze claims: missing fields, duplicates and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from claimloom.functions.columns import zero_if_null
from claimloom.functions.time import MINUTE, micros, utc_day
from claimloom.operators.ordering import Ordering
from claimloom.operators.running import PRECEDING_ROWS, maximum, with_running_aggregates
from claimloom.plans.claims import filter_with_event_time, with_event_time
from claimloom.schemas import BRONZE_SCHEMA, CLAIM_SCHEMA
from claimloom.sources.tables import read_repartitioned, save

# Maps each check name to the column that must be non-null for a row to pass.
QUALITY_CHECKS = {
    "missing_claim_id": "claim_id",
    "missing_member_id": "member_id",
    "missing_policy_id": "policy_id",
    "missing_provider_id": "provider_id",
    "missing_claim_amount": "claim_amount",
    "unreadable_time": "event_ts",
}

WATERMARK_DELAYS_IN_MINUTES = (1, 5, 15, 60, 1440)


def filter_valid_claims(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that pass all ``QUALITY_CHECKS``."""
    return (
        with_event_time(bronze)
        .dropna(subset=list(QUALITY_CHECKS.values()))
        .select(*BRONZE_SCHEMA.names)
    )


def filter_invalid_claims(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that fail any check, with the failed check names in ``faults``."""
    failed_checks = [
        when(isnull(column), check_name)
        for check_name, column in QUALITY_CHECKS.items()
    ]
    invalid = with_event_time(bronze).filter(coalesce(*failed_checks).isNotNull())
    return invalid.select(
        *BRONZE_SCHEMA.names, array_compact(array(*failed_checks)).alias("faults")
    )


def build_quality_report(valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Count check failures, blank rows and duplicates per ingest day.

    Among rows that match on all claim fields, the earliest ingested is the original. The others
    count as duplicates on their own ingest days.
    """
    all_claims = valid.unionByName(invalid, allowMissingColumns=True)
    is_blank = least(*map(isnull, CLAIM_SCHEMA.names))
    ingest_day = utc_day("ingest_ts").alias("ingest_day")
    daily_counts = all_claims.groupBy(ingest_day).agg(
        count("*").alias("row_count"),
        *[
            count_if(array_contains("faults", check_name)).alias(check_name)
            for check_name in QUALITY_CHECKS
        ],
        count_if(isnull("faults")).alias("valid_rows"),
        count_if(is_blank).alias("blank_rows"),
    )
    original_counts = (
        all_claims.filter(~is_blank)
        .groupBy(*CLAIM_SCHEMA.names)
        .agg(F.min("ingest_ts").alias("ingest_ts"))
        .groupBy(ingest_day)
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("row_count") - col("blank_rows") - zero_if_null("originals")
    joined = daily_counts.join(original_counts, "ingest_day", "left")
    return joined.select(*daily_counts.columns, duplicate_count.alias("repeated_rows"))


def validate_bronze(
    spark: SparkSession, bronze: str, valid: str, quarantine: str
) -> DataFrame:
    """Write valid and invalid bronze rows to separate tables and return a quality report."""
    claims = read_repartitioned(spark, bronze)
    valid_claims = save(filter_valid_claims(claims), valid)
    invalid_claims = save(filter_invalid_claims(claims), quarantine)
    return build_quality_report(valid_claims, invalid_claims)


def build_lateness_report(
    bronze: DataFrame,
    watermark_delays_in_minutes: Sequence[int] = WATERMARK_DELAYS_IN_MINUTES,
) -> DataFrame:
    """Report the claims a watermark would have dropped, per ingest day and watermark delay.

    Lateness is how far a claim's event time trails the maximum event time ingested before it.
    Future-dated claims are excluded because they would make all subsequent claims appear late.
    """
    ingest_order = Ordering.sample(bronze, [], unix_micros("ingest_ts"))
    claims = filter_with_event_time(with_event_time(bronze)).filter(
        col("event_ts") <= col("ingest_ts")
    )
    event_micros = unix_micros("event_ts")
    arrivals = with_running_aggregates(
        claims, ingest_order, {"newest_event": maximum(event_micros, PRECEDING_ROWS)}
    )

    def build_lateness_metrics(delay_minutes: int) -> Column:
        is_late = col("newest_event") - event_micros > micros(delay_minutes * MINUTE)
        return struct(
            lit(delay_minutes).alias("allowance_minutes"),
            count("*").alias("row_count"),
            count_if(is_late).alias("late_rows"),
            zero_if_null(F.sum(when(is_late, col("claim_amount")))).alias(
                "late_amount"
            ),
        )

    return (
        arrivals.groupBy(utc_day("ingest_ts").alias("ingest_day"))
        .agg(
            array(*map(build_lateness_metrics, watermark_delays_in_minutes)).alias(
                "allowances"
            )
        )
        .select("ingest_day", inline("allowances"))
        .withColumn("late_share", col("late_rows") / col("row_count"))
    )
