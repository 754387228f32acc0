"""Join claim decisions to outcomes and report on outcome coverage and delays."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from claimloom.functions.columns import zero_if_null
from claimloom.functions.time import EPOCH, seconds_between, utc_day
from claimloom.operators.latest import max_row_per_key
from claimloom.operators.quantiles import quantile, rank_values

DELAY_LIMITS_IN_SECONDS = {
    "within_minute": 60,
    "within_hour": 3600,
    "within_day": 86400,
}


def drop_missing_claim_ids(events: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``claim_id``."""
    return events.filter(col("claim_id") != "")


def get_latest_decisions(decisions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest decision per claim, breaking ties deterministically by column values."""
    order_by = ["ts", "decision", "risk_score", "model_version", *extra_columns]
    latest = max_row_per_key(drop_missing_claim_ids(decisions), ["claim_id"], order_by)
    return latest.withColumnRenamed("ts", "decision_ts")


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per claim, which supersedes earlier ones."""
    order_by = ["ts", "outcome", "payout_amount"]
    latest = max_row_per_key(drop_missing_claim_ids(outcomes), ["claim_id"], order_by)
    return latest.withColumnRenamed("ts", "outcome_ts")


def join_decisions_to_outcomes(
    decisions: DataFrame, outcomes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join each claim's latest decision to its latest outcome."""
    latest_decisions = get_latest_decisions(decisions, *extra_columns)
    return latest_decisions.join(get_latest_outcomes(outcomes), "claim_id", "left")


def build_outcome_matrix(decision_outcomes: DataFrame) -> DataFrame:
    """Aggregate claims and payouts by model, decision and outcome, with each outcome's ``share``."""
    outcome_totals = decision_outcomes.groupBy(
        "model_version", "decision", "outcome"
    ).agg(
        count("*").alias("claims"),
        zero_if_null(F.sum("payout_amount")).alias("payout_sum"),
    )
    decision_total = F.sum("claims").over(
        Window.partitionBy("model_version", "decision")
    )
    return outcome_totals.withColumn("share", col("claims") / decision_total)


def build_claim_funnel(
    bronze: DataFrame,
    prediction_log: DataFrame,
    decisions: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Count logged, decided and settled claims by the day they were first ingested.

    The four tables are unioned and aggregated once by claim to avoid three joins.
    """
    stages = {"logged": prediction_log, "decided": decisions, "settled": outcomes}
    stage_events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            table.select("claim_id", lit(True).alias(stage))
            for stage, table in stages.items()
        ),
        bronze.select("claim_id", "ingest_ts"),
    )
    claims = (
        drop_missing_claim_ids(stage_events)
        .fillna(False)
        .groupBy("claim_id")
        .agg(
            F.min("ingest_ts").alias("arrived"),
            *[bool_or(stage).alias(stage) for stage in stages],
        )
        .dropna(subset="arrived")
    )
    return claims.groupBy(utc_day("arrived").alias("ingest_day")).agg(
        count("*").alias("claims"),
        *[count_if(stage).alias(stage) for stage in stages],
        count_if(least(*stages)).alias("completed"),
        count_if(~greatest(*stages)).alias("untouched"),
    )


def compute_outcome_delays(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize the delay from each claim's first decision to first outcome, by day and decision."""
    has_timestamp = col("ts") != lit(EPOCH)
    negated_ts = (-unix_micros("ts")).alias("earliness")
    first_decisions = max_row_per_key(
        drop_missing_claim_ids(decisions)
        .filter(has_timestamp)
        .select("claim_id", negated_ts, "decision", "ts"),
        ["claim_id"],
        ["earliness", "decision", "ts"],
    )
    first_outcomes = (
        drop_missing_claim_ids(outcomes)
        .filter(has_timestamp)
        .groupBy("claim_id")
        .agg(F.min("ts").alias("settled"))
    )
    claims = first_decisions.join(first_outcomes, "claim_id", "left").withColumn(
        "decision_day", utc_day("ts")
    )

    group_keys = ["decision_day", "decision"]
    delay = col("value")
    count_conditions = {
        "claims": lit(True),
        "pending": delay.isNull(),
        **{name: delay <= seconds for name, seconds in DELAY_LIMITS_IN_SECONDS.items()},
    }
    counts = [
        F.sum(when(condition, col("frequency")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]
    ranked_delays = rank_values(claims, group_keys, seconds_between("ts", "settled"))
    return ranked_delays.groupBy(*group_keys).agg(
        *counts, quantile(0.5).alias("delay_median")
    )
