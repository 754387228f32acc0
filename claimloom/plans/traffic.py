"""Operations dashboard metrics computed from the prediction log."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    isnan,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from claimloom.functions.columns import alias_columns, null_if_empty
from claimloom.functions.risk import (
    APPROVE,
    DECLINE,
    THRESHOLD_PRESETS,
    REVIEW,
    Thresholds,
    decide,
    is_probability,
)
from claimloom.functions.sketches import merge_salt, merged_quantiles, quantile_sketch
from claimloom.functions.time import (
    DAY,
    HOUR,
    floor_to,
    micros,
    period_number,
    period_start,
    utc_day,
)
from claimloom.operators.quantiles import quantile, rank_values
from claimloom.plans.registry import PRODUCTION, get_production_intervals

LATENCY_PERCENTILES = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}

# One-sided critical value of the standard normal distribution at p = 0.001.
ALERT_Z_SCORE = 3.09


def decision_counts() -> list[Column]:
    """Return aggregates that count ``approved``, ``reviewed`` and ``declined`` predictions."""
    decisions = {"approved": APPROVE, "reviewed": REVIEW, "declined": DECLINE}
    return [
        count_if(col("decision") == value).alias(name)
        for name, value in decisions.items()
    ]


def compute_rates_per_period(log: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Compute approval, review and decline rates per period."""
    rates = {
        "approve_rate": "approved",
        "review_rate": "reviewed",
        "decline_rate": "declined",
    }
    return (
        log.groupBy(floor_to("ts", period).alias("period_start"))
        .agg(F.count("*").alias("predictions"), *decision_counts())
        .withColumns(
            {rate: col(count) / col("predictions") for rate, count in rates.items()}
        )
    )


def compute_traffic_per_period(log: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Count requests and distinct members and providers per period, zero-filling empty periods."""
    period_index = period_number("ts", period)
    metrics = {
        "requests": F.count("*"),
        "requests_per_second": F.count("*") / period.total_seconds(),
        "members": count_distinct(null_if_empty("member_id")),
        "providers": count_distinct(null_if_empty("provider_id")),
    }
    active_periods = log.groupBy(period_index.alias("number")).agg(
        *alias_columns(metrics)
    )
    return (
        log.agg(sequence(F.min(period_index), F.max(period_index)).alias("numbers"))
        .select(explode("numbers").alias("number"))
        .join(active_periods, "number", "left")
        .fillna(0)
        .select(period_start(col("number"), period).alias("period_start"), *metrics)
    )


def compute_latency_per_period(log: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Compute the exact mean, percentiles and maximum of scoring latency per period."""
    with_period = log.withColumn("period_start", floor_to("ts", period))
    ranked = rank_values(with_period, ["period_start"], col("latency_ms"))
    return ranked.groupBy("period_start").agg(
        F.sum("frequency").alias("predictions"),
        (F.sum(col("value") * col("frequency")) / F.sum("frequency")).alias(
            "latency_avg"
        ),
        *[
            quantile(probability).alias(name)
            for name, probability in LATENCY_PERCENTILES.items()
        ],
        F.max("value").alias("latency_max"),
    )


def estimate_latency_percentiles(
    log: DataFrame, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate latency percentiles per model and day, per model, per day and overall.

    Quantile sketches are built once per model and day, then merged to produce the rollups.
    """
    sketches = log.groupBy(
        "model_uri", utc_day("ts").alias("log_day"), merge_salt()
    ).agg(
        F.count("*").alias("rows"),
        quantile_sketch(col("latency_ms"), sketch_size).alias("sketch"),
        F.max("latency_ms").alias("slowest"),
    )
    probabilities = list(LATENCY_PERCENTILES.values())
    estimates = merged_quantiles(col("sketch"), col("rows"), probabilities, sketch_size)
    return sketches.cube("model_uri", "log_day").agg(
        F.sum("rows").alias("predictions"),
        *[
            estimates[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ],
        F.max("slowest").alias("latency_max"),
    )


def get_latest_predictions(log: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` predictions, numbered from 1."""
    order_by = [desc("event_time"), "claim_id", "decision", "risk_score"]
    predictions = log.select(
        col("ts").alias("event_time"), "claim_id", "decision", "risk_score"
    )
    position = row_number().over(Window.orderBy(*order_by)).alias("list_position")
    return predictions.orderBy(*order_by).limit(limit).select(position, "*")


def detect_decline_spikes(
    log: DataFrame, lookback: timedelta = DAY, z_threshold: float = ALERT_Z_SCORE
) -> DataFrame:
    """Flag hours in which a model's decline rate significantly exceeds its trailing baseline."""
    hourly = log.groupBy("model_uri", floor_to("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("predictions"), *decision_counts()
    )
    window = (
        Window.partitionBy("model_uri")
        .orderBy(unix_micros("hour_start"))
        .rangeBetween(-micros(lookback), -1)
    )
    rate = col("declined") / col("predictions")
    baseline = F.sum("declined").over(window) / F.sum("predictions").over(window)
    z_score = try_divide(
        rate - baseline, sqrt(baseline * (1 - baseline) / col("predictions"))
    )
    return hourly.select(
        "model_uri",
        "hour_start",
        "predictions",
        rate.alias("decline_rate"),
        baseline.alias("baseline_rate"),
        z_score.alias("z_score"),
        coalesce(z_score > z_threshold, lit(False)).alias("alert"),
    )


def replay_policies(
    log: DataFrame, presets: Mapping[str, Thresholds] = THRESHOLD_PRESETS
) -> DataFrame:
    """Compute how the logged decisions would change under each threshold preset."""
    score = col("risk_score")
    new_decisions = [
        decide(score, thresholds).alias(name) for name, thresholds in presets.items()
    ]
    transitions = (
        log.filter(~isnan(score))
        .select("model_uri", col("decision").alias("logged_decision"), *new_decisions)
        .unpivot(
            ["model_uri", "logged_decision"], list(presets), "preset", "new_decision"
        )
        .groupBy("preset", "model_uri", "logged_decision", "new_decision")
        .agg(F.count("*").alias("predictions"))
    )
    model_total = F.sum("predictions").over(Window.partitionBy("preset", "model_uri"))
    return transitions.withColumn("share", col("predictions") / model_total)


def count_predictions_by_version(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate predictions by logged model URI and the version it resolved to at the time."""
    intervals = _get_uri_validity_intervals(versions)
    ts = col("ts")
    join_conditions = [
        col("model_uri") == col("uri"),
        col("since").isNull() | (ts >= col("since")),
        col("until").isNull() | (ts < col("until")),
    ]
    return (
        log.join(intervals, join_conditions, "left")
        .groupBy("model_uri", "version_no")
        .agg(
            F.count("*").alias("predictions"),
            (count_if(col("decision") == DECLINE) / F.count("*")).alias("decline_rate"),
            avg(when(is_probability(), col("risk_score"))).alias("score_avg"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
    )


def _get_uri_validity_intervals(versions: DataFrame) -> DataFrame:
    """Map each URI to its version between ``since`` and ``until``; null means unbounded."""

    def build_uri(suffix: Column) -> Column:
        return concat(lit("models:/"), "model_name", lit("/"), suffix).alias("uri")

    by_stage = get_production_intervals(versions).select(
        build_uri(lit(PRODUCTION)), "version_no", "since", "until"
    )
    by_version = versions.select(
        build_uri(col("version_no").cast("string")), "version_no"
    ).distinct()
    return by_stage.unionByName(by_version, allowMissingColumns=True)
