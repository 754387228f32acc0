"""Evaluate risk scores against actual outcomes, as joined by ``outcomes.join_decisions_to_outcomes``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from claimloom.functions.columns import to_indicator, alias_columns, zero_if_null
from claimloom.functions.histograms import score_bin
from claimloom.functions.risk import DECLINE, is_adverse, is_probability
from claimloom.operators.isotonic import isotonic_rates
from claimloom.operators.joins import join_aggregate
from claimloom.operators.roc import auc_per_key, build_score_ordering, score_counts
from claimloom.operators.running import (
    ALL_ROWS,
    FROM_CURRENT_ROW,
    with_running_aggregates,
    total,
)

SEGMENT_DIMENSIONS = ("channel", "procedure_code", "provider_id")

_MODEL_KEYS = ["model_version"]


def filter_evaluable_claims(decision_outcomes: DataFrame) -> DataFrame:
    """Keep claims with a valid probability score and a known outcome."""
    return decision_outcomes.filter(is_probability() & col("outcome").isNotNull())


def summarize_models(decision_outcomes: DataFrame) -> DataFrame:
    """Compute pending and adverse counts, payout, decline precision and recall, and AUC per model."""
    is_settled = col("outcome").isNotNull()
    is_declined = col("decision") == DECLINE
    aggregations = {
        "claims": count("*"),
        "pending": count_if(~is_settled),
        "adverse": count_if(is_adverse()),
        "payout_sum": zero_if_null(F.sum("payout_amount")),
        "declined": count_if(is_declined & is_settled),
        "caught": count_if(is_declined & is_adverse()),
    }
    score = when(is_probability() & is_settled, col("risk_score"))
    return auc_per_key(
        score_counts(
            decision_outcomes,
            _MODEL_KEYS,
            score,
            is_adverse(),
            *alias_columns(aggregations),
        ),
        _MODEL_KEYS,
        *[
            F.sum(name).alias(name)
            for name in ("claims", "pending", "adverse", "payout_sum")
        ],
        try_divide(F.sum("caught"), F.sum("declined")).alias("decline_precision"),
        try_divide(F.sum("caught"), F.sum("adverse")).alias("decline_recall"),
    )


def summarize_segments(
    decision_outcomes: DataFrame,
    bronze: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute AUC per segment of each dimension. An amended claim counts in all of its segments."""
    scores = filter_evaluable_claims(decision_outcomes).select(
        "claim_id", "risk_score", is_adverse().alias("is_adverse")
    )
    claim_segments = (
        join_aggregate(bronze.select("claim_id", *dimensions), scores, ["claim_id"])
        .unpivot(scores.columns, list(dimensions), "dimension", "segment")
        .distinct()
    )
    group_keys = ["dimension", "segment"]
    claim_count = col("positives") + col("negatives")
    return auc_per_key(
        score_counts(claim_segments, group_keys, col("risk_score"), col("is_adverse")),
        group_keys,
        F.sum(claim_count).alias("claims"),
        F.sum("positives").alias("adverse"),
        (F.sum(claim_count * col("score")) / F.sum(claim_count)).alias("score_avg"),
    )


def compute_threshold_curve(decision_outcomes: DataFrame) -> DataFrame:
    """Compute classification metrics per model, using each distinct score as an inclusive threshold."""
    payout = F.sum("payout_amount").alias("payout")
    counts = score_counts(
        filter_evaluable_claims(decision_outcomes),
        _MODEL_KEYS,
        col("risk_score"),
        is_adverse(),
        payout,
    )
    totals = {
        "true_positives": total(col("positives"), FROM_CURRENT_ROW),
        "false_positives": total(col("negatives"), FROM_CURRENT_ROW),
        "flagged_payout": total(col("payout"), FROM_CURRENT_ROW),
        "all_positives": total(col("positives"), ALL_ROWS),
        "all_negatives": total(col("negatives"), ALL_ROWS),
    }
    flagged_count = col("true_positives") + col("false_positives")
    return with_running_aggregates(
        counts, build_score_ordering(counts, _MODEL_KEYS), totals
    ).select(
        "model_version",
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        "flagged_payout",
        (flagged_count / (col("all_positives") + col("all_negatives"))).alias(
            "flagged_share"
        ),
        (col("true_positives") / flagged_count).alias("flagged_precision"),
        try_divide("true_positives", "all_positives").alias("recall"),
        try_divide("false_positives", "all_negatives").alias("false_positive_rate"),
    )


def compute_calibration_curve(
    decision_outcomes: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, adverse outcome rate and Brier score per model and score bin."""
    score = col("risk_score")
    label = to_indicator(is_adverse())
    grouped = filter_evaluable_claims(decision_outcomes).groupBy(
        "model_version", score_bin(score, num_bins).alias("bin")
    )
    return grouped.agg(
        count("*").alias("claims"),
        avg(score).alias("score_avg"),
        avg(label).alias("adverse_rate"),
        avg((score - label) * (score - label)).alias("brier"),
    )


def fit_isotonic_calibration(decision_outcomes: DataFrame) -> DataFrame:
    """Fit a non-decreasing mapping from score to adverse outcome probability for each model."""
    claim_count = count("*").alias("claims")
    counts = score_counts(
        filter_evaluable_claims(decision_outcomes),
        _MODEL_KEYS,
        col("risk_score"),
        is_adverse(),
        claim_count,
    )
    points = counts.select(
        *_MODEL_KEYS,
        col("score").alias("risk_score"),
        "claims",
        col("positives").alias("adverse"),
    )
    return isotonic_rates(
        points, _MODEL_KEYS, "risk_score", "adverse", "claims", "calibrated_score"
    )
