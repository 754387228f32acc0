"""Expressions that compute risk scores from features and map scores to decisions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, isnan, when

from claimloom.functions.columns import sum_columns, zero_if_null

APPROVE = "APPROVE"
REVIEW = "REVIEW"
DECLINE = "DECLINE"

# Manually chosen logistic coefficients, used to score claims when no trained model is available.
FALLBACK_INTERCEPT = -1.2
FALLBACK_WEIGHTS = {
    "log_claim_amount": 0.6,
    "member_claim_count_30m": 0.15,
    "provider_claim_count_30m": 0.08,
    "no_attachments": 0.3,
}

# Prior for rate smoothing, and its weight as a pseudo-count of claims.
PRIOR_RATE = 0.05
PRIOR_CLAIMS = 20


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores at which a claim is declined or sent to review."""

    decline: float
    review: float

    def __post_init__(self) -> None:
        if self.review > self.decline:
            raise ValueError(
                "The review threshold must not exceed the decline threshold"
            )


SERVING_THRESHOLDS = Thresholds(decline=0.99, review=0.90)
STRICT_THRESHOLDS = Thresholds(decline=0.75, review=0.50)
THRESHOLD_PRESETS = {"serving": SERVING_THRESHOLDS, "strict": STRICT_THRESHOLDS}


def decide(score: Column, thresholds: Thresholds = SERVING_THRESHOLDS) -> Column:
    """Map a score to a decision. Null and NaN scores go to manual review."""
    return (
        when(score < thresholds.review, APPROVE)
        .when((score >= thresholds.decline) & ~isnan(score), DECLINE)
        .otherwise(REVIEW)
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fallback_score() -> Column:
    """Score a row with the fallback formula, treating null features as 0."""
    terms = (
        weight * zero_if_null(feature) for feature, weight in FALLBACK_WEIGHTS.items()
    )
    return logistic(sum_columns(terms) + FALLBACK_INTERCEPT)


def is_probability(score: str = "risk_score") -> Column:
    """Check whether a score is in [0, 1]; false for NaN."""
    return col(score).between(0.0, 1.0)


def is_adverse(outcome_col: str = "outcome") -> Column:
    """Check whether a claim's outcome is anything other than ``PAID``; null if it has none yet."""
    return col(outcome_col) != "PAID"


def smoothed_rate(positive_count: Column, claim_count: Column) -> Column:
    """Compute a Bayesian-smoothed rate that shrinks toward the prior for small claim counts."""
    return (positive_count + PRIOR_CLAIMS * PRIOR_RATE) / (claim_count + PRIOR_CLAIMS)
