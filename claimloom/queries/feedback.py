"""Queries that evaluate decisions against actual claim outcomes."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import outcomes, performance, providers
from claimloom.session import scratch_folder
from claimloom.sources.replay import ReplaySource, replay
from claimloom.sources.tables import load, table_path
from claimloom.streaming.monitors import match_outcomes, outcome_matches_table
from claimloom.streaming.runner import await_query


def decision_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim's latest decision to its latest outcome."""
    return outcomes.join_decisions_to_outcomes(*_events(spark, data_dir))


def decision_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and payouts by model, decision and outcome."""
    return outcomes.build_outcome_matrix(decision_outcome_pairs(spark, data_dir))


def decision_outcome_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match decisions to outcomes in the following hour using a stream-stream join."""
    work_dir = scratch_folder(spark, "matches")
    tables = ("decision_events", "outcome_events")
    sources = [
        ReplaySource(table_path(data_dir, name), "ts", f"{work_dir}/{name}")
        for name in tables
    ]
    source_paths = [source.path for source in sources]
    for _ in replay(spark, sources):
        await_query(
            match_outcomes(
                spark, *source_paths, f"{work_dir}/matches", f"{work_dir}/checkpoint"
            )
        )
    return outcome_matches_table(spark, f"{work_dir}/matches").settled.read()


def claim_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's claims were logged, decided and settled."""
    bronze = load(spark, data_dir, "bronze_claims")
    inference_log = load(spark, data_dir, "inference_logs")
    return outcomes.build_claim_funnel(bronze, inference_log, *_events(spark, data_dir))


def outcome_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decision-to-outcome delay per day and decision."""
    return outcomes.compute_outcome_delays(*_events(spark, data_dir))


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and AUC against actual outcomes."""
    return performance.summarize_models(decision_outcome_pairs(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ranking quality of scores per channel, procedure and provider."""
    bronze = load(spark, data_dir, "bronze_claims")
    return performance.summarize_segments(
        decision_outcome_pairs(spark, data_dir), bronze
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return performance.compute_threshold_curve(decision_outcome_pairs(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores with the observed adverse outcome rate in ten bins."""
    return performance.compute_calibration_curve(
        decision_outcome_pairs(spark, data_dir)
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from score to adverse outcome probability for each model."""
    return performance.fit_isotonic_calibration(decision_outcome_pairs(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by smoothed fraud rate."""
    return providers.build_scorecard(*_events(spark, data_dir))


def provider_outcome_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's provider risk from the outcomes known at request time."""
    requests = load(spark, data_dir, "score_requests")
    enriched = providers.with_outcome_risk(requests, *_events(spark, data_dir))
    return enriched.select(
        "request_id", "settled_claims", "adverse_claims", "provider_risk"
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members and providers linked by confirmed fraud into fraud rings."""
    return providers.find_fraud_rings(*_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "decision_events"), load(
        spark, data_dir, "outcome_events"
    )
