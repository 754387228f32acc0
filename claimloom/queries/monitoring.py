"""Dashboard queries for traffic, decisions, latency and drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import drift, traffic
from claimloom.plans.scoring import build_request_inputs
from claimloom.plans.store import load_store
from claimloom.queries import BASELINE_END
from claimloom.session import scratch_folder
from claimloom.sources.replay import ReplaySource, replay
from claimloom.sources.tables import load, table_path
from claimloom.streaming import monitors
from claimloom.streaming.runner import await_query


def decision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly approval, review and rejection rates."""
    return _rename_period_to_hour(
        traffic.compute_rates_per_period(_load_inference_log(spark, data_dir))
    )


def traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct members and providers per hour, including zero-traffic hours."""
    return _rename_period_to_hour(
        traffic.compute_traffic_per_period(_load_inference_log(spark, data_dir))
    )


def latency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of latency per hour."""
    return _rename_period_to_hour(
        traffic.compute_latency_per_period(_load_inference_log(spark, data_dir))
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per model and day, with totals."""
    return traffic.estimate_latency_percentiles(_load_inference_log(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent predictions."""
    return traffic.get_latest_predictions(_load_inference_log(spark, data_dir), 20)


def recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent scores and decisions."""
    return traffic.get_latest_predictions(
        _load_inference_log(spark, data_dir), 100
    ).drop("claim_id")


def decline_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hourly decline rate and flag spikes relative to the previous day."""
    return traffic.detect_decline_spikes(_load_inference_log(spark, data_dir))


def decision_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how logged decisions would change under the serving and strict thresholds."""
    return traffic.replay_policies(_load_inference_log(spark, data_dir))


def served_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged predictions by the registered model version that served them."""
    return traffic.count_predictions_by_version(
        _load_inference_log(spark, data_dir), load(spark, data_dir, "model_versions")
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's risk score histogram."""
    return drift.score_shares(_load_inference_log(spark, data_dir))


def score_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Compute daily score drift for each model."""
    return drift.daily_score_drift(_load_inference_log(spark, data_dir), baseline_end)


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Compute daily drift for each input feature."""
    return drift.daily_feature_drift(
        load(spark, data_dir, "gold_history"), baseline_end
    )


def serving_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift between the serving inputs and the gold features."""
    requests = load(spark, data_dir, "score_requests")
    serving_inputs = build_request_inputs(requests, load_store(spark, data_dir))
    return drift.served_input_drift(
        load(spark, data_dir, "gold_history"), serving_inputs
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each input feature."""
    return drift.feature_profile(load(spark, data_dir, "gold_history"))


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inference log and return the five-minute dashboard metrics."""
    work_dir = scratch_folder(spark, "dashboard")
    source = ReplaySource(
        table_path(data_dir, "inference_logs"), "ts", f"{work_dir}/log"
    )
    for _ in replay(spark, [source]):
        await_query(
            monitors.stream_dashboard(
                spark, source.path, f"{work_dir}/figures", f"{work_dir}/checkpoint"
            )
        )
    return monitors.dashboard_table(spark, f"{work_dir}/figures").read()


def score_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly score drift on the decision topic, with the inference log as the baseline."""
    work_dir = scratch_folder(spark, "score-drift")
    log_path = table_path(data_dir, "inference_logs")
    source = ReplaySource(
        table_path(data_dir, "event_messages"), "msg_ts", f"{work_dir}/topics"
    )
    for _ in replay(spark, [source]):
        await_query(
            monitors.stream_score_drift(
                spark, source.path, log_path, work_dir, f"{work_dir}/checkpoint"
            )
        )
    return monitors.drift_table(spark, work_dir).read().drop("cdf_gap")


def _rename_period_to_hour(metrics: DataFrame) -> DataFrame:
    return metrics.withColumnRenamed("period_start", "hour_start")


def _load_inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inference_logs")
