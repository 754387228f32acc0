"""Evaluate registered models: metrics, champion/challenger comparison and feature attribution."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from claimloom.functions.columns import with_pushdown_barrier
from claimloom.functions.risk import SERVING_THRESHOLDS, Thresholds, decide
from claimloom.operators.roc import auc_per_key, score_counts
from claimloom.operators.trees import Trees
from claimloom.plans.classifier import filter_labelled
from claimloom.plans.registry import PRODUCTION, ModelRegistry
from claimloom.schemas import DOUBLE, INT, LONG, build_schema
from claimloom.session import checkpoint_to_shared_folder
from claimloom.sources.tables import create_empty_df, read_table

# Scores are clipped to [epsilon, 1 - epsilon] so a confident misprediction has a finite log loss.
_SCORE_EPSILON = 1e-15

# Each version adds its trees to the query plan, so limit the versions scored per scan of gold.
VERSIONS_PER_JOB = 8


def evaluate_versions(
    gold: DataFrame, registry: ModelRegistry, versions_df: DataFrame
) -> DataFrame:
    """Compute AUC and log loss on the labelled gold rows for each version with stored trees."""
    stored_versions_df = versions_df.join(registry.trees(), "run_id", "left_semi")
    run_ids = [row.run_id for row in stored_versions_df.select("run_id").collect()]

    def count_scores(batch_start: int) -> DataFrame:
        run_scores_df = create_empty_df(
            gold.sparkSession, build_schema(run_id=LONG, risk_score=DOUBLE, label=INT)
        )
        scored_df = filter_labelled(gold)
        score_cols = list(
            map(str, run_ids[batch_start : batch_start + VERSIONS_PER_JOB])
        )
        for score_col in score_cols:
            scored_df = registry.ensemble(int(score_col)).score(scored_df, score_col)
        if score_cols:
            unpivoted_df = scored_df.unpivot(
                "label", score_cols, "run_id", "risk_score"
            )
            run_scores_df = unpivoted_df.withColumn(
                "run_id", col("run_id").cast("long")
            )
        return score_counts(
            run_scores_df, ["run_id"], col("risk_score"), col("label") == 1
        )

    counts_df = reduce(
        DataFrame.union,
        map(count_scores, range(0, len(run_ids) or 1, VERSIONS_PER_JOB)),
    )
    positives = col("positives")
    negatives = col("negatives")
    clipped_score = least(
        greatest("score", lit(_SCORE_EPSILON)), lit(1 - _SCORE_EPSILON)
    )
    total_loss = -F.sum(
        positives * log(clipped_score) + negatives * log(1 - clipped_score)
    )
    metrics_df = auc_per_key(
        counts_df,
        ["run_id"],
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positives"),
        (total_loss / F.sum(positives + negatives)).alias("log_loss"),
    )
    return (
        stored_versions_df.drop("auc")
        .join(metrics_df, "run_id", "left")
        .select(
            "run_id",
            "model_name",
            "version_no",
            "row_count",
            "positives",
            "auc",
            "log_loss",
        )
        .fillna(0, ["row_count", "positives"])
    )


def promote_if_better(spark: SparkSession, gold: str, registry: str) -> DataFrame:
    """Promote each model's latest version if its AUC on gold is at least the Production version's.

    Returns every version with its resulting stage and, if it was evaluated, its ``measured_auc``.
    """
    model_registry = ModelRegistry(spark, registry)
    model_window = Window.partitionBy("model_name")
    version = struct("version_no", "run_id")
    production_version = when(col("stage") == PRODUCTION, version)
    role_flags = {
        "is_candidate": version == F.max(version).over(model_window),
        "is_incumbent": version == F.max(production_version).over(model_window),
    }
    versions_df = (
        model_registry.versions()
        .withColumns(role_flags)
        .filter("is_candidate OR is_incumbent")
    )
    metrics_df = evaluate_versions(read_table(spark, gold), model_registry, versions_df)
    auc_df = checkpoint_to_shared_folder(
        metrics_df.select("run_id", col("auc").alias("measured_auc"))
    )

    auc = col("measured_auc")
    required_auc = coalesce(
        F.max(when(col("is_incumbent"), auc)).over(model_window), auc
    )
    comparison_df = versions_df.join(auc_df, "run_id").withColumn(
        "passes", auc >= required_auc
    )
    model_registry.promote(comparison_df.filter("is_candidate AND passes"))
    stages_df = model_registry.versions().join(auc_df, "run_id", "left")
    return stages_df.select("model_name", "version_no", "stage", "measured_auc")


def decision_changes(
    inputs_df: DataFrame,
    champion: Trees,
    challenger: Trees,
    thresholds: Thresholds = SERVING_THRESHOLDS,
) -> DataFrame:
    """Aggregate request counts, amounts and scores by champion and challenger decision."""
    scored_df = challenger.score(champion.score(inputs_df, "champion"), "challenger")
    return scored_df.groupBy(
        decide(col("champion"), thresholds).alias("champion_decision"),
        decide(col("challenger"), thresholds).alias("challenger_decision"),
    ).agg(
        count("*").alias("requests"),
        F.sum("claim_amount").alias("amount_sum"),
        avg("champion").alias("champion_score_avg"),
        avg("challenger").alias("challenger_score_avg"),
    )


def explain_decisions(
    gold: DataFrame, model: Trees, thresholds: Thresholds = SERVING_THRESHOLDS
) -> DataFrame:
    """Return each feature's log-odds ``contribution`` for every claim that is not approved."""
    scored_df = model.score(gold).withColumn(
        "risk_score", with_pushdown_barrier(col("risk_score"))
    )
    contributions_df = model.explain(
        scored_df.filter(col("risk_score") >= thresholds.review)
    )
    return contributions_df.select(
        "claim_id", "event_ts", "risk_score", "feature", "contribution"
    )
