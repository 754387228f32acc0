"""Training jobs that add model versions to the registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.functions.columns import to_indicator
from claimloom.functions.risk import is_adverse
from claimloom.functions.time import HOUR
from claimloom.operators.joins import join_aggregate
from claimloom.plans.classifier import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    Classifier,
    filter_labelled,
    training_rows,
    with_train_test_split,
)
from claimloom.plans.outcomes import get_latest_outcomes
from claimloom.plans.registry import MODEL_NAME, ModelRegistry
from claimloom.plans.scoring import predict_bronze
from claimloom.schemas import MODEL_INPUTS
from claimloom.session import checkpoint_to_shared_folder
from claimloom.sources.tables import read_table

# Daily retraining time, in UTC.
RETRAIN_TIME_OF_DAY = 2 * HOUR


def train_version(
    gold: DataFrame,
    registry: ModelRegistry,
    model_name: str = MODEL_NAME,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Fit on 80% of the labelled claims, evaluate on the holdout and register an unstaged version.

    Returns every labelled row with its ``subset`` and ``risk_score``, and the run's ``auc`` and
    ``version_no``.
    """
    examples = with_train_test_split(
        filter_labelled(gold).select("claim_id", "label", *MODEL_INPUTS)
    )
    classifier = Classifier.fit(training_rows(examples), boosting)
    auc = classifier.holdout_auc(examples)
    version_no = registry.register(model_name, classifier, auc)
    run_columns = {"auc": lit(auc).cast("double"), "version_no": lit(version_no)}
    return classifier.score(examples).drop(*MODEL_INPUTS).withColumns(run_columns)


def train_model(
    spark: SparkSession,
    gold: str,
    registry: str,
    model_name: str = MODEL_NAME,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train the risk classifier on gold and register a new version without promoting it."""
    model_registry = ModelRegistry(spark, registry)
    return train_version(read_table(spark, gold), model_registry, model_name, boosting)


def retrain_model(
    spark: SparkSession,
    gold: str,
    registry: str,
    model_name: str = MODEL_NAME,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    min_auc: float | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Train a new version, promote it to Production and archive the previous one (nightly job).

    If ``min_auc`` is set, a version with a lower holdout AUC is not promoted.
    """
    train_model(spark, gold, registry, model_name, boosting)
    model_registry = ModelRegistry(spark, registry)
    if min_auc is None or (model_registry.highest(model_name).auc or 0.0) >= min_auc:
        model_registry.promote_highest(model_name, at)
    return model_registry.versions()


def train_outcome_model(
    spark: SparkSession,
    gold: str,
    outcomes: str,
    registry: str,
    model_name: str = f"{MODEL_NAME}-outcomes",
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train and register a model on the latest claim outcomes instead of the original labels."""
    latest_outcomes = get_latest_outcomes(read_table(spark, outcomes))
    labels = latest_outcomes.select(
        "claim_id", to_indicator(is_adverse()).alias("label")
    )
    features = read_table(spark, gold).select("claim_id", *MODEL_INPUTS)
    examples = checkpoint_to_shared_folder(
        join_aggregate(features, labels, ["claim_id"])
    )
    scored = train_version(
        examples, ModelRegistry(spark, registry), model_name, boosting
    )
    return scored.withColumnRenamed("label", "adverse")


def train_and_decide(
    spark: SparkSession,
    gold: str,
    bronze: str,
    registry: str,
    output: str,
    model_name: str = MODEL_NAME,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train on all labelled gold rows, then promote the new version and score bronze with it."""
    model_registry = ModelRegistry(spark, registry)
    classifier = Classifier.fit(filter_labelled(read_table(spark, gold)), boosting)
    model_registry.register(model_name, classifier, auc=None)
    model_uri = f"models:/{model_name}/{model_registry.promote_highest(model_name)}"
    return predict_bronze(spark, bronze, registry, output, model_uri)
