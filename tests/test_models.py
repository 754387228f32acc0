"""Tests for training, the registry and experiments, using holdout accuracy and model reloading."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, explode, lit

from claimloom.operators import trees
from claimloom.plans import evaluation
from claimloom.plans.classifier import Boosting, Classifier, filter_labelled
from claimloom.plans.registry import ModelNotFoundError, ModelRegistry
from claimloom.plans.training import retrain_model
from claimloom.queries.catalog import QUERIES
from claimloom.schemas import MODEL_TREE_SCHEMA
from claimloom.sources.tables import load, table_path
from tests.helpers import (
    assert_same_rows,
    at,
    column,
    run_reference_query,
    frame,
    pairwise_auc,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)

FAST_BOOSTING = Boosting(max_depth=3, max_iter=4)


def compute_reference_auc(rows, label_col="label", score_col="risk_score"):
    return pairwise_auc(
        (row[score_col], row[label_col]) for row in rows if row[label_col] in (0, 1)
    )


def held_out(rows):
    return [row for row in rows if row["subset"] == "test"]


def read_labelled_gold(data_dir):
    return [
        row
        for row in read_stored_rows(data_dir, "gold_history")
        if row["label"] in (0, 1)
    ]


def stages(registry, model_name="claim-risk"):
    return column(
        registry.versions().filter(col("model_name") == model_name),
        "version_no",
        "stage",
    )


def test_reloaded_classifier_and_ensemble_match_fitted_model(
    spark, awkward_tables, tmp_path
):
    gold_df = load(spark, awkward_tables, "gold_history")
    registry = ModelRegistry(spark, tmp_path)
    model = Classifier.fit(filter_labelled(gold_df), Boosting(max_depth=5, max_iter=8))
    assert registry.register("new", model, auc=0.5) == 1
    assert stages(registry, "new") == {1: "None"}
    (run,) = registry.runs().collect()
    assert (run.model_type, run.max_depth, run.max_iter, run.auc) == (
        "GBTClassifier",
        5,
        8,
        0.5,
    )
    expected = model.score(gold_df).select("claim_id", "risk_score")
    assert expected.select("risk_score").distinct().count() > 20
    for loaded_model in (
        registry.classifier(run.run_id),
        registry.ensemble(run.run_id),
    ):
        assert_same_rows(
            loaded_model.score(gold_df).select("claim_id", "risk_score"), expected
        )


@pytest.mark.parametrize(
    "plan_nodes", [trees.MAX_PLAN_NODES, 0], ids=["in the plan", "as arrays"]
)
def test_scoring_matches_ml_pipeline_without_udfs(spark, monkeypatch, plan_nodes):
    monkeypatch.setattr(trees, "MAX_PLAN_NODES", plan_nodes)
    df = spark.range(2000).selectExpr(
        "sin(id) AS a",
        "id % 7 AS b",
        "int(sin(id) + id % 7 / 7 > cos(id * id)) AS label",
    )
    model = Classifier.fit(df, FAST_BOOSTING, ["a", "b"])
    boundary_values = [
        *model.bin_limits[0],
        *(math.nextafter(x, math.inf) for x in model.bin_limits[0]),
    ]
    edge_cases = explode(lit([*boundary_values, -math.inf, math.nan, None]))
    scored_df = model.score(df.limit(7).withColumn("a", edge_cases).unionByName(df))
    assert "UDF(" not in get_physical_plan(scored_df)
    comparison_df = model.pipeline.transform(scored_df).select(
        "risk_score", vector_to_array("probability")[1]
    )
    actual, expected = zip(*comparison_df.collect())
    assert len(set(expected)) > 10 and actual == pytest.approx(expected, rel=1e-12)


def test_training_is_independent_of_partitioning(spark, tables):
    gold_df = filter_labelled(load(spark, tables, "gold_history"))
    model, repartitioned_model = (
        Classifier.fit(df, FAST_BOOSTING) for df in (gold_df, gold_df.repartition(7))
    )
    assert_same_rows(
        model.score(gold_df), repartitioned_model.score(gold_df), tolerance=0
    )


def test_classifier_learns_rare_binary_feature(spark):
    df = spark.range(2000).selectExpr(
        "int(id >= 10) AS common", "int(id < 10) AS label"
    )
    scored_df = Classifier.fit(df, FAST_BOOSTING, ["common"]).score(df)
    assert compute_reference_auc(collect_rows(scored_df)) == 1.0


def test_model_below_min_auc_is_registered_but_not_promoted(
    spark, awkward_tables, tmp_path
):
    registry = ModelRegistry(spark, awkward_tables).copy_to(tmp_path)
    initial_stages = stages(registry)
    gold_path = table_path(awkward_tables, "gold_history")
    retrain_model(spark, gold_path, tmp_path, boosting=FAST_BOOSTING, min_auc=0.999)
    assert stages(registry) == {**initial_stages, 11: "None"}
    registry.promote_highest("claim-risk")
    assert stages(registry) == {
        **initial_stages,
        3: "Archived",
        9: "Archived",
        11: "Production",
    }
    with pytest.raises(ModelNotFoundError):
        registry.promote_highest("unknown")


def test_large_ensemble_matches_reference_tree_traversal(spark):
    rng = random.Random(0)

    def make_node(index):
        split = {"feature": rng.randrange(2), "threshold": rng.random()}
        children = {"left_child": 2 * index + 1, "right_child": 2 * index + 2}
        leaf = {"feature": -1} if index >= 1023 else {}
        return {**split, **children, **leaf, "prediction": rng.uniform(-1, 1)}

    def predict_tree(nodes, features):
        node = nodes[0]
        while node["feature"] != -1:
            goes_left = (features[node["feature"]] or 0) <= node["threshold"]
            node = nodes[node["left_child" if goes_left else "right_child"]]
        return node["prediction"]

    tree_rows = [
        {
            "tree_id": n,
            "tree_no": n,
            "weight": 0.1,
            "nodes": list(map(make_node, range(2047))),
        }
        for n in range(30)
    ]
    model = trees.TreeEnsemble.load(
        frame(spark, MODEL_TREE_SCHEMA, tree_rows), ["a", "b"]
    )
    rows = [(rng.random(), rng.random()) for _ in range(50)] + [(None, 0.5)]
    for *features, score in model.score(
        spark.createDataFrame(rows, "a double, b double")
    ).collect():
        margin = sum(0.1 * predict_tree(tree["nodes"], features) for tree in tree_rows)
        assert score == pytest.approx(1 / (1 + math.exp(-2 * margin)))


@pytest.mark.parametrize("name", ["decision_reasons", "score_requests_stream"])
def test_array_encoded_trees_match_reference_query(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(trees, "MAX_PLAN_NODES", 0)
    assert_same_rows(
        QUERIES[name](spark, awkward_tables), run_reference_query(awkward_tables, name)
    )


def test_gated_promotion_is_idempotent(spark, awkward_tables, tmp_path):
    registry = ModelRegistry(spark, awkward_tables).copy_to(tmp_path)
    states = []
    for _ in range(2):
        states.append(sorted(registry.versions().collect()))
        evaluation.promote_if_better(
            spark, table_path(awkward_tables, "gold_history"), tmp_path
        )
    assert states[0] != states[1] == sorted(registry.versions().collect())
