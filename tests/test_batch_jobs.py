"""Tests for batch job output and idempotency."""

import json
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when, xxhash64

from claimloom.operators.ordering import MIN_RANGE_ROWS_SETTING
from claimloom.plans import gold, housekeeping, scoring, store, views
from claimloom.plans.claims import parse_claims
from claimloom.plans.current_claims import merge_current_claims
from claimloom.plans.quality import validate_bronze
from claimloom.plans.registry import ModelNotFoundError, ModelRegistry
from claimloom.queries.events import decision_messages_publish
from claimloom.queries.feedback import provider_outcome_risk
from claimloom.queries.scoring import score_by_model_uri, score_requests_batch
from claimloom.schemas import (
    BRONZE_SCHEMA,
    DECISION_SCHEMA,
    GOLD_SCHEMA,
    INFERENCE_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    OUTCOME_SCHEMA,
    REQUEST_SCHEMA,
)
from claimloom.sources.tables import load, read_table, table_path
from claimloom.sources.topics import read_messages
from tests.helpers import (
    assert_same_rows,
    assert_sorted_within_files,
    at,
    claim,
    column,
    run_reference_query,
    append_parquet_file,
    count_scanned_files,
    frame,
    make_message,
    get_physical_plan,
    collect_rows,
    setting,
    read_stored_rows,
)


def test_gold_features_match_hand_computed_values(spark):
    claims = [
        claim("first", 0, 100.00, "m1", "p1"),
        claim("ten minutes on", 10, 200.00, "m1", "p1"),
        claim("first has just left", 30, 3000.00, "m1", "p2"),
        claim("tie", 30, 3000.01, "m2", "p1"),
        claim("other tie", 30, 50.00, "m2", "p1"),
        claim("no ids", 30, 70.00, None, None),
        claim("no amount", 120, None, "m1", "p1"),
    ]
    gold_df = gold.build_gold(frame(spark, BRONZE_SCHEMA, claims)).select(
        "claim_id", *gold.feature_names()
    )
    assert {row[0]: row[1:] for row in gold_df.collect()} == {
        "first": (1, 100.0, 100.0, 1, 100.0),
        "ten minutes on": (2, 300.0, 150.0, 2, 150.0),
        "first has just left": (2, 3200.0, 1600.0, 1, 3000.0),
        "tie": (2, 3050.01, 3050.01 / 2, 3, 3250.01 / 3),
        "other tie": (2, 3050.01, 3050.01 / 2, 3, 3250.01 / 3),
        "no ids": (0, 0.0, 0.0, 0, 0.0),
        "no amount": (1, 0.0, 0.0, 1, 0.0),
    }


@pytest.mark.parametrize("range_rows", ["3", "20000"], ids=["cut", "whole"])
def test_huge_amounts_are_summed_without_affecting_later_windows(spark, range_rows):
    amounts = {0: 1e20, 60: 0.01, 120: 1e24, 121: 10.0, 140: 1e300, 141: -1e300}
    amounts |= {150: 5.0, 180: 0.02}
    claims = [claim(str(minute), minute, amount) for minute, amount in amounts.items()]
    with setting(spark, MIN_RANGE_ROWS_SETTING, range_rows):
        gold_rows = collect_rows(gold.build_gold(frame(spark, BRONZE_SCHEMA, claims)))
    gold_rows.sort(key=lambda row: row["event_ts"])
    sums = [1e20, 0.01, 1e24, 1e24, 1e300, 1e24, 15.0, 0.02]
    counts = [1, 1, 1, 2, 3, 4, 4, 1]
    assert [row["member_claim_amount_sum_30m"] for row in gold_rows] == sums
    means = [total / count for total, count in zip(sums, counts)]
    assert [row["provider_claim_amount_avg_30m"] for row in gold_rows] == means


def test_gold_with_split_keys_uses_one_scan_and_two_shuffles(
    spark, awkward_tables, tiny_ranges
):
    plan = get_physical_plan(
        gold.build_gold(load(spark, awkward_tables, "bronze_claims"))
    )
    assert "BroadcastExchange" in plan
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)


def test_point_in_time_join_pushes_down_time_filters(spark, awkward_tables):
    requests = frame(
        spark, REQUEST_SCHEMA, [{"received_ts": at(minute)} for minute in (0, 10)]
    )
    history = load(spark, awkward_tables, "gold_history")
    plan = get_physical_plan(
        views.with_historical_features(requests, history, views.ALL_VIEWS)
    )
    assert (
        plan.count("GreaterThanOrEqual(event_ts")
        == plan.count("LessThanOrEqual(event_ts")
        == 3
    )


def test_small_lookup_scans_only_matching_buckets(spark, tables, tmp_path):
    store.seed_store(spark, table_path(tables, "online_features"), str(tmp_path))
    online_store = store.OnlineStore(spark, str(tmp_path))
    expected = (
        online_store.read().filter(col("feature_view") == "member_features").first()
    )
    result_df = online_store.read_for(
        frame(spark, REQUEST_SCHEMA, [{"member_id": expected.entity_id}])
    )
    assert result_df.collect() == [expected]
    assert (
        count_scanned_files(result_df),
        count_scanned_files(online_store.read()),
    ) == (1, store.NUM_BUCKETS)


def test_lookup_uses_skew_joins_for_hot_member_and_provider(spark, tables):
    def make_skewed_key(name):
        return (
            when(col("id") % 3 == 0, "hot")
            .otherwise(col("id").cast("string"))
            .alias(name)
        )

    requests = spark.range(30_000).select(
        make_skewed_key("member_id"),
        make_skewed_key("provider_id"),
        xxhash64("id").alias("request_id"),
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(setting(spark, f"spark.sql.{key}", value))
        result_df = views.with_stored_features(
            requests, store.load_store(spark, tables)
        )
        assert len(result_df.collect()) == 30_000
        assert get_physical_plan(result_df).count("SortMergeJoin(skew=true)") == 2


def test_score_by_model_uri_plan_has_no_join_or_sort(spark, awkward_tables):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        predictions = score_by_model_uri(spark, awkward_tables)
        plan = get_physical_plan(predictions)
    assert "Join" not in plan and "Sort" not in plan
    assert_same_rows(
        predictions, run_reference_query(awkward_tables, "score_by_model_uri")
    )


def test_backfill_reports_invalid_timestamps_and_overwrites_output(spark, tmp_path):
    claims = [claim("a", 0), claim("b", 1), claim("c", 2, submit_ts="n/a")]
    bronze_path = append_parquet_file(tmp_path / "bronze", BRONZE_SCHEMA, claims)
    output_path = str(tmp_path / "gold")
    for _ in range(2):
        assert gold.backfill_gold(spark, bronze_path, output_path) == {
            "gold_rows": 2,
            "rows_without_time": 1,
        }
        assert spark.read.parquet(output_path).count() == 2


def test_merge_matches_backfill_and_is_idempotent(spark, awkward_tables, tmp_path):
    gold.backfill_gold(spark, table_path(awkward_tables, "bronze_claims"), tmp_path)
    for _ in range(2):
        gold.merge_into_gold(
            spark, table_path(awkward_tables, "claim_messages"), tmp_path
        )
    assert gold.gold_table(spark, tmp_path).number == 2
    new_claims = parse_claims(load(spark, awkward_tables, "claim_messages")).drop(
        "message_id"
    )
    all_claims = load(spark, awkward_tables, "bronze_claims").unionByName(new_claims)
    assert_same_rows(
        read_table(spark, tmp_path).select(*GOLD_SCHEMA.names),
        gold.build_gold(all_claims),
    )


def test_merge_recomputes_windows_across_midnight(spark, tmp_path):
    midnight, day = 12 * 60, 24 * 60
    existing_claims = [
        claim("two nights ago", midnight - day - 5),
        claim("last night", midnight - day + 5),
        claim("tonight", midnight + 5),
    ]
    late_messages = [make_message(1, "claims_raw", claim("late", midnight - 5))]
    output_path = str(tmp_path / "gold")
    gold.backfill_gold(
        spark,
        append_parquet_file(tmp_path / "bronze", BRONZE_SCHEMA, existing_claims),
        output_path,
    )
    gold.merge_into_gold(
        spark,
        append_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, late_messages),
        output_path,
    )
    counts = column(
        read_table(spark, output_path), "claim_id", "member_claim_count_30m"
    )
    assert counts == {"two nights ago": 1, "last night": 2, "late": 1, "tonight": 2}


def test_merge_accepts_claim_with_max_date(spark, tmp_path):
    messages = [
        make_message(
            1, "claims_raw", claim("undated", 0, submit_ts="9999-12-31T23:59:59")
        )
    ]
    output_path = str(tmp_path / "gold")
    gold.backfill_gold(
        spark,
        append_parquet_file(tmp_path / "bronze", BRONZE_SCHEMA, [claim("a", 0)]),
        output_path,
    )
    gold.merge_into_gold(
        spark,
        append_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, messages),
        output_path,
    )
    actions = column(
        read_table(spark, output_path).drop("event_ts"), "claim_id", "merge_action"
    )
    assert actions == {"a": None, "undated": "inserted"}


def test_current_claims_merge_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    messages = read_stored_rows(awkward_tables, "claim_messages")
    bronze_table = "bronze_claims"
    for index, batch in enumerate([messages[1::2], messages[::2], messages]):
        topic_path = append_parquet_file(
            tmp_path / f"topic{index}", MESSAGE_SCHEMA, batch
        )
        merged_df = merge_current_claims(
            spark,
            table_path(awkward_tables, bronze_table),
            topic_path,
            str(tmp_path / "current"),
        )
    assert_same_rows(
        merged_df, run_reference_query(awkward_tables, "current_claims_merge")
    )


def test_invalid_claims_are_quarantined_with_failure_reasons(spark, tmp_path):
    claims = [claim("good", 0), claim("", 0), claim("bad", 0, None, submit_ts="n/a")]
    valid_path = str(tmp_path / "valid")
    quarantine_path = str(tmp_path / "quarantine")
    validate_bronze(
        spark,
        append_parquet_file(tmp_path / "bronze", BRONZE_SCHEMA, claims),
        valid_path,
        quarantine_path,
    )
    assert {row.claim_id for row in read_table(spark, valid_path).collect()} == {
        "good",
        "",
    }
    faults = column(read_table(spark, quarantine_path), "claim_id", "faults")
    assert faults == {"bad": ["missing_claim_amount", "unreadable_time"]}


def test_quarantine_preserves_raw_payloads(spark, awkward_tables, tmp_path):
    source_path = table_path(awkward_tables, "event_messages")
    quarantined_df = housekeeping.quarantine_messages(spark, source_path, tmp_path)
    quarantined_payloads = column(quarantined_df, "message_id", "msg_value")
    source_payloads = column(
        read_stored_rows(awkward_tables, "event_messages"), "message_id", "msg_value"
    )
    assert (
        quarantined_payloads and quarantined_payloads.items() <= source_payloads.items()
    )


def test_recompacting_one_day_preserves_other_partitions(
    spark, awkward_tables, tmp_path
):
    log_path = table_path(awkward_tables, "inference_logs")
    output_path = str(tmp_path / "log")
    before = column(
        housekeeping.compact_log(spark, log_path, output_path), "log_day", "predictions"
    )
    assert_sorted_within_files(read_table(spark, output_path))
    single_row_path = append_parquet_file(
        tmp_path / "day", INFERENCE_LOG_SCHEMA, [{"ts": at(), "claim_id": "c"}]
    )
    after = column(
        housekeeping.compact_log(spark, single_row_path, output_path),
        "log_day",
        "predictions",
    )
    assert after == {**before, at().date(): 1}


def test_deduplicated_decisions_are_sorted(spark, awkward_tables, tmp_path):
    decisions_path = table_path(awkward_tables, "decision_events")
    assert_sorted_within_files(
        housekeeping.deduplicate_decisions(spark, decisions_path, tmp_path)
    )


def test_republished_messages_match_inference_log(spark, awkward_tables):
    published = collect_rows(decision_messages_publish(spark, awkward_tables))
    for row in published:
        assert (row.pop("topic"), row.pop("msg_key")) == (
            "claims_decisions",
            row["claim_id"],
        )
        payload = json.loads(row.pop("msg_value"), parse_constant=pytest.fail)
        assert payload == {**row, "ts": row["ts"].isoformat(timespec="milliseconds")}
    expected = load(spark, awkward_tables, "inference_logs").selectExpr(
        *INFERENCE_LOG_SCHEMA.names[:5],
        "decision",
        "nanvl(risk_score, NULL) AS risk_score",
        "model_uri AS model_version",
        "'dev' AS features_version",
    )
    assert_same_rows(published, expected)


def test_outcome_risk_handles_multi_provider_claim_and_reversals(spark, tmp_path):
    claim_providers = [("shared", f"p{n}") for n in range(8)] + [
        (f"own{n}", f"p{n}") for n in range(4, 10)
    ]
    outcome_times = [
        (claim_id, minute)
        for claim_id, _ in claim_providers[7:]
        for minute in range(len(claim_id))
    ]
    tables = {
        ("decision_events", DECISION_SCHEMA): [
            {"claim_id": c, "provider_id": p} for c, p in claim_providers
        ],
        ("outcome_events", OUTCOME_SCHEMA): [
            {
                "claim_id": claim_id,
                "ts": at(minute),
                "outcome": ("PAID", "DENIED")[minute % 2],
            }
            for claim_id, minute in outcome_times
        ],
        ("score_requests", REQUEST_SCHEMA): [
            {"request_id": n, "provider_id": f"p{n % 11}", "received_ts": at(n % 7)}
            for n in range(40)
        ],
    }
    for (name, schema), rows in tables.items():
        append_parquet_file(table_path(tmp_path, name), schema, rows)
    expected = run_reference_query(tmp_path, "provider_outcome_risk")
    assert_same_rows(provider_outcome_risk(spark, tmp_path), expected)


def test_store_refresh_upserts_only_strictly_newer_rows(spark, tmp_path):
    def refresh(claim_id, minutes, count, end):
        row = {"claim_id": claim_id, "member_id": "m1", "event_ts": at(minutes)}
        gold_path = append_parquet_file(
            tmp_path / "gold", GOLD_SCHEMA, [{**row, "member_claim_count_30m": count}]
        )
        store_df = store.refresh_store(
            spark, gold_path, str(tmp_path / "store"), at(end)
        )
        return [row.claim_count_30m for row in store_df.collect()]

    assert refresh("before the lookback", -121, count=1, end=0) == []
    assert refresh("a", -30, count=2, end=0) == [2]
    assert refresh("b ties with the stored row", -30, count=3, end=60) == [2]
    assert refresh("at the very end", 120, count=4, end=120) == [4]


def test_missing_feature_view_column_fails_before_writing(spark, tmp_path):
    incomplete_gold_path = str(tmp_path / "gold")
    frame(spark, GOLD_SCHEMA, [{"claim_id": "c"}]).drop(
        "provider_claim_count_30m"
    ).write.parquet(incomplete_gold_path)
    for job in (store.refresh_store, store.snapshot_views):
        with pytest.raises(ValueError, match="provider_claim_count_30m"):
            job(spark, incomplete_gold_path, str(tmp_path / "output"), at())
    assert not (tmp_path / "output").exists()


def test_hourly_snapshot_partition_can_be_read_directly(
    spark, awkward_tables, tmp_path
):
    snapshots = store.backfill_snapshots(
        spark, table_path(awkward_tables, "gold_history"), tmp_path
    )
    (partition_dir,) = Path(tmp_path).glob("snapshot_hour=2025-06-30T12/*")
    expected = snapshots.filter(snapshots.snapshot_ts == at()).drop("snapshot_hour")
    assert_same_rows(spark.read.parquet(str(partition_dir)), expected)


@pytest.mark.parametrize("folder", ["tables", "awkward_tables", "empty_tables"])
def test_batch_scoring_matches_streaming(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = collect_rows(score_requests_batch(spark, data_dir))
    assert all(row.pop("latency_ms") >= 0 for row in predictions)
    common_columns = ("request_id", "claim_id", "decision", "risk_score")
    expected = [
        {
            **{name: row[name] for name in common_columns},
            "model_uri": row["model_version"],
        }
        for row in run_reference_query(data_dir, "score_requests_stream")
    ]
    assert_same_rows(predictions, expected)


def test_scoring_falls_back_without_model_and_is_idempotent(
    spark, empty_tables, tmp_path
):
    request = {**claim("c", 0, 1000.0), "request_id": 1, "received_ts": at()}
    requests_path = append_parquet_file(
        tmp_path / "requests", REQUEST_SCHEMA, [request, {**request, "member_id": None}]
    )
    features_path = table_path(empty_tables, "online_features")
    output_path = str(tmp_path / "out")
    for _ in range(2):
        predictions = scoring.score_requests(
            spark, requests_path, features_path, tmp_path / "none", output_path, "1"
        )
    (prediction,) = predictions.collect()
    assert (prediction.model_uri, prediction.decision) == ("fallback", "REVIEW")
    assert prediction.risk_score == pytest.approx(0.962502, abs=1e-6)
    scoring_output = scoring.ScoringOutput(spark, output_path)
    assert [
        row.msg_key for row in read_messages(spark, scoring_output.decisions).collect()
    ] == [b"c"]
    assert [row.reject_reason for row in scoring_output.rejected.read().collect()] == [
        "missing_member_id"
    ]


def test_deployment_can_be_pinned_to_model_version(spark, awkward_tables, tmp_path):
    request = {**claim("c", 0), "request_id": 1, "received_ts": at()}
    requests_path = append_parquet_file(
        tmp_path / "requests", REQUEST_SCHEMA, [request]
    )
    input_paths = (requests_path, table_path(awkward_tables, "online_features"))

    def score_and_get_versions(uri):
        output_path = str(tmp_path / uri.rpartition("/")[2])
        serving_options = {"model_uri": uri, "features_version": "fv-2"}
        scoring.score_requests(
            spark, *input_paths, awkward_tables, output_path, "run", **serving_options
        )
        scoring_output = scoring.ScoringOutput(spark, output_path)
        payload = json.loads(
            read_messages(spark, scoring_output.decisions).first().msg_value
        )
        log_row = scoring_output.log.read().first()
        return log_row.version_no, payload["model_version"], payload["features_version"]

    assert score_and_get_versions("models:/claim-risk/10") == (
        10,
        "models:/claim-risk/10",
        "fv-2",
    )
    assert score_and_get_versions("models:/claim-risk/production") == (
        None,
        "fallback",
        "fv-2",
    )
    with pytest.raises(ValueError, match="models:/NAME"):
        score_and_get_versions("claim-risk")


def test_corrupt_registry_uses_fallback_model(spark, tmp_path):
    # Write invalid Parquet to simulate a corrupt registry.
    (tmp_path / "model_versions.parquet").write_text("made up for the test")
    assert (
        scoring.load_serving_model(ModelRegistry(spark, tmp_path))
        is scoring.FALLBACK_MODEL
    )


def test_batch_predictions_require_production_model(spark, awkward_tables, tmp_path):
    history_path = table_path(awkward_tables, "gold_history")
    for uri in ("models:/unserved/Production", "models:/unknown/Production"):
        with pytest.raises(ModelNotFoundError):
            scoring.predict_gold(spark, history_path, awkward_tables, tmp_path, uri)


def test_end_to_end_pipeline_is_idempotent(spark, awkward_tables, tmp_path):
    messages_path = table_path(awkward_tables, "claim_messages")
    for _ in range(2):
        decisions = scoring.decide_messages(
            spark, messages_path, awkward_tables, tmp_path
        )
    assert decisions.count() == len(
        run_reference_query(awkward_tables, "claims_to_decisions")
    )
