"""Tests that streaming results are unaffected by batch boundaries, restarts and failures.

Malformed payloads in these tests are synthetic.
"""

import json
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans import gold, store
from claimloom.plans.classifier import Boosting
from claimloom.plans.events import DECISIONS, OUTCOMES, published_decisions
from claimloom.plans.registry import ModelRegistry
from claimloom.plans.scoring import ScoringOutput
from claimloom.plans.store import OnlineStore, seed_store
from claimloom.plans.training import train_model
from claimloom.schemas import (
    BRONZE_SCHEMA,
    DECISION_SCHEMA,
    GOLD_SCHEMA,
    MESSAGE_SCHEMA,
    OUTCOME_SCHEMA,
    REQUEST_SCHEMA,
    TABLE_SCHEMAS,
)
from claimloom.sources import tables
from claimloom.sources.tables import read_table, table_path
from claimloom.sources.topics import read_messages
from claimloom.streaming import claims, events, monitors, serving
from claimloom.streaming.runner import await_query
from tests.helpers import (
    assert_same_rows,
    assert_sorted_within_files,
    at,
    claim,
    column,
    run_reference_query,
    append_parquet_file,
    failing_to_publish,
    frame,
    make_message,
    read_stored_rows,
)


@pytest.fixture
def paths(tmp_path):
    """Return the source, output and checkpoint paths."""
    return [str(tmp_path / name) for name in ("source", "output", "checkpoint")]


@pytest.fixture
def arriving(awkward_tables):
    """Return a helper that writes a table to a folder in batches, splitting sort-key ties."""

    def write_batches(table_name, folder, order_by=None, num_batches=4):
        rows = read_stored_rows(awkward_tables, table_name)[::-1]
        rows.sort(key=lambda row: row.get(order_by, 0))
        for start, end in pairwise(
            len(rows) * i // num_batches for i in range(num_batches + 1)
        ):
            yield append_parquet_file(
                folder, TABLE_SCHEMAS[table_name], rows[start:end]
            )

    return write_batches


@pytest.fixture
def expected(awkward_tables):
    return lambda query_name: run_reference_query(awkward_tables, query_name)


def test_ingest_matches_reference(spark, paths, arriving, expected):
    for _ in arriving("claim_messages", paths[0]):
        await_query(claims.ingest_claims(spark, *paths))
    await_query(claims.ingest_claims(spark, *paths))
    assert_same_rows(spark.read.parquet(paths[1]), expected("bronze_ingest_stream"))


def test_ingest_with_processing_time_trigger(spark, paths):
    append_parquet_file(
        paths[0], MESSAGE_SCHEMA, [make_message(1, "claims_raw", claim("a", 0))]
    )
    query = claims.ingest_claims(spark, *paths, every=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        append_parquet_file(
            paths[0], MESSAGE_SCHEMA, [make_message(2, "claims_raw", claim("b", 0))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.claim_id for row in spark.read.parquet(paths[1]).collect()) == [
        "a",
        "b",
    ]


def test_gold_stream_matches_reference_after_failures(
    spark, paths, arriving, expected, awkward_tables
):
    for batch_index, _ in enumerate(
        arriving("bronze_claims", paths[0], "ingest_ts", num_batches=5)
    ):
        if batch_index in (2, 3):
            with failing_to_publish(
                "output/_rewrites" if batch_index == 2 else "output/event_day="
            ):
                await_query(claims.stream_gold(spark, *paths))
        await_query(claims.stream_gold(spark, *paths))
    table = gold.gold_table(spark, paths[1])
    assert_same_rows(
        table.read().select(*GOLD_SCHEMA.names), expected("gold_features_stream")
    )
    counts = [table.note()[status] for status in gold.ARRIVAL_STATUSES]
    assert all(counts) and sum(counts) == len(
        read_stored_rows(awkward_tables, "bronze_claims")
    )


def test_gold_stream_updates_rows_until_finalized(spark, paths):
    def run_batch(*rows):
        append_parquet_file(paths[0], BRONZE_SCHEMA, rows)
        await_query(claims.stream_gold(spark, *paths))
        parquet_df = spark.read.schema(GOLD_SCHEMA).parquet(paths[1])
        table = gold.gold_table(spark, paths[1])
        counts = column(parquet_df, "claim_id", "member_claim_count_30m")
        return counts, {row.claim_id for row in table.settled().collect()}

    assert run_batch(claim("unreadable", 0, submit_ts="n/a")) == ({}, set())
    assert run_batch(claim("a", 10)) == ({"a": 1}, set())
    assert run_batch(claim("b", 6, ingest_ts=at(11))) == ({"a": 2, "b": 1}, set())
    assert run_batch(claim("c", 39)) == ({"a": 2, "b": 1, "c": 2}, {"a", "b"})


def test_all_jobs_share_one_gold_table(spark, paths, tmp_path):
    bronze_path, output, _ = paths
    all_claims = []

    def append_claims(*rows):
        all_claims.extend(
            {**row, "label_should_decline": len(all_claims) % 2} for row in rows
        )
        append_parquet_file(bronze_path, BRONZE_SCHEMA, all_claims[-len(rows) :])

    def assert_gold_complete(excluded_ids=()):
        bronze_df = frame(
            spark,
            BRONZE_SCHEMA,
            [row for row in all_claims if row["claim_id"] not in excluded_ids],
        )
        assert_same_rows(
            spark.read.parquet(output).select(*GOLD_SCHEMA.names),
            gold.build_gold(bronze_df),
        )

    append_claims(claim("a", 0), claim("dated ahead", 30, ingest_ts=at(1)))
    gold.backfill_gold(spark, bronze_path, output)
    append_claims(claim("b", 10), claim("late", 5, ingest_ts=at(20)), claim("c", 20))
    await_query(claims.stream_gold(spark, *paths))
    assert_gold_complete(excluded_ids=["late"])

    messages = [
        make_message(n, "claims_raw", row, row["ingest_ts"])
        for n, row in enumerate(all_claims[2:])
    ]
    gold.merge_into_gold(
        spark, append_parquet_file(tmp_path / "topic", MESSAGE_SCHEMA, messages), output
    )
    assert_gold_complete()
    append_claims(claim("d", 18, ingest_ts=at(21)), claim("newest", 22, member="m2"))
    await_query(claims.stream_gold(spark, *paths))
    assert_gold_complete()

    expected_counts = {"m1": 5, "m2": 1, "p1": 6}
    refreshed_df = store.refresh_store(
        spark, output, str(tmp_path / "refreshed"), at(60)
    )
    assert column(refreshed_df, "entity_id", "claim_count_30m") == expected_counts
    store_path = str(tmp_path / "followed")
    await_query(
        serving.stream_into_store(spark, output, store_path, f"{store_path}-checkpoint")
    )
    assert (
        column(OnlineStore(spark, store_path).read(), "entity_id", "claim_count_30m")
        == expected_counts
    )
    training_result = train_model(
        spark, output, str(tmp_path / "registry"), boosting=Boosting(1, 1)
    )
    assert training_result.count() == len(all_claims)


def test_gold_batch_prunes_earlier_day_partitions(spark, paths, monkeypatch):
    append_parquet_file(
        paths[0],
        BRONZE_SCHEMA,
        [claim(f"day {day}", 24 * 60 * day) for day in range(-5, 1)],
    )
    await_query(claims.stream_gold(spark, *paths))
    scanned_folders = []
    original_read_folders = tables._read_folders

    def spy_read_folders(table, folders, schema):
        scanned_folders.extend(folders)
        return original_read_folders(table, folders, schema)

    monkeypatch.setattr(tables, "_read_folders", spy_read_folders)
    for minute in (10, 20):
        append_parquet_file(paths[0], BRONZE_SCHEMA, [claim("new", minute)])
        await_query(claims.stream_gold(spark, *paths))
    assert {folder.partition("/")[0] for folder in scanned_folders} == {
        "event_day=2025-06-30"
    }


def test_gold_stream_rejects_new_checkpoint_for_existing_table(spark, paths):
    append_parquet_file(paths[0], BRONZE_SCHEMA, [claim("a", 0)])
    await_query(claims.stream_gold(spark, *paths))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_query(claims.stream_gold(spark, paths[0], paths[1], f"{paths[2]}-new"))


def test_gold_backlog_caches_only_provisional_rows(spark, paths, monkeypatch):
    cached_ids, original_cached = [], claims.cached

    def spy_cached(df):
        if "event_day" in df.columns:
            cached_ids.extend(row.claim_id for row in df.collect())
        return original_cached(df)

    monkeypatch.setattr(claims, "cached", spy_cached)
    minutes = [0, 10, 2965, 2966, 2994, 2995, 3000]
    append_parquet_file(
        paths[0], BRONZE_SCHEMA, [claim(str(minute), minute) for minute in minutes]
    )
    await_query(claims.stream_gold(spark, *paths))
    assert sorted(cached_ids) == ["2995", "3000"]
    gold_rows = read_table(spark, paths[1]).orderBy("event_ts").collect()
    assert [row.member_claim_count_30m for row in gold_rows] == [1, 2, 1, 2, 3, 3, 3]


@pytest.mark.parametrize("entity", ["member", "provider"])
def test_window_stream_matches_reference_and_applies_watermark(
    spark, paths, arriving, expected, awkward_tables, entity
):
    source, output, checkpoint = paths
    reported_count = 0
    for _ in arriving("bronze_claims", source, "ingest_ts"):
        query = claims.stream_windows(spark, source, entity, output, checkpoint)
        reported_count += sum(await_query(query).values())
    assert reported_count == len(read_stored_rows(awkward_tables, "bronze_claims"))
    stored_counts = (
        json.loads(file.read_text()) for file in Path(output, "_counts").glob("*.json")
    )
    assert sum(sum(counts.values()) for counts in stored_counts) == reported_count
    windows_df = claims.read_windows(spark, entity, output)
    assert_same_rows(windows_df, expected(f"{entity}_windows_stream"))

    append_parquet_file(source, BRONZE_SCHEMA, [claim("much later", 10_000)])
    query = claims.stream_windows(spark, source, entity, output, checkpoint)
    await_query(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 6

    append_parquet_file(source, BRONZE_SCHEMA, [claim("delivered out of order", 0)])
    query = claims.stream_windows(spark, source, entity, output, checkpoint)
    assert await_query(query)["dropped_by_watermark"] > 0


def test_window_stream_snapshots_state_to_avoid_replaying_closed_windows(spark, paths):
    source, output, checkpoint = paths
    session = spark.newSession()
    state_dir = Path(checkpoint, "state", "0", "0")
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    original_conf = session.conf.getAll
    for day in range(2):
        append_parquet_file(
            source,
            BRONZE_SCHEMA,
            [claim("a", 60 * (24 * day + hour)) for hour in range(24)],
        )
        await_query(
            claims.stream_windows(session, source, "provider", output, checkpoint)
        )
        latest_delta = max(
            state_dir.glob("[0-9]*.delta"), key=lambda file: int(file.stem)
        )
        assert (
            latest_delta.with_suffix(".snapshot").stat().st_size
            < latest_delta.stat().st_size
        )
    assert claims.read_windows(spark, "provider", output).count() == 6 * 47
    assert session.conf.getAll == original_conf


def test_event_loader_matches_reference_after_failure(spark, paths, arriving, expected):
    for batch_index, _ in enumerate(
        arriving("event_messages", paths[0], num_batches=3)
    ):
        if batch_index == 1:
            with failing_to_publish("outcome_events"):
                await_query(events.load_events(spark, *paths))
        await_query(events.load_events(spark, *paths))
    event_tables = events.EventTables(spark, paths[1])
    for kind in (DECISIONS, OUTCOMES):
        events_df = event_tables.events(kind).read()
        assert_sorted_within_files(events_df)
        expected_rows = [
            row for row in expected("event_loader_stream") if row["kind"] == kind.name
        ]
        assert_same_rows(
            events_df,
            [{name: row[name] for name in events_df.columns} for row in expected_rows],
        )
    expected_skipped = [
        row
        for row in expected("event_message_quarantine")
        if row["reason"] != "other_topic"
    ]
    skip_reasons = column(event_tables.skipped.read(), "message_id", "reason")
    assert skip_reasons == column(expected_skipped, "message_id", "reason")


def test_malformed_line_limit_applies_per_minute_across_batches(spark, paths):
    def load_malformed_lines(num_lines, seconds):
        payload = b"{broken\n" * num_lines + b"{}"
        append_parquet_file(
            paths[0],
            MESSAGE_SCHEMA,
            [make_message(1, "claims_decisions", payload, at(seconds=seconds))],
        )
        await_query(events.load_decision_lines(spark, *paths))

    load_malformed_lines(600, seconds=0)
    load_malformed_lines(1000, seconds=60)
    load_malformed_lines(400, seconds=59)
    with pytest.raises(StreamingQueryException, match="1001 broken lines"):
        load_malformed_lines(1, seconds=30)
    assert events.EventTables(spark, paths[1]).events(DECISIONS).read().count() == 3


def test_deduplication_matches_reference_after_failure(
    spark, paths, arriving, expected
):
    for batch_index, _ in enumerate(
        arriving("event_messages", paths[0], "msg_ts", num_batches=6)
    ):
        if batch_index == 3:
            with failing_to_publish("output/batch="):
                await_query(events.drop_redeliveries(spark, *paths))
        await_query(events.drop_redeliveries(spark, *paths))
    deduplicated_df = events.deduplicated_messages_table(spark, paths[1]).read()
    assert_same_rows(
        deduplicated_df.select("message_id", "topic", "msg_ts"),
        expected("event_dedup_stream"),
    )


def test_duplicate_extends_dedup_window_and_expired_state_is_evicted(spark, paths):
    deliveries = [(0, b"a"), (4, b"a"), (9, b"a"), (14.001, b"a"), (30, b"b")]
    for message_id, (minutes, payload) in enumerate(deliveries):
        append_parquet_file(
            paths[0],
            MESSAGE_SCHEMA,
            [make_message(message_id, "claims_outcomes", payload, at(minutes))],
        )
        await_query(events.drop_redeliveries(spark, *paths))
    table = events.deduplicated_messages_table(spark, paths[1])
    assert column(table.read(), "message_id", "msg_value") == {
        0: b"a",
        3: b"a",
        4: b"b",
    }
    state_df = spark.read.parquet(
        f"{paths[1]}/_carried/batch={table.settled.batches()[-1]}"
    )
    assert [row.msg_value for row in state_df.collect()] == [b"b"]


def test_online_store_matches_reference_after_failure(
    spark, paths, arriving, expected, awkward_tables
):
    seed_store(spark, table_path(awkward_tables, "online_features"), paths[1])
    for batch_index, _ in enumerate(arriving("gold_history", paths[0])):
        if batch_index == 1:
            with failing_to_publish("_changes"):
                await_query(serving.stream_into_store(spark, *paths))
        await_query(serving.stream_into_store(spark, *paths))
    assert_same_rows(
        OnlineStore(spark, paths[1]).read(), expected("online_store_stream")
    )


def test_log_and_messages_stay_consistent_after_failure_and_promotion(
    spark, paths, awkward_tables
):
    source, output, checkpoint = paths
    features_path = table_path(awkward_tables, "online_features")
    registry_path = f"{output}-registry"
    registry = ModelRegistry(spark, awkward_tables).copy_to(registry_path)

    def score_request(request_id):
        request = {**claim("c", 0), "request_id": request_id, "received_ts": at()}
        append_parquet_file(source, REQUEST_SCHEMA, [request])
        await_query(
            serving.stream_scores(
                spark, source, features_path, registry_path, output, checkpoint
            )
        )

    with failing_to_publish("decision_messages"):
        score_request(1)
    registry.promote_highest("claim-risk")
    score_request(2)
    scoring_output = ScoringOutput(spark, output)
    assert column(scoring_output.log.read(), "request_id", "version_no") == {
        1: 9,
        2: 10,
    }
    published_df = published_decisions(read_messages(spark, scoring_output.decisions))
    log_rows = sorted(
        scoring_output.log.read().select("request_id", "risk_score").collect()
    )
    assert sorted(published_df.select("message_id", "risk_score").collect()) == log_rows
    assert log_rows[0].risk_score != log_rows[1].risk_score


def test_running_stream_uses_newly_promoted_model(spark, paths, awkward_tables):
    source, output, checkpoint = paths
    features_path = table_path(awkward_tables, "online_features")
    registry_path = f"{output}-registry"
    registry = ModelRegistry(spark, awkward_tables).copy_to(registry_path)
    requests = [
        {**claim("c", 0), "request_id": n, "received_ts": at(days=n)}
        for n in (100, 102)
    ]
    append_parquet_file(source, REQUEST_SCHEMA, requests[:1])
    options = {"by_promotion_time": True, "every": timedelta(milliseconds=100)}
    query = serving.stream_scores(
        spark, source, features_path, registry_path, output, checkpoint, **options
    )
    try:
        query.processAllAvailable()
        promoted_version = registry.promote_highest("claim-risk", at(days=101))
        append_parquet_file(source, REQUEST_SCHEMA, requests[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    versions = column(
        ScoringOutput(spark, output).log.read(), "request_id", "version_no"
    )
    assert versions[100] != versions[102] == promoted_version


def test_model_swap_without_broadcasting_ids(
    spark, paths, arriving, expected, awkward_tables, monkeypatch
):
    monkeypatch.setattr(store, "MAX_BROADCAST_ID_BYTES", 0)
    source, output, checkpoint = paths
    input_paths = (
        source,
        table_path(awkward_tables, "online_features"),
        awkward_tables,
    )
    for _ in arriving("score_requests", source, num_batches=2):
        await_query(
            serving.stream_scores(
                spark, *input_paths, output, checkpoint, by_promotion_time=True
            )
        )
    log_df = ScoringOutput(spark, output).log.read()
    scored_df = log_df.select("request_id", "version_no", "risk_score", "decision")
    assert_same_rows(scored_df, expected("model_swap_stream"))


@pytest.mark.parametrize("lagging", ["decisions", "outcomes"])
def test_advancing_only_lagging_stream_emits_decision_after_restart(
    spark, paths, lagging
):
    source, output, checkpoint = paths
    schemas = {"decisions": DECISION_SCHEMA, "outcomes": OUTCOME_SCHEMA}

    def run_batch(**minute_by_stream):
        for name, minute in minute_by_stream.items():
            row = {"claim_id": f"{name} at {minute}", "ts": at(minute)}
            append_parquet_file(f"{source}/{name}", schemas[name], [row])
        input_paths = (f"{source}/{name}" for name in schemas)
        await_query(monitors.match_outcomes(spark, *input_paths, output, checkpoint))
        return [row.claim_id for row in spark.read.parquet(output).collect()]

    assert run_batch(decisions=0, outcomes=1) == []
    assert run_batch(**{name: 300 for name in schemas if name != lagging}) == []
    assert run_batch(**{lagging: 301}) == ["decisions at 0"]
    assert run_batch(**{lagging: 2}) == ["decisions at 0"]
    assert monitors.outcome_matches_table(spark, output).note()["late"] == 1


def test_unmatched_decision_times_out_after_65_minutes(spark, paths):
    source, output, checkpoint = paths
    decision_times = {
        "given up": at(milliseconds=-1),
        "waiting": at(),
        "matched": at(5),
        "new": at(65),
    }
    decision_rows = [
        {"claim_id": claim_id, "ts": ts} for claim_id, ts in decision_times.items()
    ]
    decisions_path = append_parquet_file(
        f"{source}/decisions", DECISION_SCHEMA, decision_rows
    )
    outcomes_path = append_parquet_file(
        f"{source}/outcomes", OUTCOME_SCHEMA, [{"claim_id": "matched", "ts": at(65)}]
    )
    await_query(
        monitors.match_outcomes(
            spark, decisions_path, outcomes_path, output, checkpoint
        )
    )
    matches = column(spark.read.parquet(output), "claim_id", "outcome_ts")
    assert matches == {"given up": None, "matched": at(65)}


def test_score_drift_matches_reference(
    spark, paths, arriving, expected, awkward_tables
):
    source, output, checkpoint = paths
    log_path = table_path(awkward_tables, "inference_logs")
    for _ in arriving("event_messages", source, "msg_ts"):
        await_query(
            monitors.stream_score_drift(spark, source, log_path, output, checkpoint)
        )
    drift_df = monitors.drift_table(spark, output).read().drop("cdf_gap")
    assert_same_rows(drift_df, expected("score_drift_stream"))


def test_dashboard_keeps_counting_after_future_dated_row(spark, paths):
    for ts in (at(), at(days=3650), at(1), at(6)):
        append_parquet_file(paths[0], TABLE_SCHEMAS["inference_logs"], [{"ts": ts}])
        await_query(monitors.stream_dashboard(spark, *paths))
    request_counts = column(read_table(spark, paths[1]), "window_start", "requests")
    assert request_counts == {at(): 2, at(5): 1, at(days=3650): 1}
