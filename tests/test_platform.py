"""End-to-end tests for the platform and the CLI that runs its jobs."""

import json
import math
from datetime import timedelta

import pytest

from claimloom import cli
from claimloom.functions.risk import STRICT_THRESHOLDS
from claimloom.functions.time import DAY, HOUR
from claimloom.plans.classifier import Boosting
from claimloom.plans.scoring import ScoringOutput
from claimloom.plans.store import OnlineStore, load_store
from claimloom.plans.views import ALL_VIEWS
from claimloom.queries.catalog import QUERIES
from claimloom.queries.platform import scheduled_platform_run
from claimloom.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from claimloom.sources.tables import read_table
from claimloom.streaming.platform import Platform, Schedule, get_scheduled_times
from tests.helpers import (
    at,
    claim,
    column,
    run_reference_query,
    append_parquet_file,
    make_message,
)


def test_get_scheduled_times():
    assert get_scheduled_times(at(), at(120), HOUR) == [at(60), at(120)]
    assert get_scheduled_times(at(), at(hours=13), DAY, 2 * HOUR) == []
    assert get_scheduled_times(at(), at(hours=14), DAY, 2 * HOUR) == [at(hours=14)]


def test_full_day_run_has_no_missing_or_duplicate_rows(
    spark, small_tables, monkeypatch
):
    refreshed_at = []
    original_refresh = OnlineStore.refresh

    def spy_refresh(store, gold, end, *args):
        refreshed_at.append(end)
        original_refresh(store, gold, end, *args)

    monkeypatch.setattr(OnlineStore, "refresh", spy_refresh)
    cycles = sorted(scheduled_platform_run(spark, small_tables).collect())
    assert refreshed_at == [at(hours=hour) for hour in range(25)]
    assert sum(cycle.store_refreshes for cycle in cycles) == 25
    assert [(cycle.retrainings, cycle.production_version) for cycle in cycles] == [
        (0, 11),
        (1, 13),
        (0, 13),
    ]
    last_cycle = cycles[-1]
    event_kinds = [
        row["kind"] for row in run_reference_query(small_tables, "event_loader_stream")
    ]
    assert last_cycle.bronze_rows == len(
        run_reference_query(small_tables, "bronze_ingest_stream")
    )
    assert last_cycle.gold_rows > len(
        run_reference_query(small_tables, "gold_features_stream")
    )
    assert last_cycle.predictions == len(
        run_reference_query(small_tables, "score_requests_stream")
    )
    assert (
        last_cycle.decision_rows
        == event_kinds.count("decision") + last_cycle.predictions
    )
    assert last_cycle.outcome_rows == event_kinds.count("outcome")
    assert last_cycle.latency_avg_ms > 0


def test_new_platform_uses_fallback_model_until_nightly_retraining(spark, tmp_path):
    def send_request(request_id):
        request = {**claim("asked", 0), "request_id": request_id, "received_ts": at()}
        return append_parquet_file(tmp_path / "requests", REQUEST_SCHEMA, [request])

    history = [
        claim(f"c{n}", 0, 10.0 * n, label_should_decline=n // 20) for n in range(40)
    ]
    messages = [
        make_message(message_id, "claims_raw", fields)
        for message_id, fields in enumerate(history)
    ]
    claims_path = append_parquet_file(tmp_path / "claims", MESSAGE_SCHEMA, messages)
    events_path = append_parquet_file(tmp_path / "events", MESSAGE_SCHEMA, [])
    root = str(tmp_path / "root")
    platform = Platform(
        spark, claims_path, send_request(1), events_path, root, boosting=Boosting(2, 2)
    )
    platform.run_cycle(at(60))
    store_df = load_store(spark, root)
    assert column(store_df, "entity_id", "claim_count_30m") == {
        "m1": 40,
        "p1": 40,
        "pol": 40,
    }

    platform.run_cycle(at(hours=14))
    platform.run_cycle(at(hours=14))
    send_request(2)
    platform.run_cycle(at(1, hours=14))
    assert platform.cycles.read().count() == 3
    log_df = ScoringOutput(spark, root).log.read()
    assert column(log_df, "request_id", "version_no") == {1: None, 2: 1}

    # Report queries can run directly against the platform's output tables.
    predictions_by_model = column(
        QUERIES["served_version_report"](spark, root), "model_uri", "predictions"
    )
    assert predictions_by_model == {"fallback": 1, "models:/claim-risk/Production": 1}
    assert QUERIES["log_decision_reconciliation"](spark, root).isEmpty()
    assert QUERIES["claim_funnel"](spark, root).first().claims == 40
    key_counts = column(
        QUERIES["online_store_freshness"](spark, root), "feature_view", "stored_keys"
    )
    assert key_counts == {"member_features": 1, "provider_features": 1}


def test_store_refresh_changes_score_of_later_request(spark, tmp_path):
    def send_request(request_id):
        request = {
            **claim("asked", 0, 1.0),
            "request_id": request_id,
            "received_ts": at(),
        }
        return append_parquet_file(tmp_path / "requests", REQUEST_SCHEMA, [request])

    messages = [
        make_message(n, "claims_raw", claim(f"c{n}", 5), at(5)) for n in range(3)
    ]
    claims_path = append_parquet_file(tmp_path / "claims", MESSAGE_SCHEMA, messages)
    events_path = append_parquet_file(tmp_path / "events", MESSAGE_SCHEMA, [])
    root = str(tmp_path / "root")
    schedule = Schedule(refresh_every=timedelta(minutes=10))
    platform = Platform(
        spark, claims_path, send_request(1), events_path, root, schedule=schedule
    )
    platform.run_cycle(at(10))
    send_request(2)
    platform.run_cycle(at(11))
    scores = column(ScoringOutput(spark, root).log.read(), "request_id", "risk_score")
    log_odds = [math.log(scores[n] / (1 - scores[n])) for n in (1, 2)]
    assert log_odds[1] - log_odds[0] == pytest.approx(3 * 0.15 + 3 * 0.08)
    assert column(platform.cycles.read(), "cycle_ts", "store_refreshes") == {
        at(10): 2,
        at(11): 0,
    }


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "options:" in capsys.readouterr().out


def test_cli_parses_options_into_typed_values():
    path_options = "--requests r --store s --registry m --output o --checkpoint c"
    parse_args = cli.build_parser().parse_args
    scoring_args = parse_args(
        f"stream-scores {path_options} --thresholds strict --every 90s".split()
    )
    assert (scoring_args.thresholds, scoring_args.every) == (
        STRICT_THRESHOLDS,
        timedelta(seconds=90),
    )
    retrain_options = "--boosting 3,20 --at 2025-06-30T12:00"
    retrain_args = parse_args(
        f"retrain-model --gold g --registry m {retrain_options}".split()
    )
    assert (retrain_args.boosting, retrain_args.at, retrain_args.min_auc) == (
        Boosting(3, 20),
        at(),
        None,
    )


def test_cli_runs_job_and_prints_result(spark, tmp_path, capsys):
    bronze_path = append_parquet_file(
        tmp_path / "bronze", BRONZE_SCHEMA, [claim("a", 0)]
    )
    cli.main(
        ["backfill-gold", "--bronze", bronze_path, "--gold", str(tmp_path / "gold")]
    )
    assert json.loads(capsys.readouterr().out) == {
        "gold_rows": 1,
        "rows_without_time": 0,
    }
