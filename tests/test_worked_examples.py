"""Query tests on small synthetic inputs with hand-calculated expected results."""

import math
import statistics

import pytest

from claimloom.operators.ordering import MIN_RANGE_ROWS_SETTING
from claimloom.queries.catalog import QUERIES
from claimloom.schemas import MODEL_INPUTS, TABLE_SCHEMAS
from claimloom.sources.tables import table_path
from tests.helpers import at, claim, append_parquet_file, collect_rows, setting


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and map the first listed column to a tuple of the rest."""

    def run_query(query_name, columns, **tables):
        for table_name, rows in tables.items():
            append_parquet_file(
                table_path(tmp_path, table_name), TABLE_SCHEMAS[table_name], rows
            )
        key_col, *value_cols = columns.split()
        result_rows = collect_rows(QUERIES[query_name](spark, str(tmp_path)))
        return {
            row[key_col]: tuple(approx_if_float(row[col]) for col in value_cols)
            for row in result_rows
        }

    return run_query


def approx_if_float(value):
    return pytest.approx(value, rel=1e-12, abs=0) if isinstance(value, float) else value


def make_gold_row(claim_id, minutes, **fields):
    default_features = dict.fromkeys(MODEL_INPUTS, 0)
    return {**default_features, "claim_id": claim_id, "event_ts": at(minutes), **fields}


def make_request(request_id, minutes=0, amount=100.0, **fields):
    return {
        **claim("c", 0, amount),
        "request_id": request_id,
        "received_ts": at(minutes),
        **fields,
    }


def make_stump(run_id, root, web, api):
    """Build a decision stump on ``is_api``, with weight 0.5 so its predictions are log-odds."""
    split_node = {
        "feature": 1,
        "threshold": 0.0,
        "left_child": 1,
        "right_child": 2,
        "prediction": root,
    }
    nodes = [
        split_node,
        *({**split_node, "feature": -1, "prediction": value} for value in (web, api)),
    ]
    return {
        "tree_id": run_id,
        "run_id": run_id,
        "tree_no": 0,
        "weight": 0.5,
        "nodes": nodes,
    }


def version(version_no, stage):
    return {
        "run_id": version_no,
        "model_name": "claim-risk",
        "version_no": version_no,
        "stage": stage,
    }


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_amount_statistics(run):
    claims = [claim("none", 0, None), claim("one", 20, -2.0), claim("two", 35, 4.0)]
    claims += [claim(name, 50, 4.0) for name in ("tie", "other tie")] + [
        claim("x", 0, member=None)
    ]
    columns = "claim_id amount_min amount_max amount_stddev"
    assert run("amount_statistics", columns, bronze_claims=claims) == {
        "none": (None, None, None),
        "one": (-2, -2, None),
        "two": (-2, 4, math.sqrt(18)),
        "tie": (4, 4, 0),
        "other tie": (4, 4, 0),
    }


@pytest.mark.parametrize("range_rows", ["3", "20000"], ids=["cut", "whole"])
def test_stddev_is_numerically_stable(spark, run, range_rows):
    amounts_by_member = {
        "cents": {0: 1e9 + 0.01, 1: 1e9 + 1.01},
        "across periods": {29: 5e9, 31: 5e9 + 100},
        "after an outlier": {
            0: 1e100,
            20: 0.01,
            25: 0.07,
            40: 0.02,
            45: 0.04,
            50: 1e24,
            52: 1e24,
        },
    }
    claims, expected = [], {}
    for member, amounts in amounts_by_member.items():
        for minute, amount in amounts.items():
            claims.append(claim(f"{member} {minute}", minute, amount, member))
            window = [
                value for time, value in amounts.items() if minute - 30 < time <= minute
            ]
            expected[f"{member} {minute}"] = (
                statistics.stdev(window) if window[1:] else None,
            )
    with setting(spark, MIN_RANGE_ROWS_SETTING, range_rows):
        assert (
            run("amount_statistics", "claim_id amount_stddev", bronze_claims=claims)
            == expected
        )


def test_attachment_pattern(run):
    attachment_counts = {0: None, 10: 0, 20: -1, 40: 4}
    claims = [
        claim(str(minute), minute, attachments_count=n)
        for minute, n in attachment_counts.items()
    ]
    columns = "claim_id no_attachment_share attachments_avg"
    assert run("attachment_pattern", columns, bronze_claims=claims) == {
        "0": (0, None),
        "10": (1 / 2, 0),
        "20": (1 / 3, -0.5),
        "40": (0, 1.5),
    }


def test_claim_velocity(run):
    claims = [claim("a", 0), claim("b", 10), claim(None, 10), claim("c", 30)]
    claims += [claim("d", 30 + 0.25 / 60), claim("untimed", 5, submit_ts="soon")]
    columns = "claim_id seconds_since_previous claims_per_hour"
    assert run("claim_velocity", columns, bronze_claims=claims) == {
        "a": (None, 2),
        None: (600, 6),
        "b": (0, 6),
        "c": (1200, 6),
        "d": (0.25, 8),
    }


def test_recent_behaviour(run):
    amounts = [10.0, -10.0, None, 30.0, 1e300, 5.0]
    claims = [
        claim(str(day), 24 * 60 * day, amount) for day, amount in enumerate(amounts)
    ]
    assert run(
        "recent_behaviour", "claim_id previous_avg amount_ratio", bronze_claims=claims
    ) == {
        "0": (None, None),
        "1": (10, -1),
        "2": (0, None),
        "3": (0, None),
        "4": (10, 1e299),
        "5": (5e299, 1e-299),
    }


def test_provider_risk(run):
    labels = {
        "a": (0, 1),
        "tie": (0, 0),
        "odd": (1, 2),
        "unlabelled": (2, None),
        "e": (9000, 1),
    }
    claims = [
        claim(name, t, label_should_decline=label)
        for name, (t, label) in labels.items()
    ]
    columns = "claim_id earlier_labelled earlier_positives provider_risk"
    assert run("provider_risk", columns, bronze_claims=claims) == {
        **dict.fromkeys(["a", "tie"], (0, 0, 0.05)),
        **dict.fromkeys(["odd", "unlabelled", "e"], (2, 1, 2 / 22)),
    }


def test_policy_activity(run):
    claims = [claim("a", 0, None), claim("b", 10, 1e24, "m2"), claim("c", 40, 7.0)]
    claims += [claim("tie", 40, 0.5, "m3"), claim("no policy", 40, policy_id=None)]
    columns = "claim_id policy_claim_count_30m policy_claim_amount_sum_30m"
    expected = {"a": (1, 0), "b": (2, 1e24), "c": (2, 7.5), "tie": (2, 7.5)}
    assert run("policy_activity", columns, bronze_claims=claims) == expected


def test_late_arrival_audit(run):
    lags = {
        "five": (5, 1.0),
        "six": (6, None),
        "long": (61, 10.0),
        "future": (-9, 99.0),
    }
    claims = [
        claim(name, -lag, amount, ingest_ts=at(1))
        for name, (lag, amount) in lags.items()
    ]
    columns = "allowance_minutes row_count late_rows late_amount late_share"
    assert run(
        "late_arrival_audit", columns, bronze_claims=[claim("first", 0), *claims]
    ) == {
        1: (4, 3, 11, 0.75),
        5: (4, 2, 10, 0.5),
        15: (4, 1, 10, 0.25),
        60: (4, 1, 10, 0.25),
        1440: (4, 0, 0, 0),
    }


def test_decline_rate_alerts(run):
    decisions_by_hour = {
        0: ["DECLINE"] + ["decline"] * 9,
        24: ["DECLINE"] * 4,
        25: [""],
        50: ["DECLINE"],
    }
    log_rows = [
        {"ts": at(hours=hour), "model_uri": "model", "decision": decision}
        for hour, decisions in decisions_by_hour.items()
        for decision in decisions
    ]
    columns = "hour_start predictions decline_rate baseline_rate z_score alert"
    assert run("decline_rate_alerts", columns, inference_logs=log_rows) == {
        at(): (10, 0.1, None, None, False),
        at(hours=24): (4, 1, 0.1, 6, True),
        at(hours=25): (1, 0, 1, None, False),
        at(hours=50): (1, 1, None, None, False),
    }


def test_decision_reasons(run):
    result = run(
        "decision_reasons",
        "feature risk_score contribution",
        gold_history=[
            make_gold_row("reviewed", 0, is_api=1),
            make_gold_row("approved", 0),
        ],
        model_versions=[version(1, "Production")],
        model_trees=[make_stump(1, root=1.0, web=2.19, api=3.0)],
    )
    assert result == {
        name: (logistic(3), 2 * (name == "is_api")) for name in MODEL_INPUTS
    }


def test_champion_challenger(run):
    requests = [
        make_request(1),
        make_request(2, channel="api"),
        make_request(3, 0, 5.0, channel="web"),
    ]
    result = run(
        "champion_challenger",
        "champion_decision challenger_decision requests amount_sum challenger_score_avg",
        score_requests=[*requests, make_request(4, 0, -1.0)],
        online_features=[],
        model_versions=[version(9, "Production"), version(10, "None")],
        model_trees=[
            make_stump(9, 0.0, web=0.0, api=3.0),
            make_stump(10, 0.0, web=5.0, api=0.0),
        ],
    )
    assert result == {
        "REVIEW": ("APPROVE", 2, 200, 0.5),
        "APPROVE": ("DECLINE", 1, 5, logistic(5)),
    }


def test_training_serving_skew(run):
    counts = {
        "a": (-10, 1),
        "b wins the tie": (-10, 3),
        "on the hour": (0, 3),
        "d": (59, 7),
    }
    gold_rows = [
        make_gold_row(c, t, member_id="m", member_claim_count_30m=n)
        for c, (t, n) in counts.items()
    ]
    columns = "feature row_count cold_rows equal_rows trained_avg served_avg gap_avg"
    result = run("training_serving_skew", columns, gold_history=gold_rows)
    assert result["member_claim_count_30m"] == (4, 2, 1, 3.5, 1.5, 2)
    assert "provider_claim_count_30m" not in result


def test_serving_input_drift(run):
    gold_rows = [
        make_gold_row(str(n), 0, member_claim_count_30m=n, is_api=1) for n in (0, 5)
    ]
    tables = {
        "gold_history": gold_rows,
        "score_requests": [make_request(1)],
        "online_features": [],
    }
    result = run(
        "serving_input_drift",
        "feature baseline_rows current_rows psi cdf_gap",
        **tables,
    )
    expected_psi = 0.5 * math.log(2) + (1e-6 - 0.5) * math.log(1e-6 / 0.5)
    assert (result["member_claim_count_30m"], result["is_api"]) == (
        (2, 1, expected_psi, 0.5),
        (2, 1, 0, 0),
    )


POLICY_HISTORY = [
    make_gold_row(str(minute), minute, policy_id="pol", claim_amount=amount)
    for minute, amount in {-150: 1.0, -149: 2.0, -120: 4.0}.items()
]


def test_point_in_time_policy_features(run):
    requests = [
        make_request(1, -60),
        make_request(2, -59),
        make_request(3, -60, policy_id=None),
    ]
    columns = "request_id policy_claim_count_30m policy_claim_amount_sum_30m"
    tables = {"gold_history": POLICY_HISTORY, "score_requests": requests}
    result = run("point_in_time_policy_features", columns, **tables)
    assert result == {1: (2, 6), 2: (None, None), 3: (None, None)}


def test_policy_view_serving(run):
    requests = [
        make_request(1, -60),
        make_request(2, -59),
        make_request(3, -60, policy_id="other"),
    ]
    columns = "request_id policy_status policy_claim_amount_sum_30m any_feature"
    tables = {
        "gold_history": POLICY_HISTORY,
        "score_requests": requests,
        "online_features": [],
    }
    assert run("policy_view_serving", columns, **tables) == {
        1: ("present", 6, True),
        2: ("expired", None, False),
        3: ("missing", None, False),
    }
