"""Tests for generic operators against brute-force results, with and without hot-key splitting."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, pmod, xxhash64

from claimloom.functions.time import HOUR, MINUTE
from claimloom.operators.asof import asof_join
from claimloom.operators.components import component_roots
from claimloom.operators.isotonic import isotonic_rates
from claimloom.operators.joins import join_aggregate
from claimloom.operators.ordering import (
    LANE,
    MIN_RANGE_ROWS_SETTING,
    Ordering,
    build_time_ordering,
)
from claimloom.operators.quantiles import quantile, rank_values
from claimloom.operators.roc import auc_per_key, score_counts
from claimloom.operators.running import (
    FOLLOWING_ROWS,
    ALL_ROWS,
    PRECEDING_ROWS,
    FROM_CURRENT_ROW,
    UP_TO_CURRENT_ROW,
    maximum,
    minimum,
    with_running_aggregates,
    total,
)
from claimloom.operators.sliding import SlidingWindows
from claimloom.operators.trailing import trailing_aggregates, trailing_sums
from claimloom.schemas import LONG, STRING, TIMESTAMP, build_schema
from tests.helpers import at, column, frame, pairwise_auc, collect_rows, setting

SCHEMA = build_schema(id=LONG, key=STRING, event_ts=TIMESTAMP, value=LONG)


def make_random_rows(seed, count=240):
    """Generate rows with a hot key, many null keys and ties, and times at or near window bounds."""
    rng = random.Random(seed)
    rows = [
        {
            "key": rng.choice(["hot"] * 4 + [None] * 2 + [f"k{rng.randrange(20)}"] * 3),
            "event_ts": at(
                rng.randrange(-12, 12) * 5, microseconds=rng.choice([-1, 0, 0, 1])
            ),
            "value": rng.choice([None, *range(-5, 9)]),
        }
        for _ in range(count)
    ]
    rows += [{"key": "hot", "event_ts": at(), "value": 3}] * (count // 2)
    return [
        {"id": index, **row} for index, row in enumerate(rng.sample(rows, len(rows)))
    ]


ROWS = make_random_rows(seed=7)


@pytest.fixture(params=["4", "100000"], ids=["cut", "whole"])
def rows(request, spark):
    with setting(spark, MIN_RANGE_ROWS_SETTING, request.param):
        yield frame(spark, SCHEMA, ROWS)


def get_window_values(row, in_window):
    """Return non-null values with the same key whose age relative to ``row`` satisfies ``in_window``."""
    same_key_rows = (
        other
        for other in ROWS
        if other["key"] == row["key"] and other["value"] is not None
    )
    return [
        other["value"]
        for other in same_key_rows
        if in_window(row["event_ts"] - other["event_ts"])
    ]


def test_running_aggregates_for_all_window_frames(rows):
    zero_age = 0 * MINUTE
    frame_predicates = {
        UP_TO_CURRENT_ROW: lambda age: age >= zero_age,
        PRECEDING_ROWS: lambda age: age > zero_age,
        FROM_CURRENT_ROW: lambda age: age <= zero_age,
        FOLLOWING_ROWS: lambda age: age < zero_age,
        ALL_ROWS: lambda age: True,
    }
    reference_fns = {total: sum, minimum: min, maximum: max}
    cases = {
        f"{agg_fn.__name__}_{index}": (agg_fn, window)
        for index, window in enumerate(frame_predicates)
        for agg_fn in reference_fns
    }
    aggregates = {
        name: agg_fn(col("value"), window) for name, (agg_fn, window) in cases.items()
    }
    result = collect_rows(
        with_running_aggregates(rows, build_time_ordering(rows, "key"), aggregates)
    )
    assert sorted(row["id"] for row in result) == list(range(len(ROWS)))
    for row in result:
        for name, (agg_fn, window) in cases.items():
            values = get_window_values(row, frame_predicates[window])
            assert row[name] == (reference_fns[agg_fn](values) if values else None)


def test_running_aggregates_without_partition_key(rows):
    ranked_df = with_running_aggregates(
        rows, Ordering.sample(rows, [], col("id")), {"rank": total(lit(1))}
    )
    assert column(ranked_df, "id", "rank") == {row["id"]: row["id"] + 1 for row in ROWS}


@pytest.mark.parametrize("include_current", [True, False])
def test_trailing_sums_over_two_window_durations(rows, include_current):
    durations = {"short": 5 * MINUTE, "long": 30 * MINUTE}
    sums = {name: (col("value"), duration) for name, duration in durations.items()}
    result = trailing_sums(
        rows, build_time_ordering(rows, "key"), sums, include_current
    )
    assert result.columns == [*SCHEMA.names, *durations]

    def make_window_predicate(duration):
        return lambda age: 0 < age / duration < 1 or (include_current and not age)

    for name, duration in durations.items():
        expected = {
            row["id"]: sum(get_window_values(row, make_window_predicate(duration)))
            for row in ROWS
        }
        assert column(result, "id", name) == expected


def test_trailing_min_and_max(rows):
    aggregates = {"low": minimum(col("value")), "high": maximum(col("value"))}
    result = collect_rows(trailing_aggregates(rows, "key", 15 * MINUTE, aggregates))
    assert len(result) == len(ROWS)
    for row in result:
        values = get_window_values(row, lambda age: 0 <= age / MINUTE < 15)
        assert (row["low"], row["high"]) == (
            min(values, default=None),
            max(values, default=None),
        )


def test_asof_join(spark, rows):
    left_rows = make_random_rows(seed=8, count=60) + [
        {"id": -1, "key": "hot", "event_ts": None}
    ]
    version_cols = ["event_ts", "id"]
    left_df = frame(spark, SCHEMA, left_rows)
    joined_df = asof_join(
        left_df, rows, "key", "event_ts", version_cols, "match", max_age=10 * MINUTE
    )

    def get_latest_match_id(left_row):
        if None in (left_row["key"], left_row["event_ts"]):
            return None
        candidates = [
            (row["event_ts"], row["id"])
            for row in ROWS
            if row["key"] == left_row["key"]
        ]
        matches = [
            match
            for match in candidates
            if 0 <= (left_row["event_ts"] - match[0]) / MINUTE <= 10
        ]
        return max(matches)[1] if matches else None

    assert dict(joined_df.select("id", "match.id").collect()) == {
        r["id"]: get_latest_match_id(r) for r in left_rows
    }


def test_sliding_sums_match_builtin_spark_windows(spark):
    df = frame(spark, SCHEMA, ROWS)
    actual_df = SlidingWindows(HOUR, 20 * MINUTE).sums(df, "key", {"sum": col("value")})
    expected_df = df.groupBy("key", F.window("event_ts", "1 hour", "20 minutes")).sum(
        "value"
    )
    assert Counter(actual_df.collect()) == Counter(
        expected_df.select("key", "window.*", "sum(value)").collect()
    )
    with pytest.raises(ValueError):
        SlidingWindows(HOUR, 25 * MINUTE)


def test_exact_quantiles(rows):
    probabilities = [0.0, 0.33, 0.5, 0.99, 1.0]
    ranked_df = rank_values(rows, ["key"], col("value"))
    result = (
        ranked_df.groupBy("key").agg(array(*map(quantile, probabilities))).collect()
    )
    assert len(result) == len({row["key"] for row in ROWS})
    for key, actual in result:
        values = get_window_values({"key": key, "event_ts": at()}, lambda age: True)
        assert actual == pytest.approx(
            list(np.quantile(values, probabilities)) if values else [None] * 5
        )


def test_auc_matches_pairwise_reference(rows):
    counts = score_counts(rows, ["key"], col("value") / 10, col("id") % 3 == 0)
    expected = {
        key: pairwise_auc(
            (row["value"], row["id"] % 3 == 0)
            for row in ROWS
            if row["key"] == key and row["value"] is not None
        )
        for key in {row["key"] for row in ROWS}
    }
    assert dict(auc_per_key(counts, ["key"]).collect()) == pytest.approx(expected)


def test_isotonic_fit_matches_max_min_formula(rows):
    trials = col("id") % 4 + 1
    hits = least(trials, pmod(xxhash64("id"), floor(col("id") / 40) + 2))
    points = rows.select(
        "key", "id", hits.alias("hits"), trials.alias("trials")
    ).filter("id < 120")
    fitted = collect_rows(
        isotonic_rates(points, ["key"], "id", "hits", "trials", "rate")
    )
    assert len(fitted) == 120
    for key in {row["key"] for row in fitted}:
        key_rows = sorted(
            (row for row in fitted if row["key"] == key), key=lambda row: row["id"]
        )
        cum_hits, cum_trials = (
            np.cumsum([0, *(row[name] for row in key_rows)])
            for name in ("hits", "trials")
        )
        for index, row in enumerate(key_rows):
            ends = range(index + 1, len(key_rows) + 1)
            expected = max(
                min(
                    Fraction(
                        cum_hits[end] - cum_hits[start],
                        cum_trials[end] - cum_trials[start],
                    )
                    for end in ends
                )
                for start in range(index + 1)
            )
            assert row["rate"] == pytest.approx(float(expected))


def test_connected_components_for_long_chain_star_and_cycles(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(400, leaf) for leaf in range(350, 450)]
    edges = [*zip(chain, chain[1:]), *star, (500, 500), (601, 600), (600, 601)]
    edges_df = frame(
        spark, build_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys(range(351, 450), 350)
        | {601: 600}
    )
    assert sorted(component_roots(edges_df, "a", "b").collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "position", ["id", "id % 1000", "7"], ids=["spread", "burst", "copies"]
)
def test_hot_key_is_split_across_many_groups(spark, tiny_ranges, position):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        f"if(id % 3 = 0, {position}, id) AS position",
    )
    bucketed_df = Ordering.sample(df, ["key"], col("position")).locate(df)
    assert (
        bucketed_df.groupBy(LANE).count().agg(F.max("count")).first()[0] < 0.06 * 60_000
    )


def test_trailing_sums_with_cluster_scale_split_count(spark, tiny_ranges, monkeypatch):
    monkeypatch.setattr("claimloom.operators.ordering.RANGES_PER_PARTITION", 10_000)
    df = spark.range(60_000).selectExpr(
        "'hot' AS key", "id", "timestamp_seconds(id) AS event_ts"
    )
    ordering = build_time_ordering(df, "key")
    assert ordering.most_cuts == 20_000
    counts_df = trailing_sums(df, ordering, {"in_window": (lit(1), MINUTE)})
    assert counts_df.filter("in_window = least(id + 1, 60)").count() == 60_000


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
