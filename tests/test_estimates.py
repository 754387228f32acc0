"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from claimloom.functions.sketches import distinct_estimate, distinct_sketch
from claimloom.queries import features, monitoring
from claimloom.queries.definitions import load_sql_fragment
from claimloom.schemas import MODEL_INPUTS
from tests.helpers import collect_rows, run_sql, read_stored_rows


@pytest.fixture(params=["tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, sorted_values, quantile, rank_error):
    count_below = bisect_left(sorted_values, estimate)
    count_at_or_below = bisect_right(sorted_values, estimate)
    assert count_below < count_at_or_below
    assert count_below <= (quantile + rank_error) * len(sorted_values) + 1
    assert count_at_or_below >= (quantile - rank_error) * len(sorted_values) - 1


def assert_near_counts(approx_rows, exact_rows, keys, estimates):
    approx_rows, exact_rows = (
        sorted(collect_rows(rows), key=lambda row: [row[key] for key in keys])
        for rows in (approx_rows, exact_rows)
    )
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        for name in estimates:
            assert actual.pop(name) == pytest.approx(expected.pop(name), rel=0.1, abs=2)
        assert [actual.pop(key) for key in keys] == [expected.pop(key) for key in keys]
        assert actual == pytest.approx(expected, rel=1e-9)


def test_latency_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "inference_logs"):
        for model in (row["model_uri"], None):
            for day in (row["ts"].date(), None):
                groups[model, day].append(row["latency_ms"])
    result = monitoring.latency_percentiles_approx(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        sorted_latencies = sorted(groups[row.model_uri, row.log_day])
        assert (row.predictions, row.latency_max) == (
            len(sorted_latencies),
            sorted_latencies[-1],
        )
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"latency_p{percentile}"], sorted_latencies, percentile / 100, 0.001
            )


def test_feature_quantiles(spark, data_dir):
    gold_rows = read_stored_rows(data_dir, "gold_history")
    values = {
        name: sorted(r[name] for r in gold_rows if r[name] is not None)
        for name in MODEL_INPUTS
    }
    result = monitoring.feature_quantiles_approx(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 152
    for row in result:
        sorted_values = values[row.feature]
        assert (row.value_count, row.null_count) == (
            len(sorted_values),
            len(gold_rows) - len(sorted_values),
        )
        if sorted_values:
            assert_near_rank(
                row.estimate, sorted_values, row.quantile_percent / 100, 0.005
            )
        else:
            assert row.estimate is None


def test_rolling_distinct_members(spark, data_dir):
    assert_near_counts(
        features.rolling_distinct_members_approx(spark, data_dir),
        run_sql(data_dir, load_sql_fragment("exact_rolling_members")),
        keys=["provider_id", "event_day"],
        estimates=["members_1d", "members_30d", "members_90d"],
    )


@pytest.mark.parametrize("distinct", [500, 900, 5_000, 200_000])
def test_distinct_estimate_ignores_duplicates_and_order(spark, distinct):
    unique_df = spark.range(distinct, numPartitions=1)
    duplicated_df = (
        spark.range(3 * distinct)
        .selectExpr(f"id * 7 % {distinct} AS id")
        .repartition(5)
    )
    estimate = distinct_estimate(distinct_sketch(col("id")))
    unique_estimate, duplicated_estimate = (
        df.agg(estimate).first()[0] for df in (unique_df, duplicated_df)
    )
    assert unique_estimate == duplicated_estimate == pytest.approx(distinct, rel=0.05)
