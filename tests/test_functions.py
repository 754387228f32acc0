"""The column functions, on hand-worked values. Broken payloads are made up for the tests."""

import json
import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimloom.functions.histograms import cdf_gap, stability_index
from claimloom.functions.json import (
    is_json,
    lenient_number,
    payload_lines,
    with_json_object,
)
from claimloom.functions.money import split_amount, combine_amount_parts
from claimloom.functions.risk import (
    STRICT_THRESHOLDS,
    Thresholds,
    decide,
    fallback_score,
)
from claimloom.functions.time import HOUR, floor_to, parse_instant, utc_day
from claimloom.plans.gold import with_row_features
from claimloom.schemas import BINARY, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from tests.awkward import INVALID_TIMESTAMPS
from tests.helpers import at, frame, collect_rows


def apply(spark, column_fn, data_type, values):
    df = frame(spark, build_schema(x=data_type), [{"x": value} for value in values])
    return [row["y"] for row in collect_rows(df.select(column_fn(col("x")).alias("y")))]


def test_parses_valid_timestamps(spark):
    expected = {
        "2025-06-30T12:00:00": at(),
        "2025-06-30 12:00:00Z": at(),
        "2025-06-30T14:00:00.5+02:00": at(milliseconds=500),
        "2025-06-30T08:30:00.000001-03:30": at(microseconds=1),
        "2024-02-29T00:00:00": datetime(2024, 2, 29, tzinfo=timezone.utc),
    }
    assert apply(spark, parse_instant, STRING, expected) == list(expected.values())


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        *INVALID_TIMESTAMPS,
        "2025-06-30T12:00:60",
        "2025-06-30t12:00:00",
        "2025-6-30 12:00:00",
    ]
    assert set(apply(spark, parse_instant, STRING, invalid_values)) == {None}


def test_pre_epoch_timestamps_floor_to_day_and_hour(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
    hour_start = timestamp.replace(minute=0, second=0, microsecond=0)
    assert apply(spark, utc_day, TIMESTAMP, [timestamp]) == [date(1969, 12, 31)]
    assert apply(spark, lambda x: floor_to(x, HOUR), TIMESTAMP, [timestamp]) == [
        hour_start
    ]


def make_corrupted_payloads():
    """Return all prefixes of a JSON payload, mutations at each byte, and other edge cases."""
    base_payload = (
        '{"s": "a\\né", "d": -1.5e2, "n": [true, {"s": null}], "i": 7}'.encode()
    )
    payloads = [base_payload[:end] for end in range(len(base_payload) + 1)]
    for offset in range(len(base_payload)):
        for byte in (b"", b"\\", b'"', b",", b"}", b"]", b"\t", b"\xff", b"0"):
            payloads.append(base_payload[:offset] + byte + base_payload[offset + 1 :])
    suffixes = (
        b" \r\n",
        b",",
        b"]",
        b"]}",
        b"{}",
        b",{}",
        b'],"items":[{},{}',
        b"\x00",
    )
    edge_cases = [
        b'{"s":"a\\x,"i":1}',
        b'{"d":NaN}',
        b'{"i":1,}',
        b"\xef\xbb\xbf{}",
        b"{} // note",
    ]
    return payloads + [base_payload + suffix for suffix in suffixes] + edge_cases


def parse_reference_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(payload.decode(), parse_constant=reject_constant)]
    except ValueError:
        return []


def test_json_validation_matches_python_parser(spark):
    df = frame(
        spark,
        build_schema(x=BINARY),
        [{"x": payload} for payload in make_corrupted_payloads()],
    )
    parsed_df = with_json_object(
        df, col("x"), build_schema(s=STRING, d=DOUBLE, i=INT), "fields"
    )
    for row in parsed_df.withColumn("is_json", is_json(col("x"))).collect():
        expected = parse_reference_json(bytes(row.x))
        assert row.is_json == bool(expected), row.x
        assert (row.fields is not None) == any(
            isinstance(item, dict) for item in expected
        ), row.x
        if row.fields:
            assert (row.fields.d, row.fields.i) == (
                expected[0].get("d"),
                expected[0].get("i"),
            )


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        b'{"s": 214, "d": "1.5", "i": 3}': ("214", None, 3),
        b'{"d": {"s": "inner"}, "i": 1.0, "s": "outer"}': ("outer", None, None),
        b'{"i": 2147483648, "d": 5, "s": [1]}': ("[1]", 5.0, None),
        b'{"S": "other case", "d": "NaN", "i": true}': (None, None, None),
    }
    df = frame(spark, build_schema(x=BINARY), [{"x": payload} for payload in expected])
    parsed_df = with_json_object(
        df, col("x"), build_schema(s=STRING, d=DOUBLE, i=INT), "f"
    )
    assert parsed_df.select("f.s", "f.d", "f.i").collect() == list(expected.values())


def test_string_field_preserves_numeric_literal_text(spark):
    numbers = ["1e2", "1.50", "12345678901234567890.25", "-0", "-1E+400", "214"]
    expected = {f'{{"s": {number}, "d": 1.5}}': number for number in numbers} | {
        '{"d": 1.5, "s": [1.50, "2.50", {"s": -1e-2, "t": false}]}': (
            '[1.50,"2.50",{"s":-1e-2,"t":false}]'
        ),
        '{"n": {"s": 2.50}, "t": "\\" 3 \\\\", "\\u0073"\n:\t0.10 , "d": 15e-1}': "0.10",
        '{"s": "1.50", "d": 1.5}': "1.50",
        '{"s": "[\\"1.50\\"]", "d": 1.5}': '["1.50"]',
        '{"t": "' + "\\n1 " * 20_000 + '", "s": 1.10, "d": 1.5}': "1.10",
    }
    df = frame(
        spark, build_schema(x=BINARY), [{"x": payload.encode()} for payload in expected]
    )
    parsed_df = with_json_object(
        df, col("x"), build_schema(s=STRING, t=STRING, d=DOUBLE), "f"
    )
    assert parsed_df.columns == ["x", "f"]
    assert parsed_df.select("f.s", "f.t", "f.d").collect() == [
        (text, json.loads(payload).get("t"), 1.5) for payload, text in expected.items()
    ]


def test_lenient_number_parsing(spark):
    expected = {None: 0.0, "": 0.0, "0.5": 0.5, "-9.1e-1": -0.91}
    expected.update(
        dict.fromkeys(["0,4", " 1", "1\n", "+1", ".5", "01", "NaN", "1d", "true"])
    )
    assert apply(spark, lenient_number, STRING, expected) == list(expected.values())


def test_payload_lines_preserves_raw_bytes(spark):
    payloads = [b"a\xff\n \r\n\n\xc3\xa9\r\n", b"", None]
    assert apply(spark, payload_lines, BINARY, payloads) == [
        [b"a\xff", b"\xc3\xa9\r"],
        [],
        None,
    ]


def test_amounts_sum_without_precision_loss(spark):
    amounts = [1e18, 0.1, 0.2, -0.3, 0.001, -1e18, None, math.nan]
    cents, remainder = split_amount(col("x"))
    df = frame(spark, build_schema(x=DOUBLE), [{"x": amount} for amount in amounts])
    assert (
        df.agg(combine_amount_parts(F.sum(cents), F.sum(remainder))).first()[0] == 0.001
    )


def test_decision_threshold_boundaries(spark):
    scores = [0.8999, 0.90, 0.9899, 0.99, None, math.nan]
    expected = ["APPROVE", "REVIEW", "REVIEW", "DECLINE", "REVIEW", "REVIEW"]
    assert apply(spark, decide, DOUBLE, scores) == expected
    strict_decisions = apply(
        spark, lambda score: decide(score, STRICT_THRESHOLDS), DOUBLE, [0.49, 0.5, 0.75]
    )
    assert strict_decisions == ["APPROVE", "REVIEW", "DECLINE"]
    with pytest.raises(ValueError):
        Thresholds(decline=0.5, review=0.6)


@pytest.mark.parametrize(
    "values, score",
    [
        ((1250.75, 2, 0, 0), 0.956034),
        ((1000.00, 0, 0, 0), 0.962502),
        ((50.00, 1, 0, 0), 0.761168),
        ((1234.56, 0, 5, 10), 0.992765),
        ((-1.00, None, None, None), 0.231475),
    ],
)
def test_fallback_score(spark, values, score):
    schema = build_schema(
        claim_amount=DOUBLE,
        attachments_count=INT,
        member_claim_count_30m=LONG,
        provider_claim_count_30m=LONG,
        channel=STRING,
    )
    features_df = with_row_features(
        frame(spark, schema, [dict(zip(schema.names, values))])
    )
    assert features_df.select(fallback_score()).first()[0] == pytest.approx(
        score, abs=1e-6
    )


def test_distances_between_histograms(spark):
    balanced = lit([2, 2, 0])
    skewed = lit([3, 1, 0])
    empty = lit([0, 0, 0])
    distances = [
        metric(hist, skewed)
        for hist in (balanced, skewed, empty)
        for metric in (stability_index, cdf_gap)
    ]
    expected = [0.25 * math.log(3), 0.25, 0.0, 0.0, None, None]
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(expected)
