"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.queries.definitions import load_query_sql
from claimloom.sources.files import Folder

NOON = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)


def at(minutes=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(output_dir, schema, rows):
    """Atomically add a Parquet file to a directory and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    staging_path = Path(output_dir) / "_arriving"
    pq.write_table(make_arrow_table(schema, rows), staging_path)
    staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(output_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def claim(claim_id, minutes, amount=100.0, member="m1", provider="p1", **overrides):
    """Build a bronze claim row that is submitted and ingested ``minutes`` after ``NOON``."""
    ids = {
        "claim_id": claim_id,
        "member_id": member,
        "provider_id": provider,
        "policy_id": "pol",
    }
    timestamps = {"submit_ts": at(minutes).isoformat(), "ingest_ts": at(minutes)}
    return {**ids, **timestamps, "claim_amount": amount, **overrides}


def make_message(message_id, topic, payload, ts=NOON):
    """Build a message row. Dict payloads are serialized as JSON; bytes are passed through."""
    value = (
        json.dumps(payload, default=str).encode()
        if isinstance(payload, dict)
        else payload
    )
    return {"message_id": message_id, "topic": topic, "msg_value": value, "msg_ts": ts}


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def failing_to_publish(where, error=StreamingQueryException):
    """Inject a publish failure for target paths containing ``where`` and expect ``error``."""
    original_publish = Folder.publish_as

    def publish_or_fail(staging, target):
        if where in target.path:
            raise OSError("made to fail")
        original_publish(staging, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_or_fail)
        with pytest.raises(error, match="made to fail"):
            yield


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def run_reference_query(data_dir, query_name):
    return run_sql(data_dir, load_query_sql(query_name))


def collect_rows(result):
    """Collect rows as dicts, with timestamps normalized to UTC."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def column(result, key, value_column):
    """Return a dict mapping the ``key`` column to ``value_column``."""
    return {row[key]: row[value_column] for row in collect_rows(result)}


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, floats within ``tolerance``. Column order matters."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(expected_row)
        diff_cols = [
            c for c in row if not _values_match(row[c], expected_row[c], tolerance)
        ]
        assert not diff_cols, f"{diff_cols} differ:\n{row}\n{expected_row}"


def assert_sorted_within_files(df):
    assert df.inputFiles()
    for uri in df.inputFiles():
        rows = pq.ParquetFile(urlparse(uri).path).read().to_pylist()
        sort_keys = [(row["claim_id"], row["ts"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def get_physical_plan(df):
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "2000"):
        return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df):
    """Return the number of files the plan scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def pairwise_auc(scored):
    """Compute ROC AUC from ``(score, is_positive)`` tuples by brute-force pairwise comparison."""
    scored = list(scored)
    positives, negatives = (
        [s for s, label in scored if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def _sort_key(row):
    non_floats = [None if isinstance(value, float) else value for value in row.values()]
    floats = [
        math.inf if math.isnan(x) else x for x in row.values() if isinstance(x, float)
    ]
    # The offset keeps short decimals such as 0.5 away from rounding boundaries.
    return repr(non_floats), [round(x + 1.234e-7, 6) for x in floats], floats


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected
