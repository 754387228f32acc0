"""Tests that table writes are atomic and idempotent."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from claimloom.operators.latest import max_row_per_key
from claimloom.schemas import LONG, TIMESTAMP, build_schema
from claimloom.session import scratch_folder, get_shared_folder
from claimloom.sources.files import Folder, TempFolderTracker
from claimloom.sources.replay import ReplaySource, replay
from claimloom.sources.tables import (
    AppendTable,
    RewritableTable,
    UpsertTable,
    VersionedTable,
    read_parquet_stream,
    read_table,
    save,
)
from claimloom.sources.topics import from_kafka_records, kafka_options, to_kafka_records
from tests.helpers import at, append_parquet_file, failing_to_publish, frame

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(
        spark,
        KEY_VALUE_SCHEMA,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
    )


def collect_pairs(df):
    return sorted(map(tuple, df.select(*KEY_VALUE_SCHEMA.names).collect()))


def make_failing_df(spark):
    value = when(col("id") == 3, raise_error("made to fail")).otherwise(col("id"))
    return spark.range(4, numPartitions=4).select(
        col("id").alias("key"), value.alias("value")
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path, pairs):
    table = AppendTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    assert collect_pairs(table.read()) == []
    table.append(pairs((1, 1)), "first", note={"rows": 1})
    table.append(pairs((9, 9)), "first")
    with pytest.raises(SparkRuntimeException):
        table.append(make_failing_df(spark), "second")
    assert table.batches() == ["first"]
    table.append(pairs((2, 2)), "second")
    assert collect_pairs(table.read()) == [(1, 1), (2, 2)]
    assert collect_pairs(read_table(spark, tmp_path / "table")) == [(1, 1), (2, 2)]
    assert table.note("first") == {"rows": 1}


def test_versioned_replace_is_atomic_and_isolates_readers(spark, tmp_path, pairs):
    table = VersionedTable(spark, tmp_path)
    table.replace(pairs((1, 1)))
    snapshot_df = table.read()
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_df(spark))
    assert collect_pairs(read_table(spark, tmp_path)) == [(1, 1)]
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert collect_pairs(read_table(spark, tmp_path)) == [(1, 2)]
    assert collect_pairs(snapshot_df) == [(1, 1)]
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_saved_table_is_plain_parquet_after_failures_and_reruns(spark, tmp_path, pairs):
    saved_df = save(pairs((1, 1)), tmp_path)
    with pytest.raises(SparkRuntimeException):
        save(make_failing_df(spark), tmp_path)
    assert collect_pairs(spark.read.parquet(str(tmp_path))) == [(1, 1)]
    save(saved_df.withColumn("value", col("value") + 1), tmp_path)
    assert collect_pairs(spark.read.parquet(str(tmp_path))) == [(1, 2)]
    assert pq.read_table(tmp_path)["value"].to_pylist() == [2]


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, tmp_path, pairs
):
    table = RewritableTable(spark, tmp_path, partition_by="key")
    table.replace(pairs((1, 10), (2, 20), (2, 21)))
    untouched_files = {path for path in table.read().inputFiles() if "key=1" in path}
    table.update(pairs((2, 22), (3, 30)))
    assert collect_pairs(table.read()) == [(1, 10), (2, 22), (3, 30)]
    assert untouched_files and untouched_files <= set(table.read().inputFiles())
    table.replace(pairs())
    assert collect_pairs(table.read()) == []


@pytest.mark.parametrize("where", ["replaced/key=2", "/key=1/", "/key=2/"])
def test_next_read_completes_interrupted_rewrite(spark, tmp_path, pairs, where):
    table = RewritableTable(spark, tmp_path, partition_by="key")
    table.replace(pairs((1, 10), (2, 20)))
    with failing_to_publish(where, OSError):
        table.replace(pairs((1, 11), (2, 21)))
    assert collect_pairs(read_table(spark, tmp_path)) == [(1, 11), (2, 21)]
    assert collect_pairs(spark.read.parquet(str(tmp_path))) == [(1, 11), (2, 21)]


def test_replacing_provisional_rows_does_not_affect_existing_readers(
    spark, tmp_path, pairs
):
    table = RewritableTable(spark, tmp_path, partition_by="key")
    table.update(pairs((1, 10)), provisional=pairs((1, 11), (2, 20)))
    snapshot_df = read_table(spark, tmp_path)
    stale_table = RewritableTable(spark, tmp_path)
    table.update(pairs((1, 12)), lambda key: False, provisional=pairs((3, 30)))
    assert collect_pairs(spark.read.parquet(str(tmp_path))) == [
        (1, 10),
        (1, 12),
        (3, 30),
    ]
    assert (
        collect_pairs(snapshot_df)
        == collect_pairs(stale_table.read())
        == [(1, 10), (1, 11), (2, 20)]
    )
    with pytest.raises(FileExistsError):
        stale_table.replace(pairs((4, 40)))


def test_read_days_scans_only_requested_partitions(spark, tmp_path):
    schema = build_schema(key=LONG, ts=TIMESTAMP)
    table = AppendTable(spark, tmp_path, schema, by_day_of="ts")
    for batch_id in range(3):
        rows = [
            {"key": batch_id, "ts": at(days=day)} for day in (batch_id, batch_id + 1)
        ]
        table.append(frame(spark, schema, rows), str(batch_id))
    day_df = table.read_days([at(days=1).date(), at(days=9).date()])
    assert (
        sorted(row.key for row in day_df.collect()) == [0, 1]
        and len(day_df.inputFiles()) == 2
    )
    assert (table.read("2").count(), spark.read.parquet(str(tmp_path)).count()) == (
        2,
        6,
    )


def test_cleanup_removes_only_expired_folders_from_current_run(spark, tmp_path):
    tracker = TempFolderTracker(timedelta(0))
    for name in "abcd":
        (tmp_path / name).mkdir()
    for name in "bcd":
        tracker.add(Folder(spark, tmp_path / name))
    assert Folder(spark, tmp_path).names() == ["a", "c", "d"]


def test_save_does_not_overwrite_unmanaged_data(spark, tmp_path, pairs):
    append_parquet_file(tmp_path, KEY_VALUE_SCHEMA, [{"key": 1, "value": 1}])
    with pytest.raises(FileExistsError):
        save(pairs((2, 2)), tmp_path)
    assert collect_pairs(read_table(spark, tmp_path)) == [(1, 1)]


def test_versioned_table_is_rejected_as_streaming_source(spark, tmp_path, pairs):
    VersionedTable(spark, tmp_path).replace(pairs((1, 1)))
    with pytest.raises(ValueError, match="versioned"):
        read_parquet_stream(spark, tmp_path, KEY_VALUE_SCHEMA)


def test_second_concurrent_commit_fails(spark, tmp_path):
    target = Folder(spark, tmp_path / "result")
    with pytest.raises(FileExistsError), target.drafted() as slow_staging:
        slow_staging.write_json("writer.json", "slow")
        with target.drafted() as fast_staging:
            fast_staging.write_json("writer.json", "fast")
    assert target.read_json("writer.json") == "fast"


@pytest.mark.parametrize("stored_keys, rewrites", [(1, 3), (100, 0)])
def test_upsert_rewrites_base_only_when_changes_are_relatively_large(
    spark, tmp_path, pairs, stored_keys, rewrites
):
    def keep_max_value(df):
        return max_row_per_key(df, ["key"], ["value"])

    table = UpsertTable(spark, tmp_path, keep_max_value, compact_after=2)
    expected = dict.fromkeys(range(stored_keys), 2)
    table.upsert(pairs(*expected.items()))
    for key, value in [(1, 5), (2, 1), (1, 3), (1, 3), (2, 8), (300, 0), (0, 9)]:
        table.upsert(pairs((key, value)))
        expected[key] = max(value, expected.get(key, value))
        assert collect_pairs(table.read()) == sorted(expected.items())
    assert table.base.version() == 1 + rewrites
    with pytest.raises(ValueError, match="unmerged"):
        read_table(spark, tmp_path)


def test_replay_emits_all_rows_in_order_with_ties_in_same_batch(spark, tmp_path):
    schema = build_schema(key=LONG, arrived=TIMESTAMP)
    rows = [{"key": key, "arrived": at(key)} for key in (9, 1, 5, 5, 2)]
    source = ReplaySource(
        append_parquet_file(tmp_path / "table", schema, rows),
        "arrived",
        str(tmp_path / "feed"),
    )
    keys_after_each_batch = [
        sorted(row.key for row in spark.read.parquet(source.path).collect())
        for _ in replay(spark, [source], [at(1), at(5), at(6)])
    ]
    assert keys_after_each_batch == [[1], [1, 2, 5, 5], [1, 2, 5, 5], [1, 2, 5, 5, 9]]


def test_replay_of_sorted_table_balances_each_period_across_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimloom.sources.replay.ROWS_PER_CORE_AND_PERIOD", 40)
    keys = range(2 * 40 * spark.sparkContext.defaultParallelism)
    schema = build_schema(key=LONG, arrived=TIMESTAMP)
    rows = [{"key": n, "arrived": at(n)} for n in keys]
    source = ReplaySource(
        append_parquet_file(tmp_path / "table", schema, rows),
        "arrived",
        str(tmp_path / "feed"),
    )
    for period in replay(spark, [source]):
        by_partition = spark.read.parquet(f"{source.path}/period={period}").groupBy(
            spark_partition_id()
        )
        assert max(row_count for _, row_count in by_partition.count().collect()) <= 60
    assert sorted(row.key for row in spark.read.parquet(source.path).collect()) == list(
        keys
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = scratch_folder(spark, "job")
    second_path = scratch_folder(spark, "job")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_kafka_record_conversion_round_trips(spark):
    records_df = spark.range(4).selectExpr(
        "X'6B' AS key",
        "X'76' AS value",
        "'claims_raw' AS topic",
        "int(id % 2) AS partition",
        "id DIV 2 AS offset",
        "timestamp_seconds(id) AS timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.select("message_id").distinct().count() == 4
    assert set(to_kafka_records(messages_df).collect()) == {("claims_raw", b"k", b"v")}


def test_kafka_options_limit_offsets_per_trigger(spark):
    options = kafka_options(
        spark, "kafka://broker:9092", ["claims_raw"], 2**20, "earliest"
    )
    assert options["maxOffsetsPerTrigger"] == 1024
