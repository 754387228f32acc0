"""Tests for windowed streaming aggregations replayed from a stored table."""

import pyarrow.parquet as pq
import pytest

from claimloom.queries import features
from claimloom.schemas import BRONZE_SCHEMA
from tests.helpers import claim, append_parquet_file


@pytest.mark.parametrize("entity", ["member", "provider"])
def test_state_partition_count_depends_on_cores_not_session_config(
    spark, tmp_path, monkeypatch, entity
):
    num_cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    work_dir = tmp_path / "w"
    session.conf.set("spark.sql.shuffle.partitions", 5 * num_cores)
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    original_conf = session.conf.getAll
    monkeypatch.setattr(features, "scratch_folder", lambda *_: str(work_dir))
    hourly_claims = [claim("a", 60 * hour) for hour in reversed(range(10))]
    append_parquet_file(
        tmp_path / "bronze_claims.parquet", BRONZE_SCHEMA, hourly_claims * 2
    )

    windows_df = getattr(features, f"{entity}_windows_stream")(session, str(tmp_path))
    assert [row[f"{entity}_claim_count_30m"] for row in windows_df.collect()] == [
        2
    ] * 6 * 9
    assert len(list(work_dir.glob("checkpoint/state/0/[0-9]*"))) == 2 * num_cores
    parquet_schema = pq.read_metadata(
        next(work_dir.glob("windows/part-*.parquet"))
    ).schema
    assert (
        parquet_schema.column(parquet_schema.names.index("window_end")).physical_type
        == "INT64"
    )
    assert session.conf.getAll == original_conf
