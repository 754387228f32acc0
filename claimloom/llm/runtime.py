"""Shared helpers for corpus jobs: Arrow worker setup, materialization and derived columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from claimloom.session import add_package_to_worker_path, scratch_folder

Batches = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session for Python tasks on long texts, without overriding existing settings.

    Arrow batches default to an 8 MB limit because tasks expand them to many times their size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "8m")
    add_package_to_worker_path(spark)


def choose_group_count(
    spark: SparkSession, total: int, min_size: int, max_size: int
) -> int:
    """Return the number of groups needed to hold ``total`` units with at most ``max_size`` each.

    Groups can shrink to ``min_size`` if cores would otherwise be idle.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, total // min_size)
    return max(1, parallelism, -(-total // max_size))


def materialize(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it survives executor loss.

    Upstream shuffle files are cleaned up immediately so they do not accumulate across job steps.
    Unless ``num_files`` is given, each task writes its own file, however small.
    """
    df = df.repartition(num_files) if num_files else df
    spark = df.sparkSession
    path = scratch_folder(df.sparkSession, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns derived from it."""
    temp_col = _temp_column_name(df)
    return (
        df.withColumn(temp_col, expr)
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add columns derived from the match.

    ``build_columns`` receives the matched row as a struct, or null if there is no match. Column
    names in ``lookup_df`` cannot collide with those in ``df``. The join has its own shuffles, so
    Spark can split skewed partitions.
    """
    temp_col = _temp_column_name(df)
    struct_df = lookup_df.select(struct(*lookup_df.columns).alias(temp_col))
    joined_df = df.join(struct_df, join_key == col(temp_col)["key"], "left")
    return joined_df.withColumns(build_columns(col(temp_col))).drop(temp_col)


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
