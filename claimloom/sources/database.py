"""JDBC table export for dashboards that cannot read Parquet."""

from pyspark.sql import SparkSession

from claimloom.sources.tables import read_table


def export_table(
    spark: SparkSession, table: str, url: str, target: str, connections: int = 8
) -> None:
    """Append ``table`` to the ``target`` table in the JDBC database at ``url``.

    Retried tasks reinsert their rows, so the target needs a unique key or must tolerate duplicates.
    """
    writer = read_table(spark, table).write.option("numPartitions", connections)
    writer.jdbc(url, target, mode="append")
