"""Buffered sink for streams whose recent output can still be changed by late-arriving rows."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DataType, StructType

from claimloom.schemas import build_schema
from claimloom.sources.files import TempFolderTracker
from claimloom.sources.journal import BATCH_PREFIX
from claimloom.sources.tables import AppendTable, create_empty_df
from claimloom.streaming.runner import STATE_RETENTION, Batch

# Flag column for output rows that have not been appended yet.
PENDING = "pending"


class BufferedAppendTable:
    """An append-only table of finalized rows, plus a state table that buffers recent rows.

    The state table holds all of the stream's state: pending rows and the history that later rows
    depend on. Using a table instead of per-key state avoids tying a hot key to a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        **extra_state_fields: DataType,
    ) -> None:
        self.spark = spark
        self.settled = AppendTable(spark, path, schema)
        state_schema = build_schema(
            schema, **extra_state_fields, **{PENDING: BooleanType()}
        )
        self._carried = AppendTable(spark, f"{path}/_carried", state_schema)
        self._leftovers = TempFolderTracker(STATE_RETENTION)

    def carried_into(self, batch: Batch) -> tuple[DataFrame, dict[str, Any]]:
        """Return the state rows and commit metadata saved by the previous batch."""
        if batch.previous:
            return self._carried.read(batch.previous.name), self.settled.note(
                batch.previous.name
            )
        if self.settled.batches():
            raise FileExistsError(
                f"{self.settled.folder.path} belongs to another checkpoint"
            )
        return create_empty_df(self.spark, self._carried.schema), {}

    def commit(
        self,
        batch: Batch,
        df: DataFrame,
        final: Column,
        carry: Column,
        note: dict[str, Any],
    ) -> None:
        """Save rows matching ``carry`` as state, then append pending rows matching ``final``.

        The output append runs last and commits the batch, so readers never see a partial batch.
        """
        pending = col(PENDING)
        is_retry = self._carried.has(batch.name)
        self._carried.append(
            df.filter(carry).withColumn(PENDING, pending & ~final), batch.name
        )
        self.settled.append(df.filter(pending & final), batch.name, note)
        if not is_retry:
            self._leftovers.add(self._carried.folder / f"{BATCH_PREFIX}{batch.name}")

    def note(self) -> dict[str, Any]:
        """Return the commit metadata of the latest batch."""
        batches = self.settled.batches()
        return self.settled.note(batches[-1]) if batches else {}

    def read(self) -> DataFrame:
        """Return the finalized rows plus the current values of the pending rows."""
        # Retry if a batch commits during file listing, or rows could appear as final and pending.
        while (batches := self.settled.batches()) and self.settled.has(batches[-1]):
            finalized = self.settled.read()
            if batches == self.settled.batches():
                pending = self._carried.read(batches[-1]).filter(PENDING)
                return finalized.unionByName(pending.select(*finalized.columns))
        return create_empty_df(self.spark, self.settled.schema)
