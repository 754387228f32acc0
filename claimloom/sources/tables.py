"""Parquet tables that prevent partial writes and duplicates when jobs fail or are retried.

Spark writes files to a staging folder, which is committed with a single rename. As with streaming
checkpoints, this requires a file system with atomic renames and one writer per table at a time.

Output tables are plain Parquet folders, appended to or rewritten through a ``journal``. Tables that
scoring reads while other jobs update them, such as the registry and store, are versioned instead.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimloom.functions.time import utc_day
from claimloom.schemas import TABLE_SCHEMAS
from claimloom.session import scratch_folder
from claimloom.sources.files import Folder, temporary_folder
from claimloom.sources.journal import BATCH_PREFIX, Journal, write_parquet

_APPENDS = "_appends"
_REWRITES = "_rewrites"
_VERSIONS = "_versions"
_CHANGES = "_changes"
_SCHEMA = "_schema.json"
_PROVISIONAL = "provisional"
_DAY = "day"
_REWRITE_THRESHOLD_RATIO = 0.25
_MIN_BYTES_PER_TASK = 2**19
_ROW_GROUP_BYTES = 2**27

# A predicate on partition values as they appear in partition folder names.
PartitionFilter = Callable[[str], bool]


def every_partition(value: str) -> bool:
    """Match all partitions."""
    return True


def day_partition_filter(days: range | set[int]) -> PartitionFilter:
    """Build a partition filter for the given epoch days. Years may have any number of digits."""
    return lambda day: int(np.datetime64(unquote(day)).astype(int)) in days


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything that ``read_table`` would read."""
    names = Folder(spark, path).names()
    return (
        any(name[0] not in "_." for name in names)
        or _detect_table(spark, path) is not None
    )


def read_table(
    spark: SparkSession, path: str, partitions: PartitionFilter = every_partition
) -> DataFrame:
    """Read plain Parquet or any table type in this module. ``partitions`` is a pruning hint."""
    table = _detect_table(spark, path)
    if table is None:
        return spark.read.parquet(str(path))
    if isinstance(table, RewritableTable):
        return table.read(partitions)
    changes_folder = table.folder / _CHANGES
    if (
        isinstance(table, VersionedTable)
        and (changes_folder / str(table.version())).exists()
    ):
        raise ValueError(
            f"{path} has unmerged changes; read it as the UpsertTable that it is"
        )
    return table.read()


def _detect_table(
    spark: SparkSession, path: str
) -> "AppendTable | RewritableTable | VersionedTable | None":
    folder = Folder(spark, path)
    hidden_names = folder.names("_")
    if _REWRITES in hidden_names and (table := RewritableTable(spark, path)).number:
        return table
    if _VERSIONS in hidden_names and (table := VersionedTable(spark, path)).version():
        return table
    if _APPENDS in hidden_names and (batches := Journal(folder, _APPENDS).entries()):
        schema = Journal(folder, _APPENDS).facts(batches[-1])["schema"]
        return AppendTable(spark, path, StructType.fromJson(schema))
    return None


def read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, repartitioning if needed to parallelize costly row work before any shuffle."""
    return _repartition_for_parallelism(read_table(spark, path), Folder(spark, path))


def _repartition_for_parallelism(rows: DataFrame, location: Folder) -> DataFrame:
    """Repartition a table if it has too few files and row groups to use all cores."""
    cores, (num_files, size) = (
        rows.sparkSession.sparkContext.defaultParallelism,
        location.extent(),
    )
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(tasks)
        if tasks > max(num_files, size // _ROW_GROUP_BYTES)
        else rows
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, selecting its columns from ``schemas.TABLE_SCHEMAS``."""
    return read_table(spark, table_path(data_dir, name)).select(
        *TABLE_SCHEMAS[name].names
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a folder, as a stream.

    ``batch_bytes`` splits a backlog into micro-batches in file order. Omit it if arrival order
    matters, so that files published together stay in the same batch. Rewritten rows are
    emitted again after each rewrite.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    location = Folder(spark, path)
    if location.names(_VERSIONS):
        raise ValueError(
            f"{path} is a versioned table; a stream would repeat it with each version"
        )
    if location.names(_REWRITES):
        # A file may be replaced between listing and reading; its rows then arrive in the new file.
        reader = reader.option("ignoreMissingFiles", True)
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source accepts a folder or a glob pattern, but not a plain file path.
    parent, sep, name = location.path.rpartition("/")
    return _repartition_for_parallelism(
        reader.parquet(f"{parent}{sep}{{{name}}}"), location
    )


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values: Any
) -> DataFrame:
    """Create a single-row DataFrame from literals, setting omitted fields to null."""
    literals = [lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    return spark.range(1, numPartitions=1).select(*literals)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_single_row_df(spark, schema).limit(0)


def _rebalance_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files and split skewed partitions."""
    return rows.hint("rebalance", partition_by) if partition_by else rows


def _read_folders(
    table: Folder, folders: Iterable[str], schema: StructType
) -> DataFrame:
    if not (paths := [f"{table.path}/{folder}" for folder in folders]):
        return create_empty_df(table.spark, schema)
    reader = table.spark.read.schema(schema).option("basePath", table.path)
    return reader.parquet(*paths).select(*schema.names)


class AppendTable:
    """An append-only table with idempotent writes keyed by batch name.

    If ``by_day_of`` is set, the table is partitioned by that column's UTC date. Any Parquet reader
    can read the table's folder, and ``read_parquet_stream`` can stream it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        by_day_of: str | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema
        self.sort_by = sort_by
        self.by_day_of = by_day_of
        self._journal = Journal(self.folder, _APPENDS)

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        return self._journal.entries()

    def has(self, batch: str) -> bool:
        """Return whether the batch is committed, completing any of its pending moves."""
        if not batch or "/" in batch:
            raise ValueError(f"{batch!r} cannot be the name of a batch")
        return self._journal.facts(batch) is not None

    def append(
        self, rows: DataFrame, batch: str, note: dict[str, Any] | None = None
    ) -> None:
        """Append a batch unless it already exists. ``note`` is a small dict of user metadata."""
        if self.has(batch):
            return
        partition_cols = [utc_day(self.by_day_of).alias(_DAY)] if self.by_day_of else []
        rows = rows.select(*self.schema.names, *partition_cols)
        with self._journal.recording(batch) as entry:
            folders = entry.add(
                rows, batch, _DAY if partition_cols else None, self.sort_by
            )
            entry.facts = {
                "schema": self.schema.jsonValue(),
                "folders": folders,
                "note": note,
            }

    def note(self, batch: str) -> dict[str, Any]:
        """Return the user metadata committed with a batch."""
        return self._journal.facts(batch)["note"]

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the whole table or a single batch."""
        spark = self.folder.spark
        if batch is not None:
            return _read_folders(
                self.folder, self._journal.facts(batch)["folders"], self.schema
            )
        if not self.folder.exists():
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing any others."""
        folders = (f"{_DAY}={day}" for day in days)
        existing_folders = [
            folder for folder in folders if (self.folder / folder).exists()
        ]
        return _read_folders(self.folder, existing_folders, self.schema)


class RewritableTable:
    """A table that supports overwrites while exposing each current row once to any Parquet reader.

    An instance reflects the table as of its construction or last write. Writing fails if another
    job has committed since. Overwriting a partition can break concurrent readers; appending rows
    and replacing *provisional* rows is safe for readers that use ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self.sort_by = sort_by
        self._journal = Journal(self.folder, _REWRITES)
        self._facts = {
            "partition_by": partition_by,
            "schema": schema and schema.jsonValue(),
        }
        self.number = max(map(int, self._journal.entries()), default=0)
        if self.number:
            self._facts = self._journal.facts(str(self.number))
        self.partition_by = partition_by or self._facts["partition_by"]

    def note(self) -> dict[str, Any]:
        """Return the user metadata from the last commit."""
        return self._facts.get("note", {})

    def read(self, partitions: PartitionFilter = every_partition) -> DataFrame:
        """Read the matching partitions, plus all provisional rows."""
        final = self.settled(partitions)
        return (
            final.unionByName(self.provisional())
            if self._facts.get(_PROVISIONAL)
            else final
        )

    def settled(self, partitions: PartitionFilter = every_partition) -> DataFrame:
        """Read the final (non-provisional) rows in the matching partitions."""
        return _read_folders(
            self.folder, self._settled_folders(partitions), self._schema()
        )

    def provisional(self) -> DataFrame:
        """Read the provisional rows from a snapshot that is retained after they are replaced."""
        spark = self.folder.spark
        if not self._facts.get(_PROVISIONAL):
            return create_empty_df(spark, self._schema())
        return spark.read.schema(self._schema()).parquet(
            (self.provisional_folder() / "copy").path
        )

    def provisional_folder(self) -> Folder:
        """Return the folder that retains all copies of the current provisional rows once replaced."""
        return self.folder / f"{_REWRITES}/{self.number}/{_PROVISIONAL}"

    def replace(self, rows: DataFrame, note: dict[str, Any] | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self.update(rows, every_partition, note=note or {})

    def update(
        self,
        rows: DataFrame,
        replace_where: PartitionFilter | None = None,
        provisional: DataFrame | None = None,
        note: dict[str, Any] | None = None,
    ) -> None:
        """Write ``rows``, replacing the partitions that match ``replace_where``.

        By default, the partitions present in ``rows`` are replaced. ``provisional`` replaces all
        existing provisional rows. User metadata is preserved unless ``note`` is given.
        """
        if not self.number and table_exists(self.folder.spark, self.folder.path):
            raise FileExistsError(
                f"{self.folder.path} holds data that another kind of job wrote"
            )
        commit_id = str(self.number + 1)
        layout = (self.partition_by, self.sort_by)
        rows = _rebalance_for_write(rows, self.partition_by)
        with self._journal.recording(commit_id) as entry:
            added = {
                _partition_value(folder)
                for folder in entry.add(rows, commit_id, *layout)
            }
            entry.retire(self._settled_folders(replace_where or added.__contains__))
            provisional_folders = self._facts.get(_PROVISIONAL, [])
            entry.retire(
                provisional_folders, into=f"{_REWRITES}/{self.number}/{_PROVISIONAL}"
            )
            entry.facts = {
                "schema": rows.schema.jsonValue(),
                "partition_by": self.partition_by,
                "note": self.note() if note is None else note,
            }
            if provisional is not None:
                write_parquet(provisional, entry.draft / f"{_PROVISIONAL}/copy")
                batch = f"{commit_id}-{_PROVISIONAL}"
                entry.facts[_PROVISIONAL] = entry.add(provisional, batch, *layout)
        self.number, self._facts = self.number + 1, entry.facts

    def _schema(self) -> StructType:
        if not self._facts["schema"]:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return StructType.fromJson(self._facts["schema"])

    def _settled_folders(self, partitions: PartitionFilter) -> list[str]:
        parents = [""]
        if self._facts["partition_by"]:
            partition_names = self.folder.names(f"{self._facts['partition_by']}=")
            parents = [
                f"{name}/"
                for name in partition_names
                if partitions(_partition_value(name))
            ]
        return [
            parent + name
            for parent in parents
            for name in (self.folder / parent).names(BATCH_PREFIX)
            if (batch := name.removeprefix(BATCH_PREFIX)).isdigit()
            and int(batch) <= self.number
        ]


def _partition_value(folder: str) -> str:
    return folder.partition("/")[0].partition("=")[2]


def save(rows: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    table = RewritableTable(rows.sparkSession, path, sort_by=sort_by)
    table.replace(rows)
    return table.read()


class VersionedTable:
    """A table where each write creates a full new version, giving readers snapshot isolation.

    Versions are stored in a hidden folder so that plain Parquet readers do not read them together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.sort_by = sort_by

    def version(self) -> int:
        """Return the current version number, or 0 if no version has been written."""
        return max(
            map(int, filter(str.isdigit, (self.folder / _VERSIONS).names())), default=0
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        if not (version := version or self.version()):
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        folder = self.folder / f"{_VERSIONS}/{version}"
        return _read_folders(
            folder, [""], StructType.fromJson(folder.read_json(_SCHEMA))
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by committing ``rows`` as a new version."""
        current_version = self.version()
        if not current_version and table_exists(self.folder.spark, self.folder.path):
            raise FileExistsError(
                f"{self.folder.path} holds data that is not a versioned table"
            )
        rows = _rebalance_for_write(rows, self.partition_by)
        with (self.folder / f"{_VERSIONS}/{current_version + 1}").drafted() as staging:
            write_parquet(rows, staging, self.partition_by, self.sort_by)
            staging.write_json(_SCHEMA, rows.schema.jsonValue())


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage via a scratch table, which, unlike a checkpoint, supports column pruning."""
    path = scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged_by(
    rows: DataFrame, partition_by: str, within: Folder
) -> Iterator[DataFrame]:
    """Yield a temporary partitioned table, so multiple jobs can each read only a few partitions."""
    with temporary_folder(within) as folder:
        write_parquet(
            _rebalance_for_write(rows, partition_by), folder / "rows", partition_by
        )
        yield _read_folders(folder / "rows", [""], rows.schema)


class UpsertTable:
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    ``merge`` must reduce rows to one per key regardless of order or duplicates, which makes upserts
    idempotent. Changes are stored alongside the base table and merged at read time. They are
    compacted every ``compact_after`` upserts, and the base is rewritten only once they reach a
    quarter of its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.base = VersionedTable(spark, path, partition_by, sort_by)
        self.merge = merge
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the base table has been written."""
        return self.base.version() > 0

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table, creating it if needed."""
        version = self.base.version()
        merged = self.merge(rows)
        if not version:
            self.base.replace(merged)
            return
        layout = (merged.schema, self.base.sort_by)
        changes = AppendTable(self.spark, self._changes(version).path, *layout)
        changes.append(merged, uuid.uuid4().hex)
        if len(changes.batches()) < self.compact_after:
            return
        if (
            changes.read().count()
            >= _REWRITE_THRESHOLD_RATIO * self.base.read().count()
        ):
            self.base.replace(self.read())
            return
        with self._changes(version, ahead=1).drafted() as staging:
            compacted = AppendTable(self.spark, staging.path, *layout)
            compacted.append(self.merge(changes.read()), "earlier")

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the merged rows.

        ``key_filter`` is applied before merging and must keep or drop all rows for a given key.
        """
        version = self.base.version()
        base = self.base.read(version)
        changes = AppendTable(self.spark, self._changes(version).path, base.schema)
        if not changes.batches():
            return key_filter(base)
        return self.merge(key_filter(base.unionByName(changes.read())))

    def _changes(self, version: int, ahead: int = 0) -> Folder:
        """Return the folder for a base version's latest generation of changes, offset by ``ahead``."""
        folder = self.base.folder / f"{_CHANGES}/{version}"
        latest_generation = max(
            (int(name) for name in folder.names() if name.isdigit()), default=0
        )
        return folder / str(latest_generation + ahead)
