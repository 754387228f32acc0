"""A write-ahead journal for crash-safe commits across multiple folders of a Parquet table.

Data is stored in ``[PARTITION=VALUE/]batch=NAME`` folders that any Parquet reader can read. Each
change is staged in a hidden journal entry and committed with a single rename. Its folders are then
moved into the table, and the folders it replaces are archived in the entry. If a job is
interrupted, the next reader of the entry completes the pending moves.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from claimloom.sources.files import Folder

BATCH_PREFIX = "batch="
_METADATA_FILE = "_facts.json"


def write_parquet(
    rows: DataFrame,
    folder: Folder,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` to a new Parquet folder, optionally sorted within each file."""
    partition_cols = [partition_by] if partition_by else []
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_cols, *sort_by)
    rows.write.parquet(folder.path, partitionBy=partition_cols)


@dataclass
class JournalEntry:
    """A pending change staged in ``draft``. ``place`` is its final path, relative to the table."""

    draft: Folder
    place: str
    facts: dict[str, Any] = field(default_factory=dict)
    moves: list[tuple[str, str]] = field(default_factory=list)

    def add(
        self,
        rows: DataFrame,
        batch: str,
        partition_by: str | None,
        sort_by: Sequence[str],
    ) -> list[str]:
        """Stage ``rows`` as a batch and return its target folders, relative to the table."""
        batch_folder = self.draft / f"added-{batch}"
        write_parquet(rows, batch_folder, partition_by, sort_by)
        partitions = batch_folder.names(f"{partition_by}=") if partition_by else [""]
        targets = [
            f"{partition}/{BATCH_PREFIX}{batch}".lstrip("/") for partition in partitions
        ]
        sources = [
            f"{self.place}/added-{batch}/{partition}" for partition in partitions
        ]
        self.moves += zip(sources, targets)
        return targets

    def retire(self, folders: Sequence[str], into: str | None = None) -> None:
        """Schedule folders to be archived before any are added, so readers see no duplicates."""
        into = into or f"{self.place}/replaced"
        self.moves[:0] = [
            (folder, f"{into}/{folder.replace('/', '.')}") for folder in folders
        ]


class Journal:
    """A log of named changes to a table, stored in a hidden subfolder."""

    def __init__(self, table: Folder, name: str) -> None:
        self.table, self.name = table, name

    def entries(self) -> list[str]:
        """Return the sorted names of the committed entries."""
        return [
            name
            for name in (self.table / self.name).names()
            if not name.startswith("_draft")
        ]

    def facts(self, entry_name: str) -> dict[str, Any] | None:
        """Complete an entry's pending moves and return its metadata, or None if it is missing."""
        folder = self.table / f"{self.name}/{entry_name}"
        if not folder.exists():
            return None
        metadata = folder.read_json(_METADATA_FILE)
        self._finish(metadata["moves"])
        return metadata

    @contextmanager
    def recording(self, name: str) -> Iterator[JournalEntry]:
        """Yield a new journal entry and commit it if the block succeeds."""
        entry_path = f"{self.name}/{name}"
        with (self.table / entry_path).drafted() as staging:
            entry = JournalEntry(staging, entry_path)
            yield entry
            staging.write_json(_METADATA_FILE, {**entry.facts, "moves": entry.moves})
        self._finish(entry.moves)

    def _finish(self, moves: Sequence[Sequence[str]]) -> None:
        if not moves or not (self.table / moves[-1][0]).exists():
            return
        for source, target in (
            (self.table / src, self.table / dst) for src, dst in moves
        ):
            try:
                if source.exists():
                    source.publish_as(target)
            except (FileExistsError, Py4JJavaError):
                # Ignore the error if a concurrent reader already completed this move.
                if source.exists():
                    raise
