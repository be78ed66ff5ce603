"""Job output storage: Parquet tables and CSV reports at paths that any reader can use directly.

Data is written to a staging folder and then renamed into place, so, unlike with an in-place overwrite, an
interrupted job leaves the previous state intact. Nothing is deleted: superseded data is moved to `history`,
where the storage retention policy applies. Concurrent writes to the same table are not supported.
"""

import json
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.sources import files

_COMMIT_FILE = "_commit.json"

# Use RFC 4180 quoting for CSV, preserving whitespace and line breaks.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class StreamProgress(NamedTuple):
    """The last batch committed to a table and the ID of the stream that produced it."""

    batch: int = -1
    stream_id: str | None = None


@dataclass(frozen=True)
class _CommitMetadata:
    schema: dict
    partition_by: list[str]
    progress: Sequence


class StoredTable:
    """A table stored at `path`, with a commit file recording its schema, partitioning and stream progress."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse_folder: str,
        place: str,
        file_format: str = "parquet",
    ) -> None:
        self.path = f"{warehouse_folder}/{place}"
        self._spark = spark
        self._format = file_format
        self._staging = f"{warehouse_folder}/staging/{place}"
        self._history = f"{warehouse_folder}/history/{place}"
        self._replacement = f"{self._staging}/replacement"
        self._addition = f"{self._staging}/addition"

    @property
    def exists(self) -> bool:
        """Whether the table has a committed write."""
        return self._current() is not None

    @property
    def progress(self) -> StreamProgress:
        """The most recently committed stream progress."""
        folder = self._current()
        return (
            StreamProgress(*_read_commit(folder).progress)
            if folder
            else StreamProgress()
        )

    def read(self) -> DataFrame:
        """Read the current version of the table, preserving the column order it was written with."""
        return self._scan(self._required())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: StreamProgress | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored result. `df` may be derived from this table.

        `check` validates the staged data before the commit and can raise to abort the write.
        """
        staged_path = self._stage(df, partition_by, progress)
        if check:
            check(self._scan(staged_path))
        self._settle_replacement()
        files.move_file(staged_path, self._replacement)
        self._retire(self.path)
        files.move_file(self._replacement, self.path)
        return self.read()

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: StreamProgress | None = None,
    ) -> None:
        """Append `df` to the table without rewriting existing data files."""
        if not self.exists:
            self.replace(df, partition_by, progress)
            return
        staged_path = self._stage(df, partition_by, progress)
        self._settle_replacement()
        files.move_file(staged_path, self._addition)
        self._finish_addition()

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_by: Sequence[str] = (),
        progress: StreamProgress | None = None,
    ) -> None:
        """Upsert `df` on `key_columns`. Unmatched existing rows are copied without a shuffle."""
        if self.exists:
            df = materialize(df)
            df = lookup(
                self.read(), df, key_columns, "left_anti", wide=True
            ).unionByName(df)
        self.replace(df, partition_by, progress)

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated appends."""
        partition_by = _read_commit(self._required()).partition_by
        self.replace(self.read().hint("rebalance", *partition_by), partition_by)

    def _stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        progress: StreamProgress | None,
    ) -> str:
        commit = _CommitMetadata(
            df.schema.jsonValue(), list(partition_by), progress or self.progress
        )
        folder = f"{self._staging}/{uuid.uuid4().hex}"
        df.write.save(
            folder,
            self._format,
            partitionBy=list(partition_by),
            **_FORMAT_OPTIONS[self._format],
        )
        files.write_file(
            f"{folder}/{_COMMIT_FILE}", json.dumps(asdict(commit)).encode(), folder
        )
        return folder

    def _scan(self, folder: str) -> DataFrame:
        schema = StructType.fromJson(_read_commit(folder).schema)
        return self._spark.read.load(
            folder, self._format, schema, **_FORMAT_OPTIONS[self._format]
        ).select(schema.names)

    def _current(self) -> str | None:
        """Finish any pending append and return the folder holding the current version, if there is one.

        This differs from `path` if `replace` was interrupted between its last two renames.
        """
        self._finish_addition()
        return next(
            (
                folder
                for folder in (self.path, self._replacement)
                if _is_committed(folder)
            ),
            None,
        )

    def _required(self) -> str:
        if folder := self._current():
            return folder
        raise FileNotFoundError(f"Nothing has been stored in {self.path}")

    def _settle_replacement(self) -> None:
        """Roll an interrupted `replace` forward if it already archived the old version; otherwise roll it back."""
        if self._current() == self._replacement:
            self._retire(self.path)
            files.move_file(self._replacement, self.path)
        self._retire(self._replacement)
        self._retire(self._addition)

    def _finish_addition(self) -> None:
        """Move a pending append into the table, commit file last. If interrupted, it resumes on the next access."""
        if _is_committed(self._addition):
            entries = files.list_folder(self._addition, recursive=True)
            part_files = [
                name
                for name, entry in entries.items()
                if entry.is_file and name != _COMMIT_FILE
            ]
            for name in (*part_files, _COMMIT_FILE):
                files.move_file(f"{self._addition}/{name}", f"{self.path}/{name}")

    def _retire(self, folder: str) -> None:
        if files.is_folder(folder):
            files.move_file(
                folder, f"{self._history}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
            )


class Warehouse:
    """The root folder for `tables`, `reports`, landed `archives` and the checkpoints of `streams`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.as_uri(folder)

    def table(self, name: str) -> StoredTable:
        """Return a handle to a Parquet table, which may not exist yet."""
        return StoredTable(self.spark, self.folder, f"tables/{name}")

    def report(self, name: str) -> StoredTable:
        """Return a handle to a CSV report. Each part file has a header, and file name order matches row order."""
        return StoredTable(self.spark, self.folder, f"reports/{name}", "csv")

    def archive_folder(self, name: str) -> str:
        """Return the path of the named archive folder."""
        return f"{self.folder}/archives/{name}"

    def stream_folder(self, name: str) -> str:
        """Return the path of the folder that stores a stream's offsets and state."""
        return f"{self.folder}/streams/{name}"

    def table_names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        names = {
            name
            for prefix in ("tables", "staging/tables")
            for name in files.list_folder(f"{self.folder}/{prefix}")
        }
        return sorted(name for name in names if self.table(name).exists)


def _is_committed(folder: str) -> bool:
    return files.is_file(f"{folder}/{_COMMIT_FILE}")


def _read_commit(folder: str) -> _CommitMetadata:
    return _CommitMetadata(**json.loads(files.read_file(f"{folder}/{_COMMIT_FILE}")))
