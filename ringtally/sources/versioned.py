"""Atomic updates of a partitioned table.

Overwriting files in place loses rows if a job fails midway, and cannot empty a partition. Instead,
Spark writes every change to a new folder, and a small JSON manifest then lists the folders that
make up the table::

    <path>/data/write=<id>/call_date=2024-03-18/part-*.parquet
    <path>/versions/00000007.json

Until the manifest exists, readers see the previous version. It also stores the job's progress
markers, so data and progress stay consistent after a crash. A table supports one writer at a time.

A writer deletes its own folders and manifests once no retained version needs them, so a running
stream or refresh cycle uses bounded storage. Files from earlier runs are listed but never deleted.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringtally.sources.files import Folder

# A partition value or its string form. Returned values are strings, or None for null.
Partition = date | int | str | None

KEEP_VERSIONS = 3
# A partition is compacted once appends have spread it over more than this many folders.
_MAX_FOLDERS = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job committed a version after this job read its base version."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the empty table before any write.

    ``row_count`` is None if it would have required an extra count that no caller requested.
    """

    number: int = 0
    columns: list[str] = field(default_factory=list)
    row_count: int | None = 0
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult:
    """The output folders and metrics of a single write."""

    folders: list[str]
    row_count: int
    totals: dict[str, int]

    @property
    def partitions(self) -> set[str | None]:
        """The partitions that received rows."""
        return {partition_of(folder) for folder in self.folders}


def latest_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version at ``path``, without validating its columns."""
    versions_dir = Folder(spark, f"{path}/versions")
    latest_manifest = versions_dir.last("*.json")
    return (
        Version(**versions_dir.read_json(latest_manifest))
        if latest_manifest
        else Version()
    )


class VersionedTable:
    """A table with a declared schema and atomic commits.

    A snapshot stays readable until ``keep_versions`` newer versions are committed. Files are sorted
    by ``sort_by``, so that filters on that column can skip most of them using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
        keep_versions: int = KEEP_VERSIONS,
    ):
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition_by = partition_by
        self._partitioning = [partition_by] if partition_by else []
        self._sort_by = sort_by
        self._keep_versions = keep_versions
        self._kept: list[Version] = []
        self._own_folders: set[str] = set()
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def current(self) -> Version:
        """Return the latest committed version, raising if its columns do not match the schema."""
        version = latest_version(self.spark, self.path)
        if version.number and (
            mismatched_cols := set(version.columns) ^ set(self.schema.names)
        ):
            raise ValueError(
                f"{self.path} was written in another layout: {sorted(mismatched_cols)}"
            )
        return version

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only their folders are listed."""
        return self.read_folders(
            _filter_folders_by_partition(self.current().folders, partitions)
        )

    def count(self) -> int:
        """Return the current row count."""
        recorded_count = self.current().row_count
        return self.read().count() if recorded_count is None else recorded_count

    def paths(self) -> list[str]:
        """Return the current version's data paths, for tools that read the files directly."""
        return [self._data / folder for folder in self.current().folders]

    def superseded_paths(self, keep_versions: int = 1) -> list[str]:
        """Return the data paths not referenced by the latest ``keep_versions`` versions.

        Paths from earlier runs are left for a retention job to delete while no writer is running.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        pattern = "write=*/*=*" if self._partitioning else "write=*"
        manifests = self._versions.names("*.json")[-keep_versions:]
        in_use = {
            folder
            for name in manifests
            for folder in self._versions.read_json(name)["folders"]
        }
        return [
            self._data / name
            for name in self._data.names(pattern)
            if name not in in_use
        ]

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``. An empty DataFrame truncates the table."""
        with self.revise() as revision:
            revision.clear()
            return revision.add(df)

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df`` to the table."""
        with self.revise() as revision:
            return revision.add(df)

    def compact(self, partitions: Iterable[Partition] | None = None) -> None:
        """Compact the small files left by appends in the given partitions (all by default)."""
        with self.revise() as revision:
            revision.retain(partitions, lambda df: df)

    @contextmanager
    def revise(self) -> Iterator["Revision"]:
        """Stage changes and commit them atomically, unless the block raises or changes nothing.

        A new table gets its first version even if empty, so that other jobs can find it.
        """
        base = self.current()
        revision = Revision(self, base)
        yield revision
        if base.number and (revision.folders, revision.progress) == (
            base.folders,
            base.progress,
        ):
            return
        revision.compact_crowded()
        new_version = Version(
            number=base.number + 1,
            columns=self.schema.names,
            row_count=revision.row_count if revision.is_counted else None,
            folders=revision.folders,
            progress=revision.progress,
        )
        try:
            if self.current().number != base.number:
                raise FileExistsError(self._versions / _file_of(new_version))
            self._versions.create_json(_file_of(new_version), asdict(new_version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was published by another job"
            ) from error
        self._remember(base)
        self.free(self._keep_versions)

    def free(self, keep_versions: int) -> None:
        """Delete this writer's files that its last ``keep_versions`` versions do not reference."""
        self._remember(self.current())
        for version in self._kept[:-keep_versions]:
            self._versions.discard(_file_of(version))
        self._kept = self._kept[-keep_versions:]
        live_folders = {folder for version in self._kept for folder in version.folders}
        live_write_ids = {_get_write_id(folder) for folder in live_folders}
        stale_folders = self._own_folders - live_folders
        for name in {
            f if _get_write_id(f) in live_write_ids else _get_write_id(f)
            for f in stale_folders
        }:
            self._data.discard(name)
        self._own_folders -= stale_folders

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders, whether or not they are committed."""
        if not folders:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        paths = (self._data / folder for folder in folders)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def write_folders(self, df: DataFrame, totals: Sequence[str] = ()) -> WriteResult:
        """Write ``df`` to new folders without committing them.

        Columns are matched by name, and missing ones are filled with null. The columns in
        ``totals`` are summed during the write and need not be in the table schema. Metrics are
        collected in the write stage, where Spark ignores duplicate task attempts, so they stay
        exact after a retry.
        """
        unknown_cols = set(df.columns) - set(self.schema.names) - set(totals)
        if unknown_cols:
            raise ValueError(f"the table has no columns {sorted(unknown_cols)}")
        # Starting from the table's own session also enables AQE for streaming micro-batches.
        aligned_df = self._no_rows().unionByName(df, allowMissingColumns=True)
        write_id = self._data.new_name("write=w")
        observation = Observation()
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        output_df = (
            aligned_df.hint("rebalance", *self._partitioning)
            .observe(
                observation,
                F.count("*").alias("_rows"),
                *(F.sum(c).alias(c) for c in totals),
            )
            .to(self.schema)
        )
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(
                *self._partitioning, self._sort_by
            )
        output_df.write.parquet(self._data / write_id, partitionBy=self._partitioning)
        metrics = {name: value or 0 for name, value in observation.get.items()}
        row_count = metrics.pop("_rows")
        if not row_count:
            self._data.discard(write_id)
            return WriteResult([], 0, metrics)
        folders = (
            self._data.names(f"{write_id}/*=*") if self._partitioning else [write_id]
        )
        self._own_folders.update(folders)
        return WriteResult(folders, row_count, metrics)

    def _remember(self, version: Version) -> None:
        if version not in self._kept:
            self._kept.append(version)

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class Revision:
    """An open transaction that builds the next version of a table.

    ``progress`` starts as a copy of the table's progress markers and is committed with the data.
    "Stored" rows are rows of the base version that this revision has not dropped.
    """

    def __init__(self, table: VersionedTable, base: Version):
        self.schema = table.schema
        self.progress = dict(base.progress)
        self.rows_inserted = 0
        self._table = table
        self._base = base
        self._stored = list(base.folders)
        self._written: list[str] = []
        # Rows in removed folders are counted lazily, only when a row count is requested.
        self._uncounted: list[str] = []
        self._rows_deleted = 0

    @property
    def folders(self) -> list[str]:
        """The data folders of the next version."""
        return self._stored + self._written

    @property
    def is_counted(self) -> bool:
        """Whether :attr:`row_count` is known without scanning any data."""
        return self._base.row_count is not None and not self._uncounted

    @property
    def rows_deleted(self) -> int:
        """The number of rows deleted from the base version."""
        self._rows_deleted += self._count(self._uncounted)
        self._uncounted = []
        return self._rows_deleted

    @property
    def row_count(self) -> int:
        """The row count of the next version."""
        if self._base.row_count is None:
            self._base = replace(self._base, row_count=self._count(self._base.folders))
        return self._base.row_count - self.rows_deleted + self.rows_inserted

    def partitions_from(self, start_date: date | str) -> set[str]:
        """Return the date partitions on or after ``start_date`` that contain stored rows."""
        dates = {partition_of(folder) for folder in self._stored}
        return {day for day in dates if day and day >= str(start_date)}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table including uncommitted changes, optionally limited to ``partitions``."""
        return self._table.read_folders(
            _filter_folders_by_partition(self.folders, partitions)
        )

    def add(self, df: DataFrame, totals: Sequence[str] = ()) -> WriteResult:
        """Write ``df`` and add it to this revision; see :meth:`VersionedTable.write_folders`."""
        result = self._table.write_folders(df, totals)
        self._written += result.folders
        self.rows_inserted += result.row_count
        return result

    def read_back(self, write_result: WriteResult) -> DataFrame:
        """Read rows added by this revision from their files, to avoid recomputing them."""
        return self._table.read_folders(write_result.folders)

    def retain(
        self,
        partitions: Iterable[Partition] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the stored rows of ``partitions`` (all if None) with ``transform`` of them."""
        if folders := self._take_out(partitions):
            result = self._table.write_folders(
                transform(self._table.read_folders(folders))
            )
            self._written += result.folders
            self._rows_deleted -= result.row_count

    def drop(self, partitions: Iterable[Partition] | None) -> DataFrame:
        """Drop the stored rows of ``partitions`` (all if None) and return them."""
        return self._table.read_folders(self._take_out(partitions))

    def clear(self) -> None:
        """Truncate the table and reset its progress markers."""
        self._stored, self._written, self.progress = [], [], {}
        self._uncounted = (
            list(self._base.folders) if self._base.row_count is None else []
        )
        self._rows_deleted, self.rows_inserted = self._base.row_count or 0, 0

    def compact_crowded(self) -> None:
        """Compact each partition that spans more than ``_MAX_FOLDERS`` folders into one folder."""
        counts = Counter(map(partition_of, self.folders))
        if fragmented := _filter_folders_by_partition(
            self.folders, [p for p in counts if counts[p] > _MAX_FOLDERS]
        ):
            compacted = self._table.write_folders(
                self._table.read_folders(fragmented)
            ).folders
            self._stored = [
                folder for folder in self._stored if folder not in fragmented
            ]
            self._written = [
                folder for folder in self._written if folder not in fragmented
            ] + compacted

    def _take_out(self, partitions: Iterable[Partition] | None) -> list[str]:
        removed = set(_filter_folders_by_partition(self._stored, partitions))
        self._stored = [folder for folder in self._stored if folder not in removed]
        self._uncounted += removed
        return sorted(removed)

    def _count(self, folders: list[str]) -> int:
        return self._table.read_folders(folders).count() if folders else 0


def _file_of(version: Version) -> str:
    return f"{version.number:08d}.json"


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def partition_of(folder: str) -> str | None:
    """Return a folder's partition value, or None for a null partition or unpartitioned table."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value


def _filter_folders_by_partition(
    folders: list[str], partitions: Iterable[Partition] | None
) -> list[str]:
    if partitions is None:
        return folders
    partition_values = {None if value is None else str(value) for value in partitions}
    return [folder for folder in folders if partition_of(folder) in partition_values]
