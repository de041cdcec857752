"""A plain partitioned directory at a fixed path, readable without this library.

New data is staged in the sibling directory ``<path>.work`` and then swapped in by renames. A
numbered swap plan is written first, so an interrupted swap can be resumed. Replaced data is moved
to ``<path>.work/retired``. It is deleted immediately if this writer created it; data from earlier
runs is left there for a retention job.
"""

import posixpath
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringtally.sources.files import Folder
from ringtally.sources.versioned import VersionedTable, partition_of


@dataclass(frozen=True)
class _SwapPlan:
    """The plan for one swap. If ``partitions`` is None, the staged data replaces the whole path."""

    number: int = 0
    staged: str | None = None
    partitions: list[str] | None = None
    vanished: list[str] = field(default_factory=list)
    source_folders: list[str] = field(default_factory=list)


class PublishedFolder:
    """A dataset at ``path`` containing exactly the current rows, one directory per partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        file_format: str = "parquet",
        write_options: dict[str, str] | None = None,
        read_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._write_options = write_options or {}
        self._read_options = read_options or {}
        parent, self._name = posixpath.split(self.path)
        self._parent = Folder(spark, parent or ".")
        self._work = f"{self._name}.work"

    def read(self) -> DataFrame:
        """Read the published rows directly from the path."""
        reader = self.spark.read.schema(self.schema).options(**self._read_options)
        return reader.load(self.path, self._file_format).select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with ``df``. Existing data remains until the write completes."""
        self._publish(df, None, [])

    def mirror(self, table: VersionedTable) -> None:
        """Publish the table's current rows, rewriting only the partitions that have changed."""
        published = self._latest_plan().source_folders
        current = table.current().folders
        changed_partitions = {
            partition_of(folder) for folder in set(published) ^ set(current)
        }
        if not set(published) & set(current):
            self._publish(table.read_folders(current), None, current)
        elif changed_partitions:
            self._publish(table.read(changed_partitions), changed_partitions, current)
        else:
            self.complete()

    def register(self, name: str) -> None:
        """Register the dataset as the catalog table ``name`` if needed, and sync its partitions."""
        location = self._parent.qualified(self._name)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        run_sql = partial(self.spark.sql, args={"name": name})
        run_sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING {self._file_format} PARTITIONED BY ({self._partition_by}) LOCATION '{escaped_location}'"
        )
        metadata = {
            row[0]: row[1]
            for row in run_sql("DESCRIBE EXTENDED IDENTIFIER(:name)").collect()
        }
        if (
            unquote(urlsplit(metadata.get("Location", "")).path)
            != urlsplit(location).path
        ):
            raise ValueError(f"the name {name} belongs to another table")
        run_sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")

    def complete(self) -> None:
        """Complete the latest swap if it is unfinished; otherwise do nothing."""
        plan = self._latest_plan()
        if plan.staged is None:
            return
        for partition_dir in [""] if plan.partitions is None else plan.partitions:
            if self._parent.contains(plan.staged + partition_dir):
                self._retire(plan, partition_dir)
                self._parent.move(
                    plan.staged + partition_dir, self._name + partition_dir
                )
        for partition_dir in plan.vanished:
            self._retire(plan, partition_dir)
        self._parent.discard(plan.staged)

    def retired_paths(self) -> list[str]:
        """Return the paths of replaced data from earlier runs, which is no longer read."""
        retired_dir = Folder(self.spark, self._parent / f"{self._work}/retired")
        return [retired_dir / name for name in retired_dir.names("*")]

    def _publish(
        self,
        df: DataFrame,
        changed_partitions: Collection[str | None] | None,
        source_folders: list[str],
    ) -> None:
        previous_plan = self._latest_plan()
        if not previous_plan.number and self._parent.names(f"{self._name}/*"):
            raise FileExistsError(
                f"{self.path} holds files that were not published there"
            )
        self.complete()
        staging_dir = self._parent.new_name(f"{self._work}/staged-")
        writer = df.hint("rebalance", self._partition_by).write.options(
            **self._write_options
        )
        writer.save(
            self._parent / staging_dir,
            self._file_format,
            partitionBy=self._partition_by,
        )

        partitions, removed = None, []
        if changed_partitions is not None:
            partitions = self._partitions_in(staging_dir)
            not_staged = set(self._partitions_in(self._name)) - set(partitions)
            removed = sorted(
                p for p in not_staged if partition_of(p) in changed_partitions
            )
        plan = _SwapPlan(
            previous_plan.number + 1, staging_dir, partitions, removed, source_folders
        )
        self._parent.create_json(self._file_of(plan), asdict(plan))
        self.complete()
        self._parent.discard(self._file_of(previous_plan))

    def _retire(self, plan: _SwapPlan, partition_dir: str) -> None:
        if self._parent.contains(self._name + partition_dir):
            retired_path = f"{self._work}/retired/{plan.number:08d}{partition_dir.replace('/', '-')}"
            self._parent.move(self._name + partition_dir, retired_path)
            self._parent.discard(retired_path)

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            name.removeprefix(folder) for name in self._parent.names(f"{folder}/*=*")
        ]

    def _latest_plan(self) -> _SwapPlan:
        latest = self._parent.last(f"{self._work}/*.json")
        return (
            _SwapPlan(**self._parent.read_json(f"{self._work}/{latest}"))
            if latest
            else _SwapPlan()
        )

    def _file_of(self, plan: _SwapPlan) -> str:
        return f"{self._work}/{plan.number:08d}.json"
