"""Job output folders with atomic multi-table commits.

Each write goes to a new Parquet directory, ``<output>/<table>/<version>``. A JSON manifest in
``<output>/_releases`` lists the current directories, and a release is published by renaming its manifest
into place. A job can therefore validate its output before readers see it, a failed job leaves the last release
intact, and published files are never overwritten or deleted. Only one job may write to a folder at a time.

A folder exposed as a database maintains one catalog view per table, pointing at the current release.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.concurrency import map_concurrently
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import new_scratch_path, temporary
from shelfcast.sources.stored import StoredTable, write_bucketed
from shelfcast.sources.table_files import TableFiles
from shelfcast.sources.views import point_views

log = logging.getLogger(__name__)

BY_MONTH = "trunc(date, 'month')"
BY_WEEK = "trunc(date, 'week')"
BY_DAY = "date"

_WHOLE_TABLE = "all"
_DATABASE = "_database"
_GIB = 1024**3


def choose_date_partitioning(table_bytes: int) -> str:
    """Choose finer partitions for larger tables, to limit what a correction rewrites while avoiding small files."""
    if table_bytes < 10 * _GIB:
        return BY_MONTH
    return BY_WEEK if table_bytes < 100 * _GIB else BY_DAY


@dataclass(frozen=True)
class _ReleaseEntry:
    """One table's entry in a release manifest. ``folders`` maps partitions to relative paths."""

    schema: dict
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    made_from: str | None = None
    buckets: int | None = None

    def folders_of(self, partitions: Iterable[str] | None) -> list[str]:
        selected = (
            self.folders
            if partitions is None
            else self.folders.keys() & set(partitions)
        )
        return [self.folders[partition] for partition in sorted(selected)]


class OutputFolder:
    """Named tables under one folder. This instance sees its writes immediately; others see them once published."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._root = Location(spark, path or new_scratch_path(spark, "output"))
        self.path = self._root.path
        releases = [
            name
            for name in (self._root / "_releases").names()
            if name.endswith(".json")
        ]
        self._release_number = (
            int(releases[-1].removesuffix(".json")) if releases else 0
        )
        manifest = (
            json.loads((self._root / f"_releases/{releases[-1]}").read_text())
            if releases
            else {}
        )
        self.database: str | None = manifest.pop(_DATABASE, None)
        self._published = {
            name: _ReleaseEntry(**entry) for name, entry in manifest.items()
        }
        self._tables = dict(self._published)
        self._unpublished: list[Location] = []
        self._scratch = ExitStack()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def locations(
        self, name: str, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return a table's current Parquet directories, optionally limited to the given partitions."""
        return [
            f"{self.path}/{folder}"
            for folder in self._entry(name).folders_of(partitions)
        ]

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._stored(self._entry(name), partitions).read()

    def files(self, name: str) -> TableFiles:
        return TableFiles.parquet(
            self.spark,
            self.locations(name),
            StructType.fromJson(self._entry(name).schema),
        )

    def read_days(self, name: str, first: date, last: date) -> DataFrame:
        """Read the rows with a ``date`` from ``first`` to ``last`` inclusive, pruning partitions where possible."""
        partitions = None
        if self._entry(name).partition_by in (BY_MONTH, BY_WEEK, BY_DAY):
            start_dates = self.partitions(name)
            lower_bound = max(
                (start for start in start_dates if start <= first.isoformat()),
                default="",
            )
            partitions = [
                start
                for start in start_dates
                if lower_bound <= start <= last.isoformat()
            ]
        return self.read(name, partitions).where(F.col("date").between(first, last))

    def scratch(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that is deleted when the current ``release`` block exits."""
        return self._scratch.enter_context(temporary(rows))

    def declare(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if missing. ``partition_by`` is a SQL expression giving a non-null date or integer."""
        self._tables.setdefault(name, _ReleaseEntry(schema.jsonValue(), partition_by))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
        buckets: int | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files.

        Rebalancing coalesces small partitions into few files and splits large ones across many tasks. A table
        with few partitions can skip that shuffle. Alternatively, set ``buckets`` to bucket a daily table by
        series, sorted by series and date, so that per-series operations on the stored table need no shuffle.
        """
        entry = _ReleaseEntry(rows.schema.jsonValue(), partition_by, buckets=buckets)
        self._tables[name] = replace(
            entry, folders=self._store(name, rows, entry, rebalance)
        )
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def partitions_of(self, name: str, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows`` for the partitioned table ``name``."""
        labels_df = rows.select(
            _partition_label(self._entry(name).partition_by)
        ).distinct()
        return sorted(label for (label,) in labels_df.collect())

    def partitions(self, name: str) -> list[str]:
        return sorted(self._entry(name).folders)

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the other partitions untouched."""
        entry = self._entry(name)
        target_partitions = set(partitions)
        written = self._store(
            name, rows.to(StructType.fromJson(entry.schema).toNullable()), entry
        )
        if unexpected := written.keys() - target_partitions:
            raise ValueError(
                f"rows for {name} fall outside the partitions being replaced: {sorted(unexpected)}"
            )
        unchanged = {
            partition: folder
            for partition, folder in entry.folders.items()
            if partition not in target_partitions
        }
        self._tables[name] = replace(entry, folders=unchanged | written)

    def merge(
        self, name: str, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``batch_df`` by applying ``merge_fn`` to their existing rows."""
        if partitions := self.partitions_of(name, batch_df):
            self.replace_partitions(
                name, merge_fn(self.read(name, partitions)), partitions
            )

    @contextmanager
    def release(self) -> Iterator["OutputFolder"]:
        """Publish all writes in the block atomically, or roll them back if the block raises."""
        try:
            yield self
        except BaseException:
            self.discard()
            raise
        finally:
            self._scratch.close()
        if self._tables != self._published:
            self._publish()
        if self.database:
            self._point_views(self.database)

    def expose(self, database: str) -> None:
        """Register each published table as the view ``<database>.<table>``, refreshed on every later release.

        The database is saved in the manifest, so any job that publishes to this folder updates the views. They
        last as long as the session's catalog; with a metastore, other applications can query them too.
        """
        if self._tables != self._published:
            raise RuntimeError(
                "publish or discard the pending writes before exposing the folder"
            )
        self._point_views(database)
        if database != self.database:
            self.database = database
            self._publish()

    def discard(self) -> None:
        """Roll back the writes since the last release. Their files are deleted when the application exits."""
        self._tables = dict(self._published)
        while self._unpublished:
            self._unpublished.pop().remove_at_exit()

    def made_from(self, name: str) -> str | None:
        """Return a table's input fingerprint if ``stage`` wrote its current version, otherwise None."""
        return self._tables[name].made_from if name in self else None

    def stage(
        self,
        names: Sequence[str],
        made_from: str,
        build_fn: Callable[[], object],
        rebuild: bool = False,
    ) -> None:
        """Run ``build_fn``, which writes the named tables, as a restartable step with its own release.

        ``made_from`` is a fingerprint of the inputs and settings. The step is skipped if all of the named
        tables were published with the same fingerprint, unless ``rebuild`` is set.
        """
        with self.release():
            if not rebuild and all(self.made_from(name) == made_from for name in names):
                log.info("keeping %s from an earlier run", ", ".join(names))
                return
            build_fn()
            for name in names:
                self._tables[name] = replace(self._entry(name), made_from=made_from)

    def superseded(self) -> list[str]:
        """List directories the current release no longer references. Expire them only while no job is running."""
        unused = []
        for name, entry in self._published.items():
            in_use = set(entry.folders.values())
            for version in (
                f"{name}/{version}" for version in (self._root / name).names()
            ):
                if any(folder.startswith(f"{version}/") for folder in in_use):
                    unused += set(self._partition_folders(version).values()) - in_use
                elif version not in in_use:
                    unused.append(version)
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _entry(self, name: str) -> _ReleaseEntry:
        if name not in self._tables:
            raise FileNotFoundError(
                f"{self.path} has no table {name!r}; it has {self.names}"
            )
        return self._tables[name]

    def _stored(
        self, entry: _ReleaseEntry, partitions: Iterable[str] | None = None
    ) -> StoredTable:
        root = self._root.address
        folders = [f"{root}/{folder}" for folder in entry.folders_of(partitions)]
        return StoredTable(
            self.spark, folders, StructType.fromJson(entry.schema), entry.buckets
        )

    def _point_views(self, database: str) -> None:
        point_views(
            self.spark,
            database,
            {name: self._stored(entry) for name, entry in self._published.items()},
        )

    def _store(
        self, name: str, rows: DataFrame, entry: _ReleaseEntry, rebalance: bool = True
    ) -> dict[str, str]:
        version = f"{name}/{self._release_number + 1:08d}-{uuid.uuid4().hex[:12]}"
        target = self._root / version
        self._unpublished.append(target)
        partition_columns = ["part"] if entry.partition_by else []
        if partition_columns:
            rows = rows.withColumn("part", _partition_label(entry.partition_by))
        if entry.buckets:
            write_bucketed(rows, target.address, entry.buckets, partition_columns)
        else:
            output_df = (
                rows.hint("rebalance", *partition_columns)
                if partition_columns and rebalance
                else rows
            )
            output_df.write.parquet(target.path, partitionBy=partition_columns or None)
        return (
            self._partition_folders(version)
            if partition_columns
            else {_WHOLE_TABLE: version}
        )

    def _partition_folders(self, version: str) -> dict[str, str]:
        names = [
            name for name in (self._root / version).names() if name.startswith("part=")
        ]
        return {name.removeprefix("part="): f"{version}/{name}" for name in names}

    def _publish(self) -> None:
        draft = self._root / f"_releases/{uuid.uuid4().hex}.draft"
        manifest = {name: asdict(entry) for name, entry in self._tables.items()} | {
            _DATABASE: self.database
        }
        draft.create(json.dumps(manifest, sort_keys=True))
        draft.rename(self._root / f"_releases/{self._release_number + 1:08d}.json")
        self._release_number += 1
        self._published, self._unpublished = dict(self._tables), []
        log.info("published release %d of %s", self._release_number, self.path)


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` if ``path`` is a job output folder, otherwise read ``path`` as plain Parquet."""
    folder = OutputFolder(spark, path)
    return folder.read(name) if folder.names else spark.read.parquet(path)


def _partition_label(partition_by: str) -> Column:
    return F.expr(partition_by).cast("string")
