"""Versioned output tables with atomic writes.

A table is a directory of numbered versions, each a plain Parquet directory. A version is committed by its
``_SUCCESS`` marker, which is written last. Interrupted writes are therefore invisible, nothing is overwritten,
and in-flight queries keep reading the same version. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from rallynest.operators.ranking import first_per_key
from rallynest.session import run_concurrently
from rallynest.sources.files import Folder, escape_glob

SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_schema.json"
MERGE_FILE = "_merge.json"
VERSION_GLOB = "v" + "[0-9]" * 8 + "*"
VERSION_NAME = re.compile(
    r"v(?P<number>\d+)(?:-after(?P<after>\d+))?(?:-batch(?P<batch>\d+))?"
)


class StreamMismatchError(RuntimeError):
    """Raised when a stream resumes a table written by another stream, or with a different checkpoint."""


@dataclass(frozen=True)
class Version:
    """A single write: either a full snapshot or a delta on top of version ``after``.

    ``batch`` is the ID of the micro-batch that produced it.
    """

    number: int
    after: int | None = None
    batch: int | None = None

    @classmethod
    def parse(cls, name: str) -> Version:
        """Parse a directory name such as ``v00000003-after1-batch2``."""
        if not (match := VERSION_NAME.fullmatch(name.partition("/")[0])):
            raise ValueError(f"{name} is not the name of a table version")
        return cls(*(group and int(group) for group in match.groups()))

    @property
    def name(self) -> str:
        """The version's directory name."""
        suffixes = {"after": self.after, "batch": self.batch}
        return f"v{self.number:08d}" + "".join(
            f"-{key}{value}" for key, value in suffixes.items() if value is not None
        )


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same ``keys``, independent of batching. Without keys, all rows are kept.

    Either keeps the row with the highest value in the ``latest`` column, or aggregates ``sums`` and ``maxima``.
    """

    keys: Sequence[str] = ()
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()
    latest: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Deduplicate or aggregate to one row per key."""
        if not self.keys:
            return df
        if self.latest:
            return first_per_key(df, self.keys, [desc(self.latest)])
        agg_exprs = [F.sum(name).alias(name) for name in self.sums] + [
            F.max(name).alias(name) for name in self.maxima
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)


class VersionedFolder(Folder):
    """A directory of numbered versions, of which only committed ones are visible to readers."""

    def current(self) -> list[Version]:
        """Return the latest committed version and the versions it builds on, oldest first."""
        current = []
        for version in map(
            Version.parse, self.find(f"{VERSION_GLOB}/{SUCCESS_MARKER}")
        ):
            current = [
                *(older for older in current if older.number <= (version.after or 0)),
                version,
            ]
        return current

    def next_version(
        self, after: int | None = None, batch_id: int | None = None
    ) -> Version:
        """Return a new version numbered after all existing ones, committed or not."""
        version_names = self.find(VERSION_GLOB)
        return Version(
            Version.parse(version_names[-1]).number + 1 if version_names else 1,
            after,
            batch_id,
        )

    def finish(self, version: Version) -> None:
        """Commit a fully written version by creating its success marker."""
        self.create_file(f"{version.name}/{SUCCESS_MARKER}")

    def superseded(self) -> list[str]:
        """Return the version directories that no new reader will use, for a retention job to delete."""
        current = self.current()
        latest_number = current[-1].number if current else 0
        versions = map(Version.parse, self.find(VERSION_GLOB))
        return [
            f"{self.path}/{old.name}"
            for old in versions
            if old.number < latest_number and old not in current
        ]


class StoredTable:
    """A table that is replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folder.current())

    def read(self) -> DataFrame:
        """Read the table as of the latest commit, merging any deltas with their stored merge rule."""
        versions = self.folder.current()
        df = self._read(versions)
        return (
            MergeRule(**self._merge_note(versions[-1])["rule"]).apply(df)
            if len(versions) > 1
            else df
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table with ``df`` and read it back. ``df`` may be derived from the table itself."""
        version = self.folder.next_version()
        self._write(df, version, partition_by)
        self.folder.finish(version)
        return self._read([version])

    def _merge_note(self, version: Version) -> dict:
        return json.loads(self.folder.read_file(f"{version.name}/{MERGE_FILE}"))

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"no finished table at {self.folder.path}")
        schema = StructType.fromJson(
            json.loads(self.folder.read_file(f"{versions[-1].name}/{SCHEMA_FILE}"))
        )
        return _read_folders(
            self.spark,
            [f"{self.folder.path}/{version.name}" for version in versions],
            schema,
        )

    def _write(
        self, df: DataFrame, version: Version, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a version and its schema, which cannot be fully inferred for a partitioned or empty table."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(
            f"{self.folder.path}/{version.name}", partitionBy=list(partition_by) or None
        )
        self.folder.create_file(f"{version.name}/{SCHEMA_FILE}", df.schema.json())


class MergedTable(StoredTable):
    """A merge-on-read table that a single stream updates without a full rewrite per micro-batch.

    Changes are stored as deltas. When there are too many, the smaller ones are compacted into one. The table is
    rewritten only once the deltas reach the size of the base, so each row is copied a logarithmic number of times.
    """

    MOST_ADDITIONS = 20

    def __init__(self, spark: SparkSession, path: str, rule: MergeRule):
        super().__init__(spark, path)
        self.rule = rule
        self._own_versions: set[Version] = set()

    def holds_batch(self, stream_id: str, batch_id: int) -> bool:
        """Return whether this batch or a later one is already merged. Raise if another stream wrote the table."""
        latest = self.folder.current()[-1:]
        if not latest or latest[0].batch is None:
            return False
        if (owner_id := self._merge_note(latest[0])["stream"]) != stream_id:
            raise StreamMismatchError(
                f"{self.folder.path} holds the batches of stream {owner_id}, not of {stream_id}; "
                "restore that stream's checkpoint or choose a new output folder"
            )
        return latest[0].batch >= batch_id

    def merge(self, changes: DataFrame, stream_id: str, batch_id: int) -> None:
        """Commit a micro-batch along with its stream and batch IDs. ``changes`` must have the table's columns."""
        current = self.folder.current()
        retained = current[
            : self._versions_to_keep(
                [self.folder.size(version.name) for version in current]
            )
        ]
        to_compact = current[len(retained) :]
        version = self.folder.next_version(
            retained[-1].number if retained else None, batch_id
        )
        self._write(
            self.rule.apply(
                self._read(to_compact).unionByName(changes) if to_compact else changes
            ),
            version,
        )
        metadata = {"rule": asdict(self.rule), "stream": stream_id}
        self.folder.create_file(f"{version.name}/{MERGE_FILE}", json.dumps(metadata))
        self.folder.finish(version)

        # Delete this writer's superseded versions so a long-running stream does not accumulate copies of the table.
        # Keep the versions that were just replaced, since a reader may still be using them.
        for stale_version in self._own_versions - set(current) if to_compact else ():
            self.folder.remove(stale_version.name)
            self._own_versions.remove(stale_version)
        self._own_versions.add(version)

    def _versions_to_keep(self, sizes: Sequence[int]) -> int:
        """Return how many of the oldest versions to exclude from compaction, given each version's size."""
        if not sizes or sum(sizes[1:]) >= sizes[0]:
            return 0
        if len(sizes) <= self.MOST_ADDITIONS:
            return len(sizes)
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 1,
        )


class YearlyTable:
    """A table partitioned by year, where each partition is a `StoredTable` that is replaced independently."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.column = column
        self.schema = StructType.fromDDL(schema)

    def years(self) -> list[int]:
        """Return the years that have a committed version."""
        return sorted(self._newest())

    def read(self, year: int | None = None) -> DataFrame:
        """Read the whole table, or scan only the partition for ``year`` if given."""
        paths = [
            path
            for partition_year, path in self._newest().items()
            if year in (None, partition_year)
        ]
        return _read_folders(
            self.spark, paths, self.schema, self.folder.path if paths else None
        )

    def replace(self, df: DataFrame, years: Iterable[int] | None = None) -> None:
        """Replace the given year partitions (default: all) in one pass over ``df``. Years with no rows are emptied."""
        if years is not None:
            years = set(years)
            df = df.filter(col(self.column).isin(years))
        staging = Folder(
            self.spark, f"{self.folder.make_temporary(f'_staging-{uuid4().hex}')}/rows"
        )
        df.select(*self.schema.names).write.partitionBy(self.column).parquet(
            staging.path
        )
        staged_paths = {
            self._year(name): f"{staging.path}/{name}"
            for name in staging.find(f"{self.column}=*")
        }
        for year in sorted({*staged_paths, *self.years()} if years is None else years):
            target = VersionedFolder(
                self.spark, f"{self.folder.path}/{self.column}={year}"
            )
            version = target.next_version()
            if year in staged_paths:
                target.move_in(staged_paths[year], version.name)
            target.finish(version)

    def _newest(self) -> dict[int, str]:
        markers = self.folder.find(f"{self.column}=*/{VERSION_GLOB}/{SUCCESS_MARKER}")
        return {
            self._year(
                marker
            ): f"{self.folder.path}/{marker.removesuffix(SUCCESS_MARKER)}"
            for marker in markers
        }

    @staticmethod
    def _year(relative_path: str) -> int:
        return int(relative_path.split("/")[0].split("=")[1])


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Replace several tables under one directory concurrently, and read them back.

    Pass a table as a callable if building it triggers Spark jobs, so those jobs overlap with the other writes.
    """

    def write_table(name: str) -> DataFrame:
        table = tables[name]
        return StoredTable(spark, f"{output_dir}/{name}").replace(
            table() if callable(table) else table
        )

    return dict(
        zip(
            tables,
            run_concurrently(spark, (partial(write_table, name) for name in tables)),
        )
    )


def _read_folders(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType,
    base_path: str | None = None,
) -> DataFrame:
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    return (
        reader.schema(schema).parquet(*map(escape_glob, paths)).to(schema.toNullable())
    )
