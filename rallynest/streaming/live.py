"""Streaming file sources and the tables that are incrementally updated from them."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rallynest.session import create_literal_df
from rallynest.sources.csv_files import CSV_OPTIONS, group_files_by_header, read_csv
from rallynest.sources.files import Folder, escape_glob
from rallynest.sources.schemas import TableSpec, require_columns
from rallynest.sources.scratch import frees_scratch, materialize_if_needed
from rallynest.sources.store import MergedTable, MergeRule
from rallynest.sources.tables import is_csv, find_table_path

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
BATCH_PROPERTY = "streaming.sql.batchId"

# State is never evicted, so use RocksDB to keep it off the JVM heap.
STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files or CSV files with headers. Files must be complete when moved in.

    ``files_per_batch`` limits the number of files per micro-batch. Set ``multiline`` to False if every CSV record is
    one line, so that files can be split across tasks. `merge_feed` reads each CSV file using its own header, whereas
    `stream` requires the same header in all files: ``columns``, or all declared columns by default.
    """

    path: str
    format: str = "parquet"
    files_per_batch: int = 10_000
    multiline: bool = True
    columns: tuple[str, ...] = ()

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, spec: TableSpec) -> Feed:
        """Create a feed for the table's file or directory, looked up by its standard name in ``data_dir``."""
        path = find_table_path(spark, data_dir, spec)
        if not is_csv(spark, path):
            return cls(path)
        return cls(
            path, "csv", columns=next(iter(group_files_by_header(spark, path)), ())
        )

    def stream(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Return a streaming DataFrame with the declared schema. Missing optional columns are null."""
        if self.format != "csv":
            return self._open(spark, self.format, spec.ddl)
        header = self.columns or spec.types
        require_columns(header, spec.required, f"columns of the feed {self.path}")
        strict_options = {
            "multiLine": self.multiline,
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        return spec.complete(
            self._open(
                spark, "csv", spec.layout(header), **CSV_OPTIONS, **strict_options
            )
        )

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with only the ``path`` of each non-empty file."""
        return (
            self._open(spark, "binaryFile", FILE_LISTING_SCHEMA)
            .filter("length > 0")
            .select("path")
        )

    def _open(
        self, spark: SparkSession, source: str, schema: str, **options: object
    ) -> DataFrame:
        """Open a file stream that includes all files, even those that arrive with an old modification time."""
        path = self.path
        if Folder(spark, path).is_file():
            # File streams require a directory or a glob, so build a glob that matches only this file.
            path = f"{escape_glob(path[:-1])}[{path[-1]}]"
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.load(path, source, schema, **options)


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a ``read`` callable that returns its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query, and return the table."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: object) -> StreamingQuery:
        """Start the query, defaulting to RocksDB state. The query retains the settings after they are unset here."""
        missing_keys = ROCKSDB_STATE_SETTINGS.keys() - self.spark.conf.getAll.keys()
        try:
            for key in missing_keys:
                self.spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
            return self.writer.trigger(**trigger).start()
        finally:
            for key in missing_keys:
                self.spark.conf.unset(key)


def open_merged_table(
    spark: SparkSession, output_dir: str, rule: MergeRule
) -> MergedTable:
    """Open the `MergedTable` that backs a live table."""
    return MergedTable(spark, f"{output_dir}/rows", rule)


def merge_feed(
    spark: SparkSession,
    feed: Feed,
    spec: TableSpec,
    output_dir: str,
    rule: MergeRule = MergeRule(),
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Apply ``prepare`` to each micro-batch of a feed and merge the result into a table. The default rule appends.

    ``prepare`` receives a static DataFrame, so its joins can detect hot keys per batch.
    """
    if feed.format != "csv":
        return merge_batches(
            feed.stream(spark, spec), output_dir, rule, lambda df, _: prepare(df)
        )

    def prepare_files(files_df: DataFrame, _: int) -> DataFrame:
        paths = [escape_glob(file.path) for file in files_df.collect()]
        df = (
            read_csv(spark, paths, spec, feed.multiline)
            if paths
            else create_literal_df(spark, [], spec.ddl)
        )
        return prepare(materialize_if_needed(spec.complete(df)))

    return merge_batches(feed.arrivals(spark), output_dir, rule, prepare_files)


def merge_batches(
    stream_df: DataFrame,
    output_dir: str,
    rule: MergeRule,
    prepare: Callable[[DataFrame, int], DataFrame] = lambda df, batch_id: df,
) -> LiveTable:
    """Apply ``prepare`` to each micro-batch of a stream and merge the result into a table.

    For aggregations, a batch contains only the updated rows. The table stores the query id and batch id with the data,
    so replaying a batch after a restart is idempotent. A query with a new checkpoint is rejected because its batch ids
    restart from zero.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{output_dir}/checkpoint"
    table = open_merged_table(spark, output_dir, rule)

    @frees_scratch
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(Folder(spark, checkpoint_dir).read_file("metadata"))["id"]
        if table.holds_batch(query_id, batch_id):
            # The batch is already merged, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(prepare(batch_df, batch_id), query_id, batch_id)

    def read_output() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else rule.apply(prepare(spark.createDataFrame([], stream_df.schema), 0))
        )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return LiveTable(spark, writer.foreachBatch(merge_batch), read_output)


def current_batch_id() -> Column:
    """Return the id of the micro-batch in which each row is read. The id is stable across replays."""

    def get_batch_id(values: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty(BATCH_PROPERTY)), len(values)
        )

    return arrow_udf(get_batch_id, "bigint")(lit(True))
