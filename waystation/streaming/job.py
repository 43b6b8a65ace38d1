"""Base classes and helpers for streaming jobs: file source, checkpoints and exactly-once writes."""

from __future__ import annotations

import warnings
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waystation.schemas import TableSchema
from waystation.session import defaults
from waystation.sources.parted import TableUpsert, PartitionedTables
from waystation.sources.scratch import Materializer, workspace

# Use RocksDB because most jobs keep every key in state, which would outgrow the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, schema: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``source`` as a stream with the given DDL schema."""
    # By default Spark ignores files that are a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer for Spark's built-in Parquet sink, which is exactly-once for its readers."""
    return df.writeStream.format("parquet").option("path", path)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query. With ``every=None``, process the existing files and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaults(spark, _ROCKSDB_STATE_CONF | shuffle_conf):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_query_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and warn if the watermark dropped any late rows."""
    query.awaitTermination()
    operators = (
        state for progress in query.recentProgress for state in progress.stateOperators
    )
    if n_dropped := sum(state.numRowsDroppedByWatermark for state in operators):
        warnings.warn(
            f"{n_dropped} rows were delivered out of order and dropped", stacklevel=3
        )


class StreamingJob(ABC):
    """Streams Parquet files with the schema ``layout`` and updates the tables under ``root``."""

    layout: ClassVar[TableSchema]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed batch."""

    def start(
        self,
        source: str,
        files_per_batch: int | None = None,
        every: str | None = "1 minute",
    ) -> StreamingQuery:
        """Start streaming from ``source``. With ``every=None``, stop after the existing files."""
        stream_df = read_parquet_stream(
            self.spark, self.layout.ddl, source, files_per_batch
        )
        return start_query(
            self.spark, self.writer(stream_df), f"{self.root}/_checkpoint", every
        )

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the `result`."""
        await_query_termination(self.start(source, files_per_batch, every=None))
        return self.result()


class UpsertingJob(StreamingJob):
    """A job that upserts its output. Each micro-batch commits one version of its `tables`."""

    def __init__(self, spark: SparkSession, root: str, **partition_exprs: str):
        super().__init__(spark, root)
        self.tables = PartitionedTables(spark, root, partition_exprs)

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Build the update-mode streaming plan, which emits each batch's new or changed rows."""

    @abstractmethod
    def changes(
        self, batch_df: DataFrame, materializer: Materializer
    ) -> Mapping[str, TableUpsert]:
        """Return each table's upsert for a batch of `updates`. ``materializer`` is batch-scoped."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as materializer:
            # Materialize the batch so it is computed once and its joins adapt to size and skew.
            batch_df = materializer(batch_df)
            # Skip a batch committed just before a restart; its replay only updates Spark's state.
            if batch_id >= self.tables.n_versions():
                self.tables.upsert(self.changes(batch_df, materializer))
