"""Run streaming queries with checkpointing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from terroir.sources.versioned import VersionedTable

# State is never evicted, so store it on disk in RocksDB and checkpoint only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query: resume from `checkpoint` and stop once all available input is processed.

    If `every` is set to an interval such as `5 minutes`, the query keeps running with that processing-time trigger.
    """

    checkpoint: str
    every: str | None = None

    def until_done(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        # A query copies the session config at startup. Existing session settings take precedence over these defaults.
        defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in defaults.items():
                spark.conf.set(name, value)
            query = writer.start()
        finally:
            for name in defaults:
                spark.conf.unset(name)
        query.awaitTermination()

    def keep_updated(self, table: VersionedTable, aggregates: DataFrame) -> None:
        """Run a streaming aggregation in update mode, upserting each micro-batch's changed rows into `table`."""
        writer = aggregates.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
        self.until_done(aggregates.sparkSession, writer)
