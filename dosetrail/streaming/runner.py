"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dosetrail.session import CODEGEN_SETTINGS, defaulting_to
from dosetrail.workspace import cached

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STREAM_SETTINGS = CODEGEN_SETTINGS | {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch, checkpointing to ``<output>/checkpoint``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such as '1 minute'.
    There is no watermark, so deduplication state is retained indefinitely. Unless the session configures
    its own state store provider, RocksDB is used to keep that state off the heap.
    """
    aqe_enabled = stream_df.sparkSession.conf.get("spark.sql.adaptive.enabled")

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the handler runs ordinary batch queries.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", aqe_enabled)
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with defaulting_to(stream_df.sparkSession, STREAM_SETTINGS):
        return writer.foreachBatch(process_cached_batch).start()


def append_batch(tables: Mapping[str, DataFrame], output: str, batch_id: int) -> None:
    """Append idempotently to each named table. Each batch writes its own partition, which a replay overwrites."""
    for table_name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{output}/{table_name}/batch={batch_id}")


def read_appended(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read all rows appended to one of a stream's output tables."""
    return spark.read.parquet(f"{output}/{table_name}").drop("batch")
