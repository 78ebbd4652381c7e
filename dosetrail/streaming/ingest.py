"""Streaming jobs that incrementally update the feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dosetrail.plans.feature_table import merge_entries
from dosetrail.plans.ingest import TRAINING_NEEDS, sort_records, training_rows
from dosetrail.schema import FEATURES, TARGET, to_ddl
from dosetrail.sources.tables import read_or_empty
from dosetrail.sources.uploads import read_lines, split_records
from dosetrail.streaming.runner import append_batch, start
from dosetrail.workspace import cached

FILES_PER_BATCH = 100_000


def watch_uploads(
    spark: SparkSession,
    upload_dir: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new CSV file's training ``rows``, and record ``rejected_files`` and ``overlong_records``."""

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with cached(split_records(lines_df)) as records_df:
            append_batch(
                sort_records(records_df, TRAINING_NEEDS, training_rows),
                output,
                batch_id,
            )

    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores a file that is more than a week older than the newest one it has seen.
    return start(
        read_lines(reader.option("maxFileAge", "36500d"), upload_dir),
        output,
        process_batch,
        every,
    )


def read_uploaded_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the training rows ingested so far."""
    schema = f"file string, record_no int, {to_ddl(FEATURES)}, {TARGET} int"
    return read_or_empty(spark, f"{output}/rows", schema).drop("batch")


def maintain_feature_table(
    entries_df: DataFrame, patients_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of diary entries into the feature table. Replaying a batch is idempotent."""
    return start(
        entries_df,
        output,
        lambda batch_df, _: merge_entries(batch_df, patients_df, output),
        every,
    )
