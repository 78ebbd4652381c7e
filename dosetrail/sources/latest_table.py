"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dosetrail.operators.joins import get_latest_per_key
from dosetrail.sources.folders import Location
from dosetrail.sources.tables import read_or_empty

WEEK_COLUMN = "week"
MAX_APPENDS = 32


def replace_weeks(df: DataFrame, path: str) -> None:
    """Overwrite only the weekly partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        WEEK_COLUMN
    ).parquet(path)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` per ``key``. Requires a single writer.

    Data is stored in ``<path>/rows``, partitioned by the week of the key column ``day``. Merges append their batch,
    and reads deduplicate to the latest row per key. A partition with more than ``MAX_APPENDS`` appends is compacted.
    Partition overwrites are not atomic, so compacted partitions are first written in full to ``<path>/staged``.
    If a merge fails after staging, the next merge publishes the staged data before processing its own batch.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str]
    day: str

    def read(self, weeks: Sequence[date] | None = None) -> DataFrame:
        """Return the latest row per key with its ``week`` column, optionally filtered to ``weeks``."""
        df = read_or_empty(
            self.spark, f"{self.path}/rows", f"{self.schema}, {WEEK_COLUMN} date"
        )
        df = df if weeks is None else df.filter(col(WEEK_COLUMN).isin(list(weeks)))
        return get_latest_per_key(df, (WEEK_COLUMN, *self.key), self.version)

    def merge(self, batch_df: DataFrame) -> list[date]:
        """Upsert ``batch_df``, keeping the latest version of each key. Return the affected weeks."""
        staging_root = Location(self.spark, self.path) / "staged"
        for previous_dir in staging_root.children():
            if (previous_dir / "_READY").exists() and not (
                previous_dir / "_PUBLISHED"
            ).exists():
                self._publish(previous_dir)

        incoming_df = batch_df.selectExpr(
            "*", f"trunc({self.day}, 'week') AS {WEEK_COLUMN}"
        )
        weeks = [
            row[WEEK_COLUMN]
            for row in incoming_df.select(WEEK_COLUMN).distinct().collect()
        ]
        if weeks:
            columns = [*StructType.fromDDL(self.schema).names, WEEK_COLUMN]
            latest_df = get_latest_per_key(
                incoming_df.select(columns), self.key, self.version
            )
            latest_df.hint("rebalance", WEEK_COLUMN).write.mode("append").partitionBy(
                WEEK_COLUMN
            ).parquet(f"{self.path}/rows")
        if weeks_to_compact := [
            week for week in weeks if self._appends(week) > MAX_APPENDS
        ]:
            with staging_root.new_subfolder() as staging_dir:
                self.read(weeks_to_compact).hint(
                    "rebalance", WEEK_COLUMN
                ).write.parquet(str(staging_dir))
                (staging_dir / "_READY").touch()
                self._publish(staging_dir)
        return weeks

    def _appends(self, week: date) -> int:
        """Count the distinct writes in a weekly partition, using the write UUID Spark puts in each file name."""
        files = (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/rows/{WEEK_COLUMN}={week}")
            .inputFiles()
        )
        return len(
            {re.search(r"part-\d+-(.{36})[^/]*$", file_path)[1] for file_path in files}
        )

    def _publish(self, staging_dir: Location) -> None:
        staged_df = self.spark.read.schema(
            f"{self.schema}, {WEEK_COLUMN} date"
        ).parquet(str(staging_dir))
        replace_weeks(staged_df, f"{self.path}/rows")
        (staging_dir / "_PUBLISHED").touch()
