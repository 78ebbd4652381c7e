"""Incrementally update the feature table from batches of diary entries."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from dosetrail.operators.diary import (
    ENTRY_VERSION,
    PATIENT_DAY,
    REJECTION_REASON,
    with_profiles,
)
from dosetrail.operators.features import derive_features
from dosetrail.schema import FEATURES, TARGET, to_ddl
from dosetrail.sources.latest_table import UpsertTable
from dosetrail.sources.tables import DIARY_SCHEMA, read_or_empty
from dosetrail.workspace import cached

ENTRY_SCHEMA = (
    "patient_id bigint, obs_date date, entry_id bigint, received_at timestamp_ntz"
)


def _open_feature_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    schema = f"{ENTRY_SCHEMA}, {to_ddl(FEATURES)}, {TARGET} int"
    return UpsertTable(
        spark, f"{base_dir}/features", schema, PATIENT_DAY, ENTRY_VERSION, "obs_date"
    )


def read_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the id, features and target of the latest entry for each patient-day."""
    return (
        _open_feature_table(spark, base_dir)
        .read()
        .select(*PATIENT_DAY, "entry_id", *FEATURES, TARGET)
    )


def read_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read quarantined entries with their rejection ``reason``, deduplicating redeliveries by ``entry_id``."""
    return read_or_empty(
        spark, f"{base_dir}/quarantine", f"{DIARY_SCHEMA}, reason string"
    ).dropDuplicates(["entry_id"])


def merge_entries(entries_df: DataFrame, patients_df: DataFrame, base_dir: str) -> None:
    """Upsert one batch. A correction replaces the entire previous entry, and stale entries are ignored.

    Entries without a date or a registered patient are appended to the quarantine table. The merge is
    idempotent, so it is safe to retry after a partial failure.
    """
    spark = entries_df.sparkSession
    with cached(
        with_profiles(entries_df, patients_df).selectExpr(
            "*", f"{REJECTION_REASON} AS reason"
        )
    ) as enriched_df:
        _open_feature_table(spark, base_dir).merge(
            derive_features(enriched_df.filter("reason IS NULL"))
        )
        rejected_df = enriched_df.filter("reason IS NOT NULL").select(
            *entries_df.columns, "reason"
        )
        rejected_df.write.mode("append").parquet(f"{base_dir}/quarantine")


def batch_by_arrival_date(
    entries_df: DataFrame, max_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog into at most ``max_batches`` whole-day ranges of arrival date, oldest first."""
    min_date, max_date = entries_df.selectExpr(
        "date(min(received_at))", "date(max(received_at))"
    ).first()
    num_days = (max_date - min_date).days + 1 if min_date else 0
    span = max(math.ceil(num_days / max_batches), 1)
    for offset in range(0, num_days, span):
        start, stop = (
            f"CAST(date_add(DATE'{min_date}', {day}) AS timestamp_ntz)"
            for day in (offset, offset + span)
        )
        yield entries_df.filter(f"received_at >= {start} AND received_at < {stop}")
