"""Streaming jobs that maintain daily aggregates. Late rows count towards their event date, with no watermark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from dosetrail.operators.diary import ENTRY_VERSION, PATIENT_DAY
from dosetrail.operators.features import add_pressure_features, filter_labelled
from dosetrail.operators.metrics import (
    add_metrics,
    compute_confusion_counts,
    join_predictions_to_labels,
)
from dosetrail.operators.requests import answer_checked, check_requests
from dosetrail.plans.feature_table import ENTRY_SCHEMA
from dosetrail.schema import MISSING_CATEGORY, TARGET, to_ddl
from dosetrail.sources.latest_table import WEEK_COLUMN, UpsertTable, replace_weeks
from dosetrail.sources.models import load_model
from dosetrail.sources.tables import read_or_empty, replace_table
from dosetrail.streaming.runner import start
from dosetrail.workspace import new_scratch_path

LABELS_PER_BUCKET = 100_000
MAX_BUCKETS = 4096

ADHERENCE_COUNTS = {
    "patient_count": "count(*)",
    "taken_count": "count_if(taken = 1)",
    "missed_count": "count_if(taken = 0)",
    "abnormal_count": "count_if(bp_abnormal = 1)",
}


def track_request_health(
    requests: DataFrame, model_path: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``health`` table: distinct request, rejection and predicted class counts per day and caller."""
    model = load_model(requests.sparkSession, model_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = answer_checked(check_requests(batch_df), model)
        counts_df = responses_df.groupBy(
            expr("date(sent_at) AS sent_date"), "caller"
        ).agg(
            expr("count(*) AS requests"),
            expr("count_if(NOT valid) AS rejected"),
            expr("count_if(prediction = 1) AS predicted_taken"),
            expr("count_if(prediction = 0) AS predicted_missed"),
        )
        replace_table(
            _add_to_totals(counts_df, ["sent_date", "caller"], output, batch_id),
            f"{output}/health",
        )

    return start(requests.dropDuplicates(["request_id"]), output, process_batch, every)


def track_model_metrics(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``metrics`` table: daily confusion counts and metrics per model, against static ``outcomes_df``.

    Labels are written once, hash-partitioned by ``row_id``. Each micro-batch joins only the buckets it needs.
    """
    labels_df, labels_path = filter_labelled(outcomes_df).select(
        "row_id", TARGET
    ), new_scratch_path(predictions_df.sparkSession, "labels")
    num_buckets = min(
        math.ceil((labels_df.count() + 1) / LABELS_PER_BUCKET), MAX_BUCKETS
    )
    bucket_expr = f"pmod(hash(bigint(row_id)), {num_buckets}) AS bucket"
    labels_df = labels_df.selectExpr("*", bucket_expr)
    labels_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
        labels_path
    )
    labels_df = predictions_df.sparkSession.read.schema(labels_df.schema).parquet(
        labels_path
    )
    group_keys = ["model_name", "scored_date"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_buckets = [
            row.bucket for row in batch_df.selectExpr(bucket_expr).distinct().collect()
        ]
        pairs_df = join_predictions_to_labels(
            batch_df, labels_df.filter(labels_df.bucket.isin(batch_buckets))
        )
        counts_df = compute_confusion_counts(
            pairs_df.selectExpr("*", "date(scored_at) AS scored_date").groupBy(
                *group_keys
            )
        )
        replace_table(
            add_metrics(_add_to_totals(counts_df, group_keys, output, batch_id)),
            f"{output}/metrics",
        )

    return start(
        predictions_df.dropDuplicates(["prediction_id"]), output, process_batch, every
    )


def _add_to_totals(
    counts_df: DataFrame, group_keys: Sequence[str], output: str, batch_id: int
) -> DataFrame:
    """Add a batch's counts to the previous batch's running totals, so that replaying a batch is idempotent.

    Even and odd batches alternate between two directories; older totals are not retained.
    """
    previous_df = read_or_empty(
        counts_df.sparkSession,
        f"{output}/totals/turn={(batch_id - 1) % 2}",
        counts_df.schema.toDDL(),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in counts_df.columns if name not in group_keys
    ]
    return replace_table(
        counts_df.unionByName(previous_df).groupBy(*group_keys).agg(*sum_exprs),
        f"{output}/totals/turn={batch_id % 2}",
    )


def track_daily_adherence(
    entries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of taken and missed doses per day and blood pressure category.

    A correction can move a patient-day from one count to another, so the latest entry per patient-day is
    stored and the weeks affected by each batch are re-aggregated from those entries.
    """
    schema = f"{ENTRY_SCHEMA}, taken int, bp_category string, bp_abnormal int"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        entries_table = UpsertTable(
            batch_df.sparkSession,
            f"{output}/entries",
            schema,
            PATIENT_DAY,
            ENTRY_VERSION,
            "obs_date",
        )
        grouped = entries_table.read(entries_table.merge(batch_df)).groupBy(
            WEEK_COLUMN, "obs_date", "bp_category"
        )
        counts_df = grouped.agg(
            *[
                expr(f"{count_expr} AS {name}")
                for name, count_expr in ADHERENCE_COUNTS.items()
            ]
        )
        replace_weeks(counts_df, f"{output}/adherence")

    readings_df = add_pressure_features(entries.dropna(subset=list(PATIENT_DAY)))
    return start(
        readings_df.fillna(MISSING_CATEGORY, ["bp_category"]),
        output,
        process_batch,
        every,
    )


def read_daily_adherence(spark: SparkSession, output: str) -> DataFrame:
    counts_ddl = to_ddl(dict.fromkeys(ADHERENCE_COUNTS, "bigint"))
    schema = f"obs_date date, bp_category string, {counts_ddl}, {WEEK_COLUMN} date"
    return read_or_empty(spark, f"{output}/adherence", schema).drop(WEEK_COLUMN)
