"""Tests for incremental jobs: duplicates, late data, failures, restarts and batch replays."""

from datetime import date, datetime

import pytest
from dosetrail.plans.feature_table import (
    batch_by_arrival_date,
    merge_entries,
    read_features,
    read_quarantine,
)
from dosetrail.sources import latest_table
from dosetrail.sources.tables import TABLE_SCHEMAS
from dosetrail.streaming import ingest, monitoring
from dosetrail.streaming.runner import read_appended
from tests.helpers import (
    column,
    make_table,
    make_request_body,
    collect_sorted_tuples,
    write_linear_model,
)

MONDAY = date(2026, 1, 5)
LATER_MONDAY = date(2026, 3, 2)
JANUARY = datetime(2026, 1, 6, 23, 59)
MARCH = datetime(2026, 3, 3)

FIRST_ENTRIES = [
    {"entry_id": 5, "stress_level": 5},
    {"entry_id": 6, "obs_date": LATER_MONDAY, "received_at": MARCH, "taken": 0},
    {"entry_id": 7, "patient_id": 99},
]
LATER_ENTRIES = [
    {"entry_id": 8, "stress_level": None, "blood_pressure_systolic": 110},
    {
        "entry_id": 9,
        "obs_date": LATER_MONDAY,
        "received_at": JANUARY,
        "stress_level": 9,
    },
    {"entry_id": 7, "patient_id": 99},
    {"entry_id": 10, "obs_date": None},
    {"entry_id": 10, "obs_date": None},
    {"entry_id": 11, "patient_id": None},
]


def delete_last_commit(output_dir):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on each input batch, restarting in between, then replays the last batch."""

    def run(table_name, start_job, *batches):
        input_dir = str(tmp_path / "inbox")
        output_dir = tmp_path / "output"

        def process_available():
            start_job(
                spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(input_dir),
                str(output_dir),
            ).awaitTermination()

        for rows in batches:
            make_table(spark, table_name, rows).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
            process_available()
        delete_last_commit(output_dir)
        process_available()
        return str(output_dir)

    return run


@pytest.fixture
def model(spark, tmp_path):
    return write_linear_model(spark, tmp_path / "model")


@pytest.fixture
def patients(spark):
    return make_table(spark, "patients", [{}])


def assert_table_is_current(spark, table_dir):
    features_df = read_features(spark, table_dir).select(
        "obs_date", "entry_id", "stress_level"
    )
    assert collect_sorted_tuples(features_df) == [
        (MONDAY, 8, None),
        (LATER_MONDAY, 6, 3),
    ]
    reasons = sorted(
        collect_sorted_tuples(
            read_quarantine(spark, table_dir).select("entry_id", "reason")
        )
    )
    assert reasons == [(7, "unknown_patient"), (10, "no_date"), (11, "no_patient")]


def test_merges_are_order_independent_and_idempotent(spark, patients, tmp_path):
    for rows in (LATER_ENTRIES, [], FIRST_ENTRIES, FIRST_ENTRIES):
        merge_entries(make_table(spark, "diary_entries", rows), patients, str(tmp_path))
    assert_table_is_current(spark, str(tmp_path))
    assert not list(tmp_path.glob("features/staged/*"))


def test_small_batches_are_appended_until_compaction_threshold(
    spark, patients, tmp_path, monkeypatch
):
    def merge_and_list_files(entry_id):
        merge_entries(
            make_table(spark, "diary_entries", [{"entry_id": entry_id}]),
            patients,
            str(tmp_path),
        )
        assert column(read_features(spark, str(tmp_path)), "entry_id") == [entry_id]
        return set(tmp_path.glob("features/rows/*/*.parquet"))

    monkeypatch.setattr(latest_table, "MAX_APPENDS", 2)
    first_files, second_files, third_files = map(merge_and_list_files, (1, 2, 3))
    assert (
        first_files < second_files
        and len(third_files) == 1
        and not third_files & second_files
    )
    assert not list(tmp_path.glob("features/staged/*"))


def test_merge_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, patients, tmp_path, monkeypatch
):
    def delete_data_files_and_fail(*_):
        for path in tmp_path.glob("features/rows/*/*.parquet"):
            path.unlink()
        raise OSError("storage went away")

    merge_entries(
        make_table(spark, "diary_entries", FIRST_ENTRIES), patients, str(tmp_path)
    )
    updates_df = make_table(spark, "diary_entries", LATER_ENTRIES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(latest_table, "MAX_APPENDS", 1)
        patch.setattr(latest_table, "replace_weeks", delete_data_files_and_fail)
        merge_entries(updates_df, patients, str(tmp_path))
    merge_entries(updates_df, patients, str(tmp_path))
    assert_table_is_current(spark, str(tmp_path))


def test_batches_by_arrival_cover_every_entry_once(spark):
    entries_df = make_table(spark, "diary_entries", FIRST_ENTRIES + LATER_ENTRIES)
    assert [batch_df.count() for batch_df in batch_by_arrival_date(entries_df, 3)] == [
        8,
        0,
        1,
    ]
    assert list(batch_by_arrival_date(entries_df.limit(0), 3)) == []


def test_stream_upserts_entries_into_feature_table(spark, deliver, patients):
    def start_job(stream_df, output_dir):
        return ingest.maintain_feature_table(stream_df, patients, output_dir)

    assert_table_is_current(
        spark, deliver("diary_entries", start_job, FIRST_ENTRIES, LATER_ENTRIES)
    )


def test_correction_updates_daily_adherence_counts(spark, deliver):
    output_dir = deliver(
        "diary_entries",
        monitoring.track_daily_adherence,
        FIRST_ENTRIES[:2],
        LATER_ENTRIES[:2],
    )
    assert collect_sorted_tuples(
        monitoring.read_daily_adherence(spark, output_dir)
    ) == [
        (MONDAY, "normal", 1, 1, 0, 0),
        (LATER_MONDAY, "hypertension_stage_1", 1, 0, 1, 0),
    ]


FIRST_REQUESTS = [
    {"body": make_request_body(), "sent_at": MARCH},
    {"body": None, "sent_at": MARCH},
]
LATER_REQUESTS = [
    *FIRST_REQUESTS,
    {"body": make_request_body(stress_level="9"), "sent_at": JANUARY, "caller": "app"},
]


def test_request_health_counts_late_requests_by_event_date(spark, deliver, model):
    def start_job(stream_df, output_dir):
        return monitoring.track_request_health(stream_df, model, output_dir)

    output_dir = deliver("score_requests", start_job, FIRST_REQUESTS, LATER_REQUESTS)
    expected = [(JANUARY.date(), "app", 1, 0, 0, 1), (MARCH.date(), None, 2, 1, 1, 0)]
    assert collect_sorted_tuples(spark.read.parquet(f"{output_dir}/health")) == expected


def test_model_metrics_deduplicate_predictions(spark, deliver, tmp_path, monkeypatch):
    def start_job(stream_df, output_dir):
        return monitoring.track_model_metrics(
            stream_df, make_table(spark, "holdout_days", [{}, {"taken": 0}]), output_dir
        )

    monkeypatch.setattr(monitoring, "LABELS_PER_BUCKET", 1)
    first_batch = [{"model_name": "m", "row_id": 1, "predicted": 1, "scored_at": MARCH}]
    later_batch = [
        *first_batch,
        first_batch[0] | {"row_id": 2},
        first_batch[0] | {"predicted": 0, "scored_at": JANUARY},
    ]
    metrics_df = spark.read.parquet(
        f"{deliver('prediction_log', start_job, first_batch, later_batch, first_batch)}/metrics"
    )
    expected = [(JANUARY.date(), 1, 0, 0, 1, 0), (MARCH.date(), 2, 1, 1, 0, 2 / 3)]
    assert (
        collect_sorted_tuples(
            metrics_df.select("scored_date", "n", "tp", "fp", "fn", "f1")
        )
        == expected
    )
    assert len(list(tmp_path.glob("output/totals/*"))) == 2


def test_each_upload_is_ingested_exactly_once(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    output_dir = tmp_path / "output"
    upload_dir.mkdir()
    valid_csv = "taken,bed_time,time_taken,scheduled_time\n1,22:00,08:10,08:00\n"
    for files in (
        {"a.csv": valid_csv, "empty.csv": ""},
        {"b.csv": valid_csv, "bad.csv": "taken,bed_time\n1,22:00"},
        {},
    ):
        for name, content in files.items():
            (upload_dir / name).write_text(content)
        if not files:
            delete_last_commit(output_dir)
        ingest.watch_uploads(spark, str(upload_dir), str(output_dir)).awaitTermination()

    ingested_df = read_appended(spark, str(output_dir), "rows").select(
        "file", "record_no", "time_deviation"
    )
    assert collect_sorted_tuples(ingested_df) == [("a.csv", 1, 10), ("b.csv", 1, 10)]
    rejected_df = read_appended(spark, str(output_dir), "rejected_files")
    assert collect_sorted_tuples(rejected_df) == [
        ("bad.csv", ["scheduled_time", "time_taken"])
    ]
