"""Distributed execution: query plans, data skew, shared storage and job cancellation."""

import time
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from dosetrail.operators.joins import find_hot_keys, salted_join
from dosetrail.queries import evaluation, features, files, reports, scoring
from dosetrail.session import defaulting_to
from dosetrail.workspace import parallel_map, get_shared_root, run_concurrently
from tests.helpers import configured, collect_sorted_tuples


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan")[0]


@pytest.mark.parametrize(
    "query",
    [
        features.engineer_features,
        features.train_test_split,
        features.stratified_folds,
        scoring.batch_score,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_shuffle_or_python_udf(spark, small_dir, capsys, query):
    plan = get_final_plan(query(spark, small_dir), capsys)
    assert "FileScan" in plan and "Exchange" not in plan and "Python" not in plan


def test_report_prunes_unused_columns(spark, small_dir, capsys):
    reports.adherence_by_band(spark, small_dir).explain("formatted")
    assert (
        "struct<age:int,scheduled_time:string,taken:int,time_taken:string,blood_pressure_systolic:int>"
        in (capsys.readouterr().out)
    )


def test_upload_lines_are_scanned_once_and_never_broadcast(spark, small_dir, capsys):
    plan = get_final_plan(files.csv_infer_types(spark, small_dir), capsys)
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [reports.missed_dose_risk_top, evaluation.model_pair_comparison],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, capsys, query):
    plan = get_final_plan(query(spark, small_dir), capsys)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_salted_join_balances_hot_and_null_keys_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = salted_join(
            skewed_df, lookup_df, "key", find_hot_keys(skewed_df, "key"), "left"
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_tuples(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        ]
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key", "left")
        )
    assert max(partition_sizes) < 1.25 * 30_000 / 8


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session({}))


def test_config_defaults_respect_explicit_values_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaulting_to(spark, {explicit_key: "3", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(defaulting_to(spark, {conf_key: "5"}))
        with defaulting_to(spark, {conf_key: "5"}):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None


def test_parallel_map_preserves_order(spark):
    assert parallel_map(
        spark, lambda size: spark.range(size).count(), [5, 3, 4], limit=2
    ) == [5, 3, 4]


def test_failure_cancels_concurrent_steps(spark):
    def run_jobs_until_deadline():
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            spark.range(10**9, numPartitions=2).selectExpr(
                "max(xxhash64(id))"
            ).collect()

    def fail():
        time.sleep(0.5)
        raise ZeroDivisionError

    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: run_concurrently(spark, run_jobs_until_deadline), fail
        )
    assert time.monotonic() - start_time < 60
