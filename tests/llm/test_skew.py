"""Tests for the shared data skew and bounded sampling utilities."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64

from dosetrail.llm.frames import bounded_sample
from dosetrail.llm.skew import find_hot_keys, salted_join, with_group_aggregates
from tests.helpers import configured, collect_sorted_tuples

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        yield spark.range(30_000).selectExpr(
            "id", "IF(id % 3 = 0, -1, id div 3) AS key"
        )


def largest_task_share(df):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("value"))
        .collect()
    )
    return max(stats.rows for stats in partition_stats) / 30_000


def test_group_aggregates_avoid_partition_skew(rows):
    result_df = with_group_aggregates(rows, "key", value=count("*"), first=F.min("id"))
    matches_expected = (
        "IF(key = -1, value = 10000 AND first = 0, value = 2 AND first = 3 * key + 1)"
    )
    assert result_df.filter(matches_expected).count() == 30_000
    assert largest_task_share(result_df) < 0.15


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "2 * id AS value")
    joined_df = salted_join(
        rows, lookup_df, ["key"], find_hot_keys(rows, "key"), F.hash("id")
    )
    assert (
        joined_df.filter("value <=> IF(key < 5000, 2 * key, NULL)").count()
        == joined_df.count()
        == 30_000
    )
    assert largest_task_share(joined_df) < 0.18


def test_sample_is_bounded_stratified_and_independent_of_partitioning(rows):
    def collect_sample(df):
        return collect_sorted_tuples(
            bounded_sample(df.select("key"), 90, xxhash64("key"), expr("sign(key)"))
        )

    sampled_rows = collect_sample(rows)
    assert sampled_rows == collect_sample(rows.repartition(5))
    assert len(sampled_rows) == 32 and {(-1,), (0,)} <= set(sampled_rows)
