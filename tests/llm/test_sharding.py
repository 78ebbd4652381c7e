"""Tests for sharding with virtual slots and a versioned slot map."""

from collections import defaultdict

import pytest

from dosetrail.llm.sharding import (
    SlotMap,
    place,
    rebalance,
    list_versions,
    with_slots,
    write_shards,
)
from tests.llm.helpers import make_documents, make_random_text, add_conflicting_columns


@pytest.fixture(scope="module")
def records(spark):
    text_expr = (
        "IF(id % 3 = 0, 'the same text', repeat('é', int(pmod(hash(id), 400)))) AS text"
    )
    return with_slots(spark.range(20_000).selectExpr("id AS doc_id", text_expr))


def shard_imbalance(assignments_df, num_shards):
    shard_sizes = [
        row[1] for row in assignments_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == num_shards
    return (max(shard_sizes) - min(shard_sizes)) * num_shards / sum(shard_sizes)


def assert_contiguous_positions(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_writes_all_rows_to_balanced_shards_with_contiguous_positions(
    spark, records, tmp_path
):
    assignments_df = place(records, rebalance(records, f"{tmp_path}/map", 40))
    assert shard_imbalance(assignments_df, 40) < 0.01
    write_shards(assignments_df, f"{tmp_path}/shards")
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards")
        .select("doc_id", "shard", "position")
        .collect()
    )
    assert sorted(row.doc_id for row in written_rows) == list(range(20_000))
    assert_contiguous_positions(written_rows)


def test_rebalance_moves_slots_only_for_added_or_removed_shards(
    spark, records, tmp_path
):
    initial_map = rebalance(records, str(tmp_path), 10)
    assert rebalance(records, str(tmp_path), 10) == initial_map
    scaled_up_map = rebalance(records, str(tmp_path), 11)
    assert {
        scaled_up_map.owners[slot] for slot in scaled_up_map.moved_since(initial_map)
    } == {10}
    assert shard_imbalance(place(records, scaled_up_map), 11) <= 0.01
    scaled_down_map = rebalance(records, str(tmp_path), 9)
    assert {
        scaled_up_map.owners[slot]
        for slot in scaled_down_map.moved_since(scaled_up_map)
    } == {9, 10}
    assert [
        SlotMap.load(spark, str(tmp_path), version) for version in (1, 2, None)
    ] == [initial_map, scaled_up_map, scaled_down_map]


def test_skips_incomplete_slot_map_version(spark, records, tmp_path):
    initial_map = rebalance(records, str(tmp_path), 4)
    (tmp_path / "version=2").mkdir()
    assert SlotMap.load(spark, str(tmp_path)) == initial_map
    assert rebalance(records, str(tmp_path), 5).version == 3
    assert sorted(list_versions(spark, str(tmp_path))) == [1, 3]
    with pytest.raises(ValueError, match="never change"):
        rebalance(records, str(tmp_path), 5, slots=10_000)


def test_assigns_all_edge_case_rows_to_shards(spark, tmp_path):
    long_text = make_random_text(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "a"),
        (None, None),
        (4, long_text),
    ]
    records = with_slots(
        add_conflicting_columns(
            make_documents(spark, rows), "shard", "position", "virtual_slot"
        )
    )
    assignments = place(records, rebalance(records, str(tmp_path), 3)).collect()
    assert sorted(row["size"] for row in assignments) == [
        16,
        16,
        16,
        17,
        18,
        18,
        len(long_text) + 16,
    ]
    assert {row.digest for row in assignments} == {"mine"}
    assert_contiguous_positions(assignments)


def test_empty_table_produces_complete_slot_map(spark, tmp_path):
    records = with_slots(make_documents(spark, []))
    slot_map = rebalance(records, str(tmp_path), 4)
    assert {slot_map.owners.count(shard) for shard in range(4)} == {2048}
    assert place(records, slot_map).count() == 0
