"""Per-task memory usage of the neighbour search does not grow with table size."""

import numpy as np
import pyarrow as pa

from dosetrail.operators.neighbors import blocks, tasks
from dosetrail.operators.neighbors.index import (
    PROBES,
    DonorIndex,
    RegionSizes,
    ResidentIndex,
)
from dosetrail.operators.neighbors.kdtree import KdTree


def test_region_size_is_bounded_for_large_tables(spark):
    df = spark.range(2_400_000).selectExpr(
        "id", "double(hash(id)) AS a", "double(hash(id, 1)) AS b"
    )
    index = DonorIndex.build(df, "ab", "id")
    region_sizes = [
        row["count"] for row in index.donors.groupBy("region").count().collect()
    ]
    assert sum(region_sizes) == 2_400_000
    assert max(region_sizes) < 150_000 and index.lane_visits < 35_000


def test_points_probing_all_regions_are_routed_in_bounded_batches():
    rng = np.random.default_rng(1)
    regions = tasks.RegionMap.from_sample(rng.random((6400, 2)), 64, 1)
    points = pa.record_batch(
        {"digest": range(1000), "point": list(rng.random((1000, 2)) * [1, np.nan])}
    )
    (home_probes,) = regions.visit_home([points])
    routes = home_probes.append_column("home", home_probes["region"]).append_column(
        "gap", pa.array(np.zeros(1000))
    )
    batch_sizes = [len(batch) for batch in regions.visit_others([routes], None)]
    assert sum(batch_sizes) == 1000 * (
        len(np.unique(regions.first_region[regions.tree.child == 0])) - 1
    )
    assert max(batch_sizes) <= tasks.PROBES_PER_STEP


def test_empty_blocks_are_not_probed(monkeypatch):
    rng = np.random.default_rng(1)
    donors = rng.random((2000, 3))
    points = rng.random((50, 3)) * [1, 1, np.nan]
    tree = KdTree.grow(donors, 20)
    visited_leaves = []
    original_by_leaf = blocks._by_leaf
    monkeypatch.setattr(
        blocks,
        "_by_leaf",
        lambda *args, **kwargs: visited_leaves.extend(args[1])
        or original_by_leaf(*args, **kwargs),
    )
    assert (
        len(
            blocks.find_nearest_donors(
                tree, donors, points, np.full(points.shape, np.inf), 5
            )[0]
        )
        == 250
    )
    assert (tree.start < tree.stop)[visited_leaves].all()


def test_resident_index_falls_back_to_shuffle_above_probe_limit(spark, capsys):
    df = spark.range(50).selectExpr("id", "double(id) AS a", "double(-id) AS b")
    index = ResidentIndex.of(DonorIndex.build(df, "ab", "id"))
    point_expr = "array(double(id), double('nan')) AS point"
    radii_expr = "array(double('inf')) AS radii"

    def is_shuffled(num_probes):
        index._search(
            spark.range(num_probes).selectExpr(
                "string(id) AS digest", point_expr, "0L AS region", radii_expr
            )
        ).explain()
        return "CoGroups" in capsys.readouterr().out

    assert not is_shuffled(tasks.PROBES_PER_STEP)
    assert is_shuffled(tasks.PROBES_PER_STEP + 1)


def test_probe_count_scales_with_region_count_up_to_limit(spark):
    df = spark.range(8000).selectExpr(
        "id", "double(hash(id)) AS a", "double(hash(id, 1)) AS b"
    )
    index = DonorIndex.build(df, "ab", "id", sizes=RegionSizes(4, 4))
    probe_exprs = (
        "'x' AS digest",
        "array(0D, double('nan')) AS point",
        "0L AS region",
        "array(1e30D) AS radii",
    )
    assert (
        index._further_visits(spark.range(1).selectExpr(*probe_exprs), PROBES).count()
        == 4 * PROBES
    )
