"""Spark query plan for the nearest-neighbour join.

Donors are partitioned into spatial regions of bounded size. Each distinct incomplete row first probes its home
region, which gives an upper bound on the distance to its k-th neighbour. It then probes only the other regions
within that bound, and the nearest donors from all probes are merged. The result is exact unless the number of
additional probes is limited.

Every task receives a routing tree of bounded size. If there are too many regions for one tree, it routes to coarser
areas, and a table stores a subtree per area. Rows are then routed through both levels and still probe only nearby regions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from dosetrail.functions.sql import (
    literal,
    sql_literals,
    quoted,
    filter_without_pushdown,
    with_expressions,
)
from dosetrail.operators.joins import get_top_n_per_group, find_hot_keys, salted_join
from dosetrail.operators.neighbors import tasks
from dosetrail.operators.neighbors.tasks import RegionMap
from dosetrail.workspace import materialize, create_inline_table

NEIGHBORS = 5
PROBES = 12

# Larger indexes have more nearby regions, so the probe limit grows by one increment per this many regions, up to a cap.
REGIONS_PER_PROBE_INCREMENT = 320
MAX_PROBE_INCREMENTS = 4

# The search is compute-heavy for its input size, so tasks are sized explicitly rather than by adaptive query execution.
DONORS_PER_TASK = 8_000

# Every worker holds all the probes broadcast to a resident index, so limit them to a single search batch.
BROADCAST_VISITS = tasks.PROBES_PER_STEP


@dataclass(frozen=True)
class RegionSizes:
    """Sizing options for partitioning donors into regions. They do not affect the result of an exact search.

    Task memory is bounded by one region, of up to about twice ``max_rows`` donors, and one salt bucket (lane) of
    probes. A table of more than ``min_regions * max_rows`` rows gets more regions and buckets, never larger ones.

    The top-level tree is built from a sample of at most ``2 * max_regions * sample_per_region`` rows.
    """

    min_rows: int = 2_000
    max_rows: int = 62_500
    min_regions: int = 16
    max_regions: int = 8_192
    sample_per_region: int = 64
    min_lane_visits: int = 8_000

    def region_rows(self, row_count: int) -> int:
        return min(max(row_count // self.min_regions, self.min_rows), self.max_rows)

    def lane_visits(self, row_count: int) -> int:
        """Return the number of probes per salt bucket, large enough to amortize the cost of replicating the region."""
        return max(self.region_rows(row_count) // 2, self.min_lane_visits)


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, float]]:
    """Return the row count and the mean of each column that has at least one non-null value."""
    row_count, *means = df.selectExpr(
        "count(*)", *[f"avg({quoted(name)})" for name in columns]
    ).collect()[0]
    return row_count, {
        name: mean for name, mean in zip(columns, means) if mean is not None
    }


def _point(columns: Sequence[str]) -> str:
    coordinates = ", ".join(
        f"coalesce(double({quoted(name)}), double('nan'))" for name in columns
    )
    return f"CAST(array({coordinates}) AS array<double>)"


def _digest(point: str) -> str:
    """Build the SQL expression for a point's 128-bit hash, used as its shuffle and join key."""
    return f"concat(hex(xxhash64(1, {point})), ':', hex(xxhash64(2, {point})))"


def _any_column_sql(condition: str, columns: Sequence[str]) -> str:
    return " OR ".join(f"{quoted(name)} {condition}" for name in columns) or "false"


@dataclass(frozen=True)
class DonorIndex:
    """Spatial index of training rows for the nearest-neighbour join. All-null training columns are excluded."""

    means: dict[str, float]
    neighbors: int
    region_rows: int
    lane_visits: int
    regions: RegionMap
    donors: DataFrame
    subtrees: DataFrame | None = None

    @classmethod
    def build(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        key: str,
        neighbors: int = NEIGHBORS,
        sizes: RegionSizes = RegionSizes(),
    ) -> "DonorIndex":
        """Index the rows of ``df``. Ties between equidistant donors are broken by the smaller integer ``key``."""
        row_count, means = compute_column_means(df, columns)
        region_rows = sizes.region_rows(row_count)
        n_shards = max(math.ceil(row_count / (region_rows * sizes.max_regions)), 1)
        eligible_df = filter_without_pushdown(df, _any_column_sql("IS NOT NULL", means))
        points_df = eligible_df.selectExpr(
            f"bigint({quoted(key)}) AS donor_id", f"{_point(means)} AS point"
        )

        # The sample only determines the region boundaries. Every row is still a donor.
        sample_interval = max(region_rows * n_shards // sizes.sample_per_region, 1)
        sample_df = (
            points_df.filter(f"xxhash64(donor_id) % {sample_interval} = 0")
            .orderBy("donor_id")
            .limit(2 * row_count // sample_interval + 1)
        )
        sample = sample_df.selectExpr("point", "xxhash64(point) AS hash").toArrow()
        hashes, unique_idx, counts = np.unique(
            sample["hash"], return_index=True, return_counts=True
        )
        regions = RegionMap.from_sample(
            tasks.to_point_matrix(sample)[unique_idx],
            region_rows * n_shards // sample_interval,
            n_shards,
        )

        pruned_df = _drop_excess_duplicates(
            points_df, hashes[counts > 2].tolist(), neighbors
        )
        donors_df = materialize(
            pruned_df.mapInArrow(regions.place_donors, tasks.DONOR_SCHEMA)
        )
        index = cls(
            means,
            neighbors,
            region_rows,
            sizes.lane_visits(row_count),
            regions,
            donors_df,
        )
        return (
            index
            if n_shards == 1
            else index._with_subtrees(max(sample_interval // n_shards, 1))
        )

    def _with_subtrees(self, sample_interval: int) -> "DonorIndex":
        """Build each area's subtree from one in ``sample_interval`` donors, then assign all donors to regions."""
        n_shards = self.regions.shards
        neighbors = self.neighbors
        area_ids = np.unique(self.regions.first_region).tolist()
        grouped_areas = create_inline_table(
            self.donors.sparkSession, zip(area_ids), "region bigint"
        ).groupBy("region")
        cogrouped = grouped_areas.cogroup(
            self.donors.filter(f"xxhash64(donor_id) % {sample_interval} = 0").groupBy(
                "region"
            )
        )

        def build_area_subtree(area: pa.Table, sample: pa.Table) -> pa.Table:
            return tasks.build_subtree(area, sample, n_shards)

        def assign_regions(donors: pa.Table, subtree: pa.Table) -> pa.Table:
            # Duplicates that are negligible within an area can still skew a single region.
            return tasks.step_in_subtree(
                tasks.limit_duplicate_donors(donors, neighbors),
                subtree,
                RegionMap.place_donors,
            )

        subtrees_df = materialize(
            cogrouped.applyInArrow(build_area_subtree, tasks.SUBTREE_SCHEMA)
        )
        donors_df = materialize(
            self._meet(
                self.donors, "donor_id", subtrees_df, assign_regions, tasks.DONOR_SCHEMA
            )
        )
        return replace(self, donors=donors_df, subtrees=subtrees_df)

    def fill_rows(self, df: DataFrame, probes: int | None = None) -> DataFrame:
        """Return ``df`` with the indexed columns cast to double and their nulls imputed as in ``fill_cells``."""
        numeric_df = with_expressions(
            df, {name: f"double({quoted(name)})" for name in self.means}
        )
        if not any(df.schema[name].nullable for name in self.means):
            return numeric_df
        fill_exprs = {
            name: f"coalesce({quoted(name)}, try_element_at(_fills, {axis}L).value, {literal(mean)})"
            for axis, (name, mean) in enumerate(self.means.items())
        }
        imputed_df = with_expressions(
            self._incomplete_rows(numeric_df, probes), fill_exprs
        ).drop("_fills", "_point")
        return filter_without_pushdown(
            numeric_df, f"NOT ({_any_column_sql('IS NULL', self.means)})"
        ).unionByName(imputed_df)

    def fill_cells(
        self, df: DataFrame, key: str, probes: int | None = None
    ) -> DataFrame:
        """Return one row per null cell with ``key``, ``feature``, the sorted ``donor_ids`` and their mean ``value``.

        Donors are the nearest rows that have the feature and share a non-null column with the row. Without any, the
        value falls back to the training mean. If ``probes`` is set, a row with enough donors in its home region probes
        at most that many other regions, or up to ``MAX_PROBE_INCREMENTS`` times as many in a very large index.
        """
        incomplete_df = self._incomplete_rows(df.select(key, *self.means), probes)
        null_cells_df = incomplete_df.selectExpr(
            quoted(key), "_fills", "posexplode(_point) AS (axis, _value)"
        ).filter("isnan(_value)")
        fill_expr = "try_element_at(_fills, bigint(axis))"
        return null_cells_df.selectExpr(
            quoted(key),
            f"string(array({sql_literals(self.means)})[axis]) AS feature",
            f"coalesce({fill_expr}.donor_ids, array()) AS donor_ids",
            f"coalesce({fill_expr}.value, array({sql_literals(self.means.values())})[axis]) AS value",
        )

    def _incomplete_rows(self, df: DataFrame, probes: int | None) -> DataFrame:
        """Return the rows with nulls, adding ``_point`` and ``_fills`` (a map from axis to donors and imputed value)."""
        points_df = filter_without_pushdown(
            df, _any_column_sql("IS NULL", self.means)
        ).selectExpr("*", f"{_point(self.means)} AS _point")
        keyed_df = materialize(
            points_df.selectExpr("*", f"{_digest('_point')} AS _digest")
        )
        distinct_df = keyed_df.selectExpr(
            "_digest AS digest", "_point AS point"
        ).dropDuplicates(["digest"])
        fills_df = self._fills(distinct_df, probes).toDF("_digest", "_fills")
        return salted_join(
            keyed_df, fills_df, "_digest", find_hot_keys(keyed_df, "_digest"), "left"
        ).drop("_digest")

    def _fills(self, points_df: DataFrame, probes: int | None) -> DataFrame:
        home_matches_df = materialize(
            self._search(
                self._route(points_df, RegionMap.visit_home, tasks.PROBE_SCHEMA)
            )
        )
        extra_probes_df = self._further_visits(home_matches_df.drop("found"), probes)
        matches_df = (
            home_matches_df.union(self._search(extra_probes_df))
            .filter("size(found) > 0")
            .select("digest", "found")
        )

        # Each probe's matches are shuffled as one row. Sorting orders them by axis, then distance, then donor.
        merge_expr = expr("sort_array(flatten(collect_list(found))) AS found")
        merged_df = matches_df.repartition("digest").groupBy("digest").agg(merge_expr)
        nearest_expr = (
            f"slice(filter(found, one -> one.axis = axis), 1, {self.neighbors})"
        )
        by_id_expr = f"sort_array(transform({nearest_expr}, one -> (one.donor_id AS donor_id, one.value AS value)))"
        by_axis_expr = f"map_from_entries(transform(array_distinct(found.axis), axis -> (axis, {by_id_expr})))"
        mean_expr = "aggregate(donors.value, 0D, (total, value) -> total + value) / size(donors)"
        fill_expr = f"struct(donors.donor_id AS donor_ids, {mean_expr} AS value)"
        return merged_df.selectExpr(
            "digest", f"transform_values({by_axis_expr}, (axis, donors) -> {fill_expr})"
        )

    def _further_visits(
        self, home_probes_df: DataFrame, probes: int | None
    ) -> DataFrame:
        if probes is not None:
            n_regions = int(self.regions.first_region.max()) + self.regions.shards
            probes *= min(
                math.ceil(n_regions / REGIONS_PER_PROBE_INCREMENT), MAX_PROBE_INCREMENTS
            )
        origins_df = home_probes_df.selectExpr("*", "region AS home", "0D AS gap")
        routes_df = self._route(
            origins_df,
            partial(RegionMap.visit_others, probes=probes),
            tasks.ROUTE_SCHEMA,
        )
        if self.subtrees is not None and probes is not None:
            # Each area returns its own closest regions, so apply the probe limit again across all areas.
            ranked_df = routes_df.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY digest ORDER BY gap, region) AS place",
            )
            routes_df = ranked_df.filter(
                f"place <= {probes} OR array_contains(radii, double('inf'))"
            )
        return routes_df.select(home_probes_df.columns)

    def _route(
        self, rows: DataFrame, step: tasks.BatchTransform, schema: str
    ) -> DataFrame:
        """Route rows by applying ``step`` in the top-level tree and then in the matching subtrees, if any."""
        routed_df = rows.mapInArrow(partial(step, self.regions), schema)
        if self.subtrees is None:
            return routed_df
        route_in_subtree = partial(tasks.step_in_subtree, step=step)
        return materialize(
            self._meet(
                materialize(routed_df),
                "digest",
                self.subtrees,
                route_in_subtree,
                schema,
            )
        )

    def _search(self, visits: DataFrame) -> DataFrame:
        search = partial(tasks.search_region, k=self.neighbors)
        return self._meet(visits, "digest", self.donors, search, tasks.MATCH_SCHEMA)

    def _meet(
        self,
        left_df: DataFrame,
        key: str,
        right_df: DataFrame,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup two DataFrames by region and apply ``func`` to each group.

        Skewed regions are salted on the ``key`` of ``left_df``, and ``right_df`` is replicated to each salt bucket
        (lane), so both sides of every group are bounded. Regions with no rows in ``left_df`` are dropped.
        """
        salt_counts_df = left_df.groupBy("region").agg(
            expr(f"int(ceil(count(*) / {self.lane_visits})) AS lanes")
        )
        if self.regions.shards == 1:
            # At most twice ``max_regions`` rows: small enough to broadcast and to assign to tasks round-robin.
            salt_counts = dict(salt_counts_df.collect())
            *offsets, n_groups = accumulate(salt_counts.values(), initial=0)
            layout_rows = zip(salt_counts, salt_counts.values(), offsets)
            layout_df = broadcast(
                create_inline_table(
                    left_df.sparkSession,
                    layout_rows,
                    "region bigint, lanes int, first int",
                )
            )
            joined_dfs = left_df.join(layout_df, "region"), right_df.join(
                layout_df, "region"
            )
        else:
            layout_df = materialize(
                salt_counts_df.selectExpr("*", "shiftleft(region, 32) AS first")
            )
            n_groups = layout_df.agg(F.sum("lanes")).first()[0] or 0
            joined_dfs = salted_join(
                left_df, layout_df, "region", find_hot_keys(left_df, "region")
            ), right_df.join(layout_df, "region")
        n_partitions = max(
            min(math.ceil(n_groups * self.region_rows / DONORS_PER_TASK), n_groups), 1
        )

        def group_by_salted_key(
            rows: DataFrame, columns: Sequence[str], salt_expr: str
        ) -> GroupedData:
            salted_df = rows.selectExpr("*", f"{salt_expr} AS lane").selectExpr(
                *columns, "first + int(lane) AS group"
            )
            repartition = (
                salted_df.repartitionById
                if self.regions.shards == 1
                else salted_df.repartition
            )
            return repartition(n_partitions, "group").groupBy("group")

        left_grouped = group_by_salted_key(
            joined_dfs[0], left_df.columns, f"pmod(xxhash64({key}), lanes)"
        )
        right_grouped = group_by_salted_key(
            joined_dfs[1], right_df.columns, "explode(sequence(0, lanes - 1))"
        )
        return left_grouped.cogroup(right_grouped).applyInArrow(
            lambda left, right: func(left.drop("group"), right), schema
        )


class ResidentIndex(DonorIndex):
    """Index for many small searches, such as streaming micro-batches, with donors pre-partitioned by region.

    Up to ``BROADCAST_VISITS`` probes are broadcast to the donor partitions. Only larger searches justify a donor shuffle.
    """

    @classmethod
    def of(cls, index: DonorIndex) -> "ResidentIndex":
        n_regions = int(index.regions.first_region.max()) + index.regions.shards
        n_partitions = min(
            math.ceil(n_regions * index.region_rows / DONORS_PER_TASK), n_regions
        )
        # An all-NaN placeholder donor never matches, but ensures that probes to an empty region still produce output.
        placeholder_expr = (
            f"CAST(array_repeat(double('nan'), {len(index.means)}) AS array<double>)"
        )
        donors_df = index.donors.union(
            index.donors.sparkSession.range(n_regions).selectExpr(
                "0L", placeholder_expr, "id"
            )
        )
        partitioned_df = donors_df.repartitionById(
            n_partitions, expr("int(region)")
        ).sortWithinPartitions("region")
        return cls(**vars(index) | {"donors": materialize(partitioned_df)})

    def _search(self, visits: DataFrame) -> DataFrame:
        collected_probes = visits.limit(BROADCAST_VISITS + 1).toArrow()
        if len(collected_probes) > BROADCAST_VISITS:
            return super()._search(visits)
        search = partial(
            tasks.search_in_place,
            visits=collected_probes.sort_by("region"),
            k=self.neighbors,
        )
        return self.donors.mapInArrow(search, tasks.MATCH_SCHEMA)


def _drop_excess_duplicates(
    rows: DataFrame, hot_hashes: list[int], neighbors: int
) -> DataFrame:
    """Cap duplicates of the points that are frequent in the sample (``hot_hashes``) so they cannot skew a region.

    Identical rows are equidistant from every point, so only the first ``neighbors`` of them can ever be selected.
    Dropping the rest does not affect the result.
    """
    if not hot_hashes:
        return rows
    hashes_df = broadcast(
        create_inline_table(rows.sparkSession, zip(hot_hashes), "hash bigint")
    )
    join_condition = expr("xxhash64(point) = hash")
    duplicates_df = rows.join(hashes_df, join_condition, "left_semi").selectExpr(
        "*", f"{_digest('point')} AS digest"
    )
    capped_df = get_top_n_per_group(
        duplicates_df, ["digest"], "donor_id", neighbors, "copy"
    ).select(rows.columns)
    return rows.join(hashes_df, join_condition, "left_anti").union(capped_df)
