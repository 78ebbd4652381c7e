"""Exact ranks, order statistics and quantiles, without sorting a whole group in one task."""

import math
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dosetrail.functions.sql import quoted
from dosetrail.workspace import create_inline_table

MAGNITUDE_STEPS = 1024
REFINEMENT_BUCKETS = 4096


def magnitude_bucket(number: str) -> str:
    """Return SQL for a log-scale bucket id that is non-decreasing in ``number``. Buckets are about 0.1% wide."""
    return (
        f"bigint(signum({number}) * log1p(abs(double({number}))) * {MAGNITUDE_STEPS})"
    )


def add_running_total(
    df: DataFrame,
    output_col: str,
    order_by: str,
    bucket_expr: str,
    weight: str = "1",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight``, ordered by the SQL ``order_by`` and grouped on ``by``.

    ``bucket_expr`` must split that ordering into a bounded number of contiguous ranges. Each bucket is summed
    independently and offset by the total of the preceding buckets, so only one row per bucket goes to a single task.
    """
    group_cols = ", ".join(map(quoted, by))
    group_spec = f"PARTITION BY {group_cols}" if by else ""
    bucket_spec = f"{group_spec}, _bucket" if by else "PARTITION BY _bucket"
    bucketed_df = df.selectExpr("*", f"{bucket_expr} AS _bucket")
    totals_df = bucketed_df.groupBy(*by, "_bucket").agg(
        expr(f"sum({weight}) AS _total")
    )
    offsets_df = totals_df.selectExpr(
        "*", f"sum(_total) OVER ({group_spec} ORDER BY _bucket) - _total AS _offset"
    )
    bucket_cumsum = f"sum({weight}) OVER ({bucket_spec} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return bucketed_df.join(
        offsets_df.hint("shuffle_hash"), [*by, "_bucket"]
    ).selectExpr(
        *map(quoted, df.columns), f"_offset + {bucket_cumsum} AS {quoted(output_col)}"
    )


class _RankBracket(NamedTuple):
    """A value range within one group that is known to contain a requested rank."""

    group: Hashable
    low: float
    high: float
    below: int


class RankedValues:
    """Finds the values at exact ranks by iterative histogram refinement.

    The input has a low-cardinality ``group``, a finite ``value`` (bigint or double) and a ``weight`` giving the
    value's frequency. Each pass is one aggregation into a bounded number of buckets, so individual values are
    never shuffled or sorted. The first pass resolves low-precision measurements, and each further pass narrows
    the unresolved ranges by a factor of ``REFINEMENT_BUCKETS``.
    """

    def __init__(self, values: DataFrame):
        self._values = values.where("value IS NOT NULL")
        self._histograms = _histograms(self._values, "group", magnitude_bucket("value"))

    @property
    def counts(self) -> dict[Hashable, int]:
        """The number of values in each non-empty group."""
        return {
            group: int(buckets["count"].sum())
            for group, buckets in self._histograms.items()
        }

    def minimum(self, group: Hashable) -> float:
        return self._histograms[group]["low"].iloc[0].item()

    def at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], float]:
        """Return the value at each ``(group, rank)``, where rank 0 is the group's smallest value."""
        brackets = {
            (group, rank): _find_rank_bracket(self._histograms[group], group, 0, rank)
            for group, rank in ranks
        }
        while unresolved := list(
            {bracket for bracket in brackets.values() if bracket.low < bracket.high}
        ):
            refined = self._zoom(unresolved)
            for (group, rank), bracket in brackets.items():
                if bracket in refined:
                    brackets[group, rank] = _find_rank_bracket(
                        refined[bracket], group, bracket.below, rank
                    )
        return {key: bracket.low for key, bracket in brackets.items()}

    def quantiles(self, probabilities: Sequence[float]) -> dict[Hashable, list[float]]:
        """Compute each group's quantiles. Probability p maps to rank p * (n - 1), with linear interpolation."""
        positions = {
            group: [p * (count - 1) for p in probabilities]
            for group, count in self.counts.items()
        }
        values = self.at(
            (group, rank)
            for group in positions
            for position in positions[group]
            for rank in (math.floor(position), math.ceil(position))
        )

        def interpolate(group: Hashable, position: float) -> float:
            lower = values[group, math.floor(position)]
            upper = values[group, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        return {
            group: [interpolate(group, position) for position in positions[group]]
            for group in positions
        }

    def _zoom(self, brackets: list[_RankBracket]) -> dict[_RankBracket, pd.DataFrame]:
        dtypes = dict(self._values.dtypes)
        bounds_df = create_inline_table(
            self._values.sparkSession,
            [
                (idx, bracket.group, bracket.low, bracket.high)
                for idx, bracket in enumerate(brackets)
            ],
            f"bracket int, group {dtypes['group']}, low {dtypes['value']}, high {dtypes['value']}",
        )
        in_range_df = self._values.join(broadcast(bounds_df), "group").where(
            "value BETWEEN low AND high"
        )
        histograms = _histograms(
            in_range_df,
            "bracket",
            f"int((value - low) / (high - low) * {REFINEMENT_BUCKETS})",
        )
        return {brackets[idx]: buckets for idx, buckets in histograms.items()}


def _histograms(
    values: DataFrame, by: str, bucket_expr: str
) -> dict[Hashable, pd.DataFrame]:
    """Collect the non-empty buckets for each value of ``by``, in ascending order."""
    buckets_df = values.groupBy(by, expr(f"{bucket_expr} AS bucket")).agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(weight) AS count"),
    )
    return dict(iter(buckets_df.toArrow().to_pandas().sort_values("low").groupby(by)))


def _find_rank_bracket(
    buckets: pd.DataFrame, group: Hashable, offset: int, rank: int
) -> _RankBracket:
    """Find the bucket containing ``rank``, given that ``offset`` values precede the first bucket."""
    counts = buckets["count"].to_numpy()
    idx = int((offset + counts.cumsum()).searchsorted(rank, side="right"))
    low = buckets["low"].iloc[idx].item()
    high = buckets["high"].iloc[idx].item()
    return _RankBracket(group, low, high, offset + int(counts[:idx].sum()))
