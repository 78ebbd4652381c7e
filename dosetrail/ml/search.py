"""Grid search scored by cross-validated F1.

Spark ML's ``CrossValidator`` would refit the preprocessing for every candidate and report only averages. Here
each fold is preprocessed once for all families, and all candidates of a family are fitted and scored together.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from threading import Semaphore
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dosetrail.functions.sql import map_lookup, quoted
from dosetrail.functions.values import ratio_or_zero
from dosetrail.ml.classifier import PreparedRows, apply_models
from dosetrail.ml.families import PARAMETER_TYPES, ModelFamily, Grid, TreeLimits
from dosetrail.ml.preprocessing import Preprocessor
from dosetrail.operators.metrics import compute_confusion_counts
from dosetrail.operators.neighbors.index import PROBES
from dosetrail.operators.splits import FOLDS, assign_folds
from dosetrail.schema import TARGET
from dosetrail.workspace import (
    parallel_map,
    materialize,
    release_unused_storage,
    create_inline_table,
)

log = logging.getLogger(__name__)

SCORE_SCHEMA = "model string, candidate int, fold int, positives bigint, negatives bigint, tp bigint, fp bigint"

# Row budget across concurrent folds, since preprocessing each fold materializes several copies of the table.
ROWS_AT_ONCE = 5_000_000


class FoldScore(NamedTuple):
    """Validation counts for one candidate on one held-out fold."""

    model: str
    candidate: int
    fold: int
    positives: int
    negatives: int
    tp: int
    fp: int


@dataclass(frozen=True)
class SearchSettings(TreeLimits):
    """Grid search configuration. ``grids`` overrides the default parameter grids by family name.

    Imputation uses approximate nearest neighbours, searching ``probes`` regions in addition to a row's own.
    Set ``probes`` to None for an exact search.
    """

    key: str = "row_id"
    target: str = TARGET
    folds: int = FOLDS
    grids: Mapping[str, Grid] = field(default_factory=dict)
    probes: int | None = PROBES
    parallel_fits: int = 16

    def candidates(self, family: ModelFamily) -> dict[int, dict]:
        return family.candidates(self.grids.get(family.name))

    def describe(self, family: ModelFamily) -> list:
        """Return everything that determines a family's results, other than the input data."""
        limits = [self.max_bins, self.forest_rows, self.probes]
        return [
            family.name,
            self.key,
            self.target,
            self.folds,
            limits,
            self.candidates(family),
        ]


@dataclass(frozen=True)
class FitJob:
    """A training job for one or more candidates of a model family on one fold."""

    family: ModelFamily
    fold: int
    candidates: dict[int, dict]


def _score(
    jobs: Sequence[FitJob], rows: PreparedRows, settings: SearchSettings
) -> list[FoldScore]:
    """Fit and score jobs with the same fold and family group as a single batch."""
    models = rows.fit_together(
        [(job.family, params) for job in jobs for params in job.candidates.values()],
        settings,
    )
    predictions_df = apply_models(models, rows.held_out).selectExpr(
        "place", f"{quoted(settings.target)} AS actual", "prediction AS predicted"
    )
    confusion_rows = compute_confusion_counts(predictions_df.groupBy("place")).collect()
    counts = {
        row.place: (row.tp + row.fn, row.fp + row.tn, row.tp, row.fp)
        for row in confusion_rows
    }
    score_keys = [
        (job.family.name, candidate_id, job.fold)
        for job in jobs
        for candidate_id in job.candidates
    ]
    return [
        FoldScore(*key, *counts.get(index, (0, 0, 0, 0)))
        for index, key in enumerate(score_keys)
    ]


def get_pending_fits(
    family: ModelFamily,
    settings: SearchSettings,
    done: Collection[tuple[int, int]] = (),
) -> list[FitJob]:
    """Return jobs covering every ``(candidate, fold)`` pair that is not in ``done``."""
    jobs = {}
    for candidate_id, params in settings.candidates(family).items():
        group = None if family.shares_work else candidate_id
        for fold in range(settings.folds):
            if (candidate_id, fold) not in done:
                jobs.setdefault((group, fold), FitJob(family, fold, {})).candidates[
                    candidate_id
                ] = params
    return list(jobs.values())


def _group_fits(jobs: Sequence[FitJob]) -> list[list[FitJob]]:
    groups = {}
    for job in jobs:
        groups.setdefault((job.family.group, job.fold), []).append(job)
    return list(groups.values())


class CrossValidation:
    """Runs cross-validation on labelled rows that are split into stratified folds and materialized once."""

    def __init__(
        self, features: DataFrame, preprocessor: Preprocessor, settings: SearchSettings
    ):
        self.preprocessor = preprocessor
        self.settings = settings
        input_df = features.select(
            *map(quoted, (settings.key, settings.target, *preprocessor.inputs))
        )
        self.rows = materialize(
            assign_folds(input_df, settings.key, settings.target, settings.folds)
        )

    def run(
        self,
        jobs: Sequence[FitJob],
        on_finish: Callable[[list[FoldScore]], None] | None = None,
    ) -> list[FoldScore]:
        """Run the jobs concurrently, passing each job group's scores to ``on_finish`` as it completes.

        Jobs on the same fold are grouped by family, with all boosted families in one group. For large tables, folds are
        processed in batches, and intermediate storage is released between batches.
        """
        folds = sorted({job.fold for job in jobs})
        scores = []
        folds_per_batch = max(ROWS_AT_ONCE // max(self.rows.count(), 1), 1)
        for offset in range(0, len(folds), folds_per_batch):
            if offset:
                release_unused_storage(self.rows.sparkSession)
            batch_jobs = [
                job for job in jobs if job.fold in folds[offset:][:folds_per_batch]
            ]
            scores += self._run_together(
                batch_jobs, on_finish, release=folds_per_batch < len(folds)
            )
        return scores

    def _run_together(
        self, jobs: Sequence[FitJob], on_finish: Callable | None, release: bool
    ) -> list[FoldScore]:
        def run_group(group: Sequence[FitJob]) -> list[FoldScore]:
            with semaphores[group[0].family.group]:
                scores = _score(group, prepared_folds[group[0].fold], self.settings)
            for job in group:
                log.info(
                    "Scored %s candidates %s on fold %d",
                    job.family.name,
                    list(job.candidates),
                    job.fold,
                )
            if on_finish:
                on_finish(scores)
            return scores

        spark = self.rows.sparkSession
        folds = sorted({job.fold for job in jobs})
        semaphores = {
            job.family.group: Semaphore(job.family.parallel_fits) for job in jobs
        }
        prepared_folds = dict(zip(folds, parallel_map(spark, self._prepare, folds)))
        if release:
            release_unused_storage(spark)
        return list(
            chain.from_iterable(
                parallel_map(
                    spark, run_group, _group_fits(jobs), self.settings.parallel_fits
                )
            )
        )

    def _prepare(self, fold: int) -> PreparedRows:
        """Preprocess one fold, fitting only on the other folds to avoid data leakage."""
        train_df = self.rows.filter(f"fold != {fold}")
        validation_df = self.rows.filter(f"fold = {fold}")
        return PreparedRows.of(
            self.preprocessor,
            train_df,
            validation_df,
            self.settings.key,
            self.settings.target,
        )


def build_score_table(spark: SparkSession, scores: Sequence[FoldScore]) -> DataFrame:
    return create_inline_table(spark, scores, SCORE_SCHEMA)


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Add per-fold ``f1``, per-candidate ``mean_f1`` and ``is_best``, breaking ties by lowest candidate ID.

    Folds are summed in a fixed order so that candidates with equal scores get exactly equal means.
    """
    window_spec = (
        "ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    best_candidate_expr = (
        "first(candidate) OVER (PARTITION BY model ORDER BY mean_f1 DESC, candidate)"
    )
    return (
        scores.selectExpr(
            "*", f"{ratio_or_zero('2 * tp', 'tp + fp + positives')} AS f1"
        )
        .selectExpr(
            "*",
            f"avg(f1) OVER (PARTITION BY model, candidate {window_spec}) AS mean_f1",
        )
        .selectExpr("*", f"candidate = {best_candidate_expr} AS is_best")
    )


def build_search_report(
    scores: DataFrame, family: ModelFamily, settings: SearchSettings
) -> DataFrame:
    """Return one family's ranked scores, with each candidate's hyperparameters as columns."""
    candidates = settings.candidates(family)
    param_values = {
        name: {
            candidate_id: params[name] for candidate_id, params in candidates.items()
        }
        for name in family.grid
    }
    param_exprs = [
        f"CAST({map_lookup('candidate', param_values[name])} AS {sql_type}) AS {name}"
        for name, sql_type in PARAMETER_TYPES.items()
        if name in param_values
    ]
    return rank_candidates(scores).selectExpr(
        "candidate", "fold", *param_exprs, "* EXCEPT (model, candidate, fold)"
    )
