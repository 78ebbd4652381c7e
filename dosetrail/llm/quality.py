"""Binary document classification (e.g. high vs. low quality) by co-training on a text view and a metadata view.

Each view has its own logistic regression classifier. In every round, both score all unlabelled documents, and a sample
of each one's confident predictions is added to the other's training set as pseudo-labels. Held-out ground-truth labels
are used to calibrate the classifiers after each round and to fit the final ensemble weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    struct,
    tanh,
    when,
    xxhash64,
)

from dosetrail.llm.arrays import flatten_lists
from dosetrail.llm.frames import bounded_sample, scratch_tables
from dosetrail.llm.logistic import fit_calibration, fit_logistic
from dosetrail.llm.skew import find_hot_keys, salted_join
from dosetrail.llm.views import NUM_FEATURES, column_view, page_view, text_view
from dosetrail.workspace import materialize

VIEWS = ("text_view", "metadata_view")

CALIBRATION_SHARE = 0.3
PENALTY = 3.0

# Chi-squared critical value at p = 0.001: one irrelevant feature in a thousand reaches it by chance.
CHI_SQUARED_THRESHOLD = 10.8


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters. Training samples ``max_labelled`` rows, balanced by class, plus ``pseudo_labels`` per round."""

    rounds: int = 3
    confidence: float = 0.97
    max_labelled: int = 8000
    pseudo_labels: int = 1000
    max_features: int = 256


@dataclass(frozen=True)
class ViewClassifier:
    """Calibrated classifier for one view. Log odds are ``intercept`` plus the ``weights`` of active ``features``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, training: pa.Table, calibration: pa.Table, max_features: int
    ) -> "ViewClassifier":
        """Fit on the features most associated with the label. Both tables have a view column and a label column.

        Features are scaled by their log ratio between the classes, so discriminative ones are regularized much less.
        """
        (values, offsets), labels = (
            flatten_lists(training[0].combine_chunks()),
            training[1].to_numpy(),
        )
        features, log_ratios = _select_top_features(
            values, np.repeat(labels, np.diff(offsets)), labels, max_features
        )
        matched = np.flatnonzero(np.isin(values, features, kind="table"))
        inputs = np.zeros((len(labels), len(features)), bool)
        inputs[
            np.searchsorted(offsets, matched, "right") - 1,
            np.searchsorted(features, values[matched]),
        ] = True
        weights, intercept = fit_logistic(inputs * log_ratios, labels, PENALTY)
        model = cls(features, weights * log_ratios, intercept)
        if not len(calibration):
            return model
        (slope,), shift = fit_calibration(
            model.log_odds(calibration[0].combine_chunks()), calibration[1].to_numpy()
        )
        return cls(features, slope * model.weights, slope * model.intercept + shift)

    def log_odds(self, views: pa.Array) -> np.ndarray:
        values, offsets = flatten_lists(views)
        matched = np.flatnonzero(np.isin(values, self.features, kind="table"))
        weights = self.weights[np.searchsorted(self.features, values[matched])]
        return (
            np.bincount(
                np.searchsorted(offsets, matched, "right") - 1, weights, len(views)
            )
            + self.intercept
        )


@dataclass(frozen=True)
class CoTrainedModel:
    """Per-view classifiers, the coefficients that combine their log odds, and pseudo-label counts per view."""

    classifiers: tuple[ViewClassifier, ...]
    weights: tuple[float, ...]
    intercept: float
    pseudo_labels: tuple[int, ...]


def classify_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    pages_df: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata: Sequence[str] = ("source", "lang"),
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its positive-class probabilities for each target.

    ``<target>_score`` combines the per-view ``<target>_text`` and ``<target>_metadata``. A target with no labels scores
    0.5 on every row. Null text is treated as empty, long texts are not truncated, duplicate rows get identical scores,
    and empty input gives empty output. No other column is read or returned, regardless of its name.
    See ``build_document_views`` for the input schemas.
    """
    with scratch_tables(docs_df.sparkSession) as store:
        views_df = store(
            build_document_views(docs_df, labels_df, pages_df, targets, metadata)
        )
        logit_cols, probability_cols = [], []
        for target in targets:
            model = co_train(views_df, col("labels")[target], settings)
            names = [f"{target}_{view.removesuffix('_view')}" for view in VIEWS]
            logit_cols += [
                column.alias(name)
                for column, name in zip(_log_odds(model.classifiers), names)
            ]
            combined = (
                sum(weight * col(name) for weight, name in zip(model.weights, names))
                + model.intercept
            )
            probability_cols.append(_sigmoid(combined).alias(f"{target}_score"))
            probability_cols += [_sigmoid(col(name)).alias(name) for name in names]
        return materialize(
            views_df.select("doc_id", *logit_cols).select("doc_id", *probability_cols)
        )


def build_document_views(
    docs_df: DataFrame,
    labels_df: DataFrame,
    pages_df: DataFrame,
    targets: Sequence[str],
    metadata: Sequence[str],
) -> DataFrame:
    """Return each row's ``doc_id``, both feature views, and a ``labels`` struct of boolean targets.

    ``labels_df`` has ``doc_id`` and a 0/1 column per target; documents with null or conflicting labels are unlabelled.
    ``pages_df`` has ``doc_id``, ``url`` and ``html``; pages are optional and are deduplicated to one per document.
    ``metadata`` names columns of ``docs_df``. Rows with a null id match no label or page, but are still scored.
    """
    join_key = struct(col("doc_id").cast("bigint").alias("id")).alias("key")
    has_id = col("doc_id").isNotNull()
    label_aggs = [
        when(F.min(name) == F.max(name), F.max(name).cast("boolean")).alias(name)
        for name in targets
    ]
    doc_labels_df = (
        labels_df.filter(has_id)
        .groupBy(join_key)
        .agg(struct(*label_aggs).alias("labels"))
    )
    doc_pages_df = (
        pages_df.filter(has_id)
        .select(join_key, page_view().alias("page"))
        .groupBy("key")
        .agg(F.min("page").alias("page"))
    )
    views_df = docs_df.select(
        join_key,
        "doc_id",
        text_view().alias("text_view"),
        column_view(metadata).alias("columns"),
    )
    hot_keys = find_hot_keys(docs_df.select(join_key), "key")
    joined_df = salted_join(
        views_df,
        doc_labels_df.join(doc_pages_df, "key", "full"),
        ["key"],
        hot_keys,
        F.hash("text_view"),
    )
    return joined_df.selectExpr(
        "doc_id",
        "text_view",
        "columns || coalesce(page, array()) AS metadata_view",
        "labels",
    )


def co_train(
    views_df: DataFrame,
    label: Column,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> CoTrainedModel:
    """Co-train on the materialized output of ``build_document_views``. ``label`` is boolean, or null if unlabelled."""
    df = views_df.select(
        *VIEWS, label.alias("label"), xxhash64("doc_id", *VIEWS).alias("draw")
    )
    labelled = bounded_sample(
        df.filter("label IS NOT NULL"), settings.max_labelled, col("draw"), col("label")
    )
    labelled = labelled.withColumn("order", xxhash64("draw")).toArrow().sort_by("order")
    # Stratified sampling overrepresents the minority class, so shift the log odds to restore the class prior.
    totals = dict(df.groupBy("label").count().collect())
    sampled = np.bincount(labelled["label"], minlength=2)
    prior_shift = math.log(
        (totals.get(True, 0) + 1)
        / (sampled[1] + 1)
        * (sampled[0] + 1)
        / (totals.get(False, 0) + 1)
    )
    split = int(CALIBRATION_SHARE * len(labelled))
    held_out = [_select_view_examples(labelled[:split], view) for view in VIEWS]
    training = [_select_view_examples(labelled[split:], view) for view in VIEWS]

    def fit_classifiers() -> tuple[ViewClassifier, ...]:
        fitted = (
            ViewClassifier.fit(*tables, settings.max_features)
            for tables in zip(training, held_out)
        )
        return tuple(
            replace(clf, intercept=clf.intercept + prior_shift) for clf in fitted
        )

    classifiers = fit_classifiers()
    for round_idx in range(settings.rounds if split else 0):
        pseudo_labels = _sample_pseudo_labels(
            df.filter("label IS NULL"), classifiers, settings, round_idx
        )
        for i, view in enumerate(VIEWS):
            new_examples = pseudo_labels.filter(
                pseudo_labels["student"].to_numpy() == view
            )
            training[i] = pa.concat_tables(
                [training[i], _select_view_examples(new_examples, "view")]
            )
        classifiers = fit_classifiers()

    logits = np.column_stack(
        [
            clf.log_odds(table[0].combine_chunks())
            for clf, table in zip(classifiers, held_out)
        ]
    )
    weights, intercept = (
        fit_calibration(logits, held_out[0][1].to_numpy())
        if split
        else (np.full(2, 0.5), 0.0)
    )
    pseudo_label_counts = tuple(
        len(table) - len(labelled[split:]) for table in training
    )
    return CoTrainedModel(
        classifiers,
        tuple(weights.tolist()),
        intercept + prior_shift,
        pseudo_label_counts,
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: Sequence[ViewClassifier],
    settings: CoTrainingSettings,
    number: int,
) -> pa.Table:
    """Sample pseudo-labels for round ``number``, stratified by ``student`` and ``label``.

    Each row pairs the student's ``view`` of a document with a label that the other view predicted confidently.
    """
    logit_cols = [
        column.alias(f"by_{view}")
        for column, view in zip(_log_odds(classifiers), VIEWS)
    ]
    stack_args = ", ".join(
        f"'{student}', {student}, by_{teacher}"
        for teacher, student in (VIEWS, VIEWS[::-1])
    )
    scored_df = unlabelled_df.select("*", *logit_cols).selectExpr(
        "draw", f"stack(2, {stack_args}) AS (student, view, odds)"
    )
    confident_df = scored_df.filter(
        _sigmoid(F.abs("odds")) >= settings.confidence
    ).withColumn("label", col("odds") > 0)
    sample_key = xxhash64("draw", lit(number))
    stratum = expr("concat(student, string(label))")
    return (
        bounded_sample(confident_df, settings.pseudo_labels, sample_key, stratum)
        .toArrow()
        .sort_by("draw")
    )


def _select_view_examples(table: pa.Table, view: str) -> pa.Table:
    return pa.table(
        {"view": table[view].cast(pa.list_(pa.int32())), "label": table["label"]}
    )


def _select_top_features(
    values: np.ndarray, is_positive: np.ndarray, labels: np.ndarray, max_features: int
) -> tuple:
    """Return the top significant features by Yates-corrected chi-squared, sorted by id, and their log ratios."""
    occurrences = np.bincount(values, minlength=NUM_FEATURES)
    candidates = np.flatnonzero(occurrences > 1)
    counts = occurrences[candidates]
    pos_counts = np.bincount(values[is_positive], minlength=NUM_FEATURES)[candidates]
    pos_rate = labels.sum() / max(len(labels), 1)
    variance = counts * pos_rate * (1 - pos_rate) * (1 - counts / max(len(labels), 1))
    chi_squared = np.maximum(
        np.abs(pos_counts - counts * pos_rate) - 0.5, 0
    ) ** 2 / np.maximum(variance, 1e-9)
    top_idx = np.argsort(-chi_squared, kind="stable")[:max_features]
    top_idx = np.sort(top_idx[chi_squared[top_idx] >= CHI_SQUARED_THRESHOLD])
    ratios = (pos_counts[top_idx] / pos_rate + 1) / (
        (counts - pos_counts)[top_idx] / (1 - pos_rate) + 1
    )
    return candidates[top_idx].astype(np.int32), np.log(ratios)


def _log_odds(classifiers: Sequence[ViewClassifier]) -> list[Column]:
    def score_view(classifier: ViewClassifier, view: str) -> Column:
        def score_batch(views: pa.Array) -> pa.Array:
            return pa.array(classifier.log_odds(views))

        return arrow_udf(score_batch, "double").asNondeterministic()(view)

    return list(map(score_view, classifiers, VIEWS))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
