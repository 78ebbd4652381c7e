"""Classification metrics.

The functions take *prediction pairs*: rows with a ``model_name``, an ``actual`` label and a ``predicted`` label.
Class 1 is the positive class, and a metric with a zero denominator evaluates to 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from dosetrail.functions.sql import quoted, with_expressions
from dosetrail.functions.values import fill_missing_category, ratio_or_zero
from dosetrail.operators.features import filter_labelled
from dosetrail.operators.joins import find_hot_keys, get_latest_per_key, salted_join
from dosetrail.schema import TARGET
from dosetrail.workspace import materialize

# A prediction other than 0 or 1 is always incorrect, so the four counts may sum to less than n.
CONFUSION_COUNT_EXPRS = {
    "n": "count(*)",
    "tp": "count_if(actual = 1 AND predicted = 1)",
    "fp": "count_if(actual = 0 AND predicted = 1)",
    "fn": "count_if(actual = 1 AND predicted != 1)",
    "tn": "count_if(actual = 0 AND predicted = 0)",
}
METRIC_EXPRS = {
    "accuracy": ratio_or_zero("tp + tn", "n"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}


def select_prediction_pairs(
    df: DataFrame, model_name: str, target: str = TARGET
) -> DataFrame:
    """Select one model's prediction pairs from rows that contain both the target and a ``prediction``."""
    pairs_df = filter_labelled(df, target).selectExpr(
        f"int({quoted(target)}) AS actual", "prediction AS predicted"
    )
    return pairs_df.withColumn("model_name", lit(model_name))


def join_predictions_to_labels(log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Deduplicate the non-null logged predictions and join them to their labelled rows on ``row_id``."""
    predictions_df = log_df.filter("predicted IS NOT NULL").distinct()
    labels_df = filter_labelled(outcomes_df).withColumnRenamed(TARGET, "actual")
    return salted_join(
        predictions_df, labels_df, "row_id", find_hot_keys(log_df, "row_id")
    )


def compute_confusion_counts(grouped_pairs: GroupedData) -> DataFrame:
    """Compute the row count and the TP, FP, FN and TN counts for each group."""
    return grouped_pairs.agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in CONFUSION_COUNT_EXPRS.items()]
    )


def add_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to a table of confusion counts."""
    return with_expressions(counts_df, METRIC_EXPRS)


def compute_binary_metrics(
    pairs_df: DataFrame, by: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each group of prediction pairs."""
    return add_metrics(compute_confusion_counts(pairs_df.groupBy(*by)))


def select_best_model(
    leaderboard_df: DataFrame, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest F1, breaking ties by ``tiebreak_cols``, or no rows if no F1 is above 0."""
    return leaderboard_df.filter("f1 > 0").orderBy(desc("f1"), *tiebreak_cols).limit(1)


def compute_cohort_metrics(pairs_df: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    """Compute each model's metrics for every combination of the cohort columns, labelling subtotals 'all'.

    ``baseline_f1`` is the F1 score of always predicting 1 on the same rows.
    """
    filled_df = with_expressions(
        pairs_df, {name: fill_missing_category(quoted(name)) for name in cohorts}
    )
    counts_df = compute_confusion_counts(filled_df.groupBy("model_name", *cohorts))
    cube_df = counts_df.cube("model_name", *cohorts).agg(
        *[F.expr(f"sum({c}) AS {c}") for c in CONFUSION_COUNT_EXPRS]
    )
    metrics_df = add_metrics(
        cube_df.filter("model_name IS NOT NULL").fillna("all", list(cohorts))
    )
    return with_expressions(
        metrics_df, {"baseline_f1": ratio_or_zero("2 * (tp + fn)", "n + tp + fn")}
    )


def _materialize_confusion_counts(pairs_df: DataFrame) -> DataFrame:
    """Materialize the confusion counts so reports can reuse them while scanning ``pairs_df`` only once."""
    return materialize(
        pairs_df.groupBy("model_name", "actual", "predicted").agg(
            F.expr("count(*) AS n")
        )
    )


def build_confusion_matrix(pairs_df: DataFrame) -> DataFrame:
    """Count each model's predictions by actual and predicted class, filling empty cells with 0."""
    counts_df = _materialize_confusion_counts(pairs_df)
    classes_df = counts_df.selectExpr(
        "model_name", "explode(array(actual, predicted)) AS actual"
    ).distinct()
    grid_df = classes_df.join(
        classes_df.withColumnRenamed("actual", "predicted"), "model_name"
    )
    return grid_df.join(
        counts_df, ["model_name", "actual", "predicted"], "left"
    ).fillna(0, ["n"])


def build_classification_report(pairs_df: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, plus macro and weighted averages and accuracy."""
    class_counts_expr = """inline(array(
        struct(actual AS class, n AS support, 0L AS claimed, IF(actual = predicted, n, 0L) AS correct),
        struct(predicted AS class, 0L AS support, n AS claimed, 0L AS correct)))"""
    totals_df = (
        _materialize_confusion_counts(pairs_df)
        .selectExpr("model_name", class_counts_expr)
        .groupBy("model_name", "class")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("support", "claimed", "correct")
            ]
        )
    )
    metric_exprs = {
        "precision": ratio_or_zero("correct", "claimed"),
        "recall": ratio_or_zero("correct", "support"),
        "f1": ratio_or_zero("2 * correct", "claimed + support"),
    }
    class_metrics_df = with_expressions(totals_df, metric_exprs)
    macro_avg = ", ".join(f"avg({name}) AS {name}" for name in metric_exprs)
    weighted_avg = ", ".join(
        f"sum({name} * support) / sum(support) AS {name}" for name in metric_exprs
    )
    accuracy = "double(NULL) AS precision, double(NULL) AS recall, sum(correct) / sum(support) AS f1"
    summary_df = class_metrics_df.groupBy("model_name").agg(
        F.expr(f"""array(
            struct('macro avg' AS class, {macro_avg}),
            struct('weighted avg' AS class, {weighted_avg}),
            struct('accuracy' AS class, {accuracy})) AS lines"""),
        F.expr("sum(support) AS pairs"),
    )
    return class_metrics_df.selectExpr(
        "model_name", "string(class) AS class", *metric_exprs, "support"
    ).unionByName(
        summary_df.selectExpr("model_name", "inline(lines)", "pairs AS support")
    )


def compare_models_pairwise(pairs_df: DataFrame) -> DataFrame:
    """Compare each pair of models on the rows that both scored, using each model's latest prediction per row.

    Rows are first aggregated by prediction pattern, which has one entry per model. Only the distinct patterns
    are exploded into model pairs, so the cost of that step does not grow with the row count.
    """
    latest_df = get_latest_per_key(
        pairs_df, ["row_id", "model_name"], ["scored_at", "prediction_id"]
    )
    patterns_df = (
        latest_df.groupBy("row_id", "actual")
        .agg(F.expr("sort_array(collect_list(struct(model_name, predicted))) AS votes"))
        .groupBy("actual", "votes")
        .agg(F.expr("count(*) AS n"))
    )
    model_pairs_df = patterns_df.selectExpr(
        "*", "posexplode(votes) AS (place, a)"
    ).selectExpr(
        "actual", "n", "a", "explode(slice(votes, place + 2, size(votes))) AS b"
    )
    conditions = {
        "shared": "true",
        "same_code": "a.predicted = b.predicted",
        "both_right": "a.predicted = actual AND b.predicted = actual",
        "only_a_right": "a.predicted = actual AND b.predicted != actual",
        "only_b_right": "a.predicted != actual AND b.predicted = actual",
        "both_wrong": "a.predicted != actual AND b.predicted != actual",
    }
    return model_pairs_df.groupBy(
        F.expr("a.model_name AS model_a"), F.expr("b.model_name AS model_b")
    ).agg(
        *[
            F.expr(f"sum(IF({condition}, n, 0L)) AS {name}")
            for name, condition in conditions.items()
        ]
    )
