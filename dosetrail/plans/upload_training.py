"""Train models on tables ingested from CSV uploads."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count_distinct, expr

from dosetrail.functions.sql import literal, map_lookup, quoted
from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.families import get_family
from dosetrail.ml.preprocessing import AdvancedPreprocessor
from dosetrail.ml.search import SearchSettings
from dosetrail.operators.features import FeatureRoles, filter_labelled, require_columns
from dosetrail.operators.ranking import add_running_total
from dosetrail.plans.ingest import RECORD_KEY, load_layouts
from dosetrail.plans.training import (
    LOGISTIC,
    TunedModel,
    has_both_classes,
    tune_models,
    build_weight_table,
)
from dosetrail.schema import METADATA_COLUMNS, CATEGORICAL_FEATURES, FEATURES, TARGET
from dosetrail.sources.tables import replace_table
from dosetrail.workspace import (
    parallel_map,
    materialize,
    create_inline_table,
    new_scratch_path,
)

LAYOUT_WEIGHT_SCHEMA = (
    "layout string, feature string, weight double, n_train bigint, objective double"
)

# Reserved by the training pipeline. Clinic columns with these names are renamed to avoid collisions.
_RESERVED_COLUMNS = (
    *METADATA_COLUMNS,
    "features",
    "feature",
    "value",
    "label",
    "draw",
    "probability",
    "prediction",
)


def add_record_ids(df: DataFrame, key: str) -> DataFrame:
    """Add ``key`` as a 1-based sequential id ordered by file and record. Numeric file names sort numerically."""
    sort_keys = ("try_cast(substring_index(file, '.', 1) AS bigint)", *RECORD_KEY)
    partitioned_df = materialize(
        df.repartitionByRange(*map(expr, sort_keys)).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    return add_running_total(partitioned_df, key, ", ".join(sort_keys), "_range").drop(
        "_range"
    )


def train_from_table(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    family_name: str,
    settings: SearchSettings = SearchSettings(),
) -> tuple[TunedModel, int] | None:
    """Tune a model family on the ``load_features`` output at ``table_path``, and save the refitted best model.

    Returns the model and its training row count. Returns ``None`` without saving if either class is missing.
    """
    family = get_family(family_name)
    features_df = spark.read.parquet(f"{table_path}/rows")
    require_columns(features_df, (*RECORD_KEY, settings.target))
    if not has_both_classes(features_df, settings.target):
        return None
    train_df = materialize(
        add_record_ids(filter_labelled(features_df, settings.target), settings.key)
    )
    (tuned_model,), prepared = tune_models([family.name], train_df, settings=settings)
    tuned_model.classifier.save(model_path)
    return tuned_model, prepared.size


def train_layouts(
    spark: SparkSession, input_dir: str, output_dir: str, c: float = 1.0
) -> DataFrame:
    """Fit logistic regression for each layout (feature set) uploaded to ``input_dir``, and return the weights.

    Each layout is trained only on its own records and is skipped if either class is missing. Writes the ingested
    tables under ``output_dir``, plus each layout's ``model``, ``features`` (with column names and roles) and
    ``weights`` in ``layouts/<id>``.
    """
    df = filter_labelled(load_layouts(spark, input_dir, output_dir)).selectExpr(
        "*", "left(sha2(to_json(layout), 256), 16) AS id"
    )
    df, staging_path = add_record_ids(df, "row_id"), new_scratch_path(spark, "layouts")
    df.write.partitionBy("id").parquet(staging_path)
    df = spark.read.schema(df.schema).parquet(staging_path)
    layouts = (
        df.groupBy("id", "layout")
        .agg(count_distinct(TARGET).alias("classes"))
        .filter("classes = 2")
        .collect()
    )

    def train(layout: Row) -> DataFrame:
        return _train_layout(
            df.filter(df.id == layout.id),
            layout.layout,
            f"{output_dir}/layouts/{layout.id}",
            c,
        )

    return reduce(
        DataFrame.union,
        parallel_map(spark, train, layouts),
        create_inline_table(spark, [], LAYOUT_WEIGHT_SCHEMA),
    )


def _train_layout(
    df: DataFrame, features: Sequence[str], output_dir: str, c: float
) -> DataFrame:
    columns = {name: _safe_column_name(name) for name in features}
    feature_exprs = [
        f"{_feature_value_sql(name)} AS {quoted(column)}"
        for name, column in columns.items()
    ]
    roles = FeatureRoles.of(columns.values())
    prepared = PreparedRows.of(
        AdvancedPreprocessor(roles), df.selectExpr("row_id", TARGET, *feature_exprs)
    )
    classifier = prepared.fit(get_family(LOGISTIC), c=c)
    classifier.save(f"{output_dir}/model")

    metadata_rows = [
        (name, column, roles.by_name()[column]) for name, column in columns.items()
    ]
    metadata_df = create_inline_table(
        df.sparkSession, metadata_rows, "feature string, column string, role string"
    )
    replace_table(metadata_df.coalesce(1), f"{output_dir}/features")
    original_name_expr = map_lookup(
        "feature",
        {f"num__{column}": f"num__{name}" for name, column in columns.items()},
    )
    weights_df = build_weight_table(prepared, classifier, c).selectExpr(
        f"{literal(','.join(features))} AS layout",
        f"coalesce({original_name_expr}, feature) AS feature",
        *("weight", "n_train", "objective"),
    )
    return replace_table(weights_df.coalesce(1), f"{output_dir}/weights")


def _safe_column_name(feature: str) -> str:
    """Return the feature name if it is a safe column name, otherwise a hex-encoded alias."""
    is_safe = (
        re.fullmatch("[a-z][a-z0-9_]*", feature) and feature not in _RESERVED_COLUMNS
    )
    return feature if is_safe else f"extra_{feature.encode().hex()}"


def _feature_value_sql(feature: str) -> str:
    lookup = f"try_element_at(extras, {literal(feature)})"
    if feature not in FEATURES:
        return lookup
    return (
        f"coalesce({feature}, string({lookup}))"
        if feature in CATEGORICAL_FEATURES
        else f"coalesce({feature}, {lookup})"
    )
