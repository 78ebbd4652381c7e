"""Medication-adherence jobs on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dosetrail.functions.labels import DOSE_LABELS, STAGE_LABELS
from dosetrail.ml.families import FAMILY_NAMES
from dosetrail.ml.search import SearchSettings
from dosetrail.operators.features import derive_features
from dosetrail.operators.splits import SEED, TRAIN_RATIO
from dosetrail.plans import ingest, serving
from dosetrail.plans.datasets import write_datasets
from dosetrail.plans.feature_table import merge_entries
from dosetrail.plans.resumable_search import continue_search
from dosetrail.plans.retraining import retrain
from dosetrail.plans.training import SERVED_FAMILY, compare_and_save, train_and_save
from dosetrail.plans.upload_training import train_from_table, train_layouts
from dosetrail.queries import (
    evaluation,
    features,
    files,
    preprocessing,
    reports,
    scoring,
    streams,
    training,
)
from dosetrail.session import get_session
from dosetrail.sources.days import read_patient_days
from dosetrail.sources.models import load_model
from dosetrail.sources.tables import REQUEST_SCHEMA
from dosetrail.streaming.ingest import watch_uploads
from dosetrail.streaming.scoring import serve_requests

LABELS = {"stages": STAGE_LABELS, "doses": DOSE_LABELS}
LOADERS = {
    "features": ingest.load_features,
    "basic": ingest.load_basic_features,
    "raw": ingest.load_records,
}
QUERIES = {
    name: function
    for module in (
        evaluation,
        features,
        files,
        preprocessing,
        reports,
        scoring,
        streams,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MAX_DISPLAY_ROWS = 200


def _settings(path: str) -> SearchSettings:
    return SearchSettings(**json.loads(Path(path).read_text()))


# argparse settings for each option. All other command parameters become positional arguments.
OPTIONS = {
    "ratio": {
        "type": float,
        "default": TRAIN_RATIO,
        "help": "share of the rows to train on",
    },
    "seed": {"type": int, "default": SEED, "help": "seed of the shuffle"},
    "recipe": {
        "choices": LOADERS,
        "default": "features",
        "help": "what to store of each record",
    },
    "family": {
        "choices": FAMILY_NAMES,
        "default": SERVED_FAMILY,
        "help": "kind of model",
    },
    "families": {
        "choices": FAMILY_NAMES,
        "nargs": "+",
        "default": FAMILY_NAMES,
        "help": "kinds of model",
    },
    "settings": {
        "type": _settings,
        "default": SearchSettings(),
        "help": "JSON file of grids, target and folds",
    },
    "exclude": {"nargs": "+", "default": (), "help": "features to leave out"},
    "max_fits": {"type": int, "help": "stop after this many fits"},
    "labels": {
        "choices": LABELS,
        "default": "stages",
        "help": "how to name the predicted classes",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "save_to": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def make_datasets(
    spark: SparkSession,
    entries: str,
    patients: str,
    output: str,
    ratio: float,
    seed: int,
) -> None:
    """Join diary entries to patients, shuffle, and write training and test CSV folders."""
    write_datasets(
        spark.read.parquet(entries), spark.read.parquet(patients), output, ratio, seed
    )


def load_uploads(spark: SparkSession, folder: str, output: str, recipe: str) -> None:
    """Load a folder of CSV uploads into a table."""
    LOADERS[recipe](spark, folder, output)


def watch(spark: SparkSession, folder: str, output: str, every: str | None) -> None:
    """Append each new CSV upload in a folder to the training table."""
    watch_uploads(spark, folder, output, every=every).awaitTermination()


def merge_diary(spark: SparkSession, entries: str, patients: str, output: str) -> None:
    """Merge a batch of diary entries into the stored feature table."""
    merge_entries(spark.read.parquet(entries), spark.read.parquet(patients), output)


def train(spark: SparkSession, days: str, model: str, family: str) -> None:
    """Train and save a model of the given family without hyperparameter tuning."""
    train_and_save(
        derive_features(read_patient_days(spark, days), training=True), model, family
    )


def train_table(
    spark: SparkSession, table: str, model: str, family: str, settings: SearchSettings
) -> None:
    """Tune and save a model of the given family using the feature table written by load-uploads."""
    if not train_from_table(spark, table, model, family, settings):
        raise SystemExit(f"Nothing was saved: {table} does not hold both classes")


def train_by_layout(spark: SparkSession, folder: str, output: str) -> None:
    """Fit and save one logistic model for each set of columns in a folder of CSV uploads."""
    train_layouts(spark, folder, output)


def search(
    spark: SparkSession,
    days: str,
    output: str,
    family: str,
    settings: SearchSettings,
    max_fits: int | None,
) -> DataFrame:
    """Start or resume the grid search for one model family."""
    features_df = derive_features(
        read_patient_days(spark, days, settings.key),
        training=True,
        target=settings.target,
    )
    return continue_search(family, features_df, output, settings, max_fits).orderBy(
        "candidate", "fold"
    )


def compare(
    spark: SparkSession,
    training_days: str,
    test_days: str,
    output: str,
    families: Sequence[str],
    settings: SearchSettings,
    exclude: Sequence[str],
) -> DataFrame:
    """Tune several model families, compare them on the test set, and save the best model."""
    split_dfs = [
        read_patient_days(spark, path, settings.key)
        for path in (training_days, test_days)
    ]
    return compare_and_save(*split_dfs, output, families, settings, exclude).orderBy(
        "position"
    )


def evaluate(spark: SparkSession, days: str, model: str, output: str) -> DataFrame:
    """Score labelled rows with a stored model and report its metrics."""
    return serving.evaluate(read_patient_days(spark, days), model, output)


def score_uploads(
    spark: SparkSession, folder: str, model: str, output: str, labels: str
) -> None:
    """Score every record in a folder of CSV uploads."""
    ingest.load_predictions(
        spark, folder, load_model(spark, model), output, LABELS[labels]
    )


def answer(
    spark: SparkSession, requests: str, model: str, output: str, labels: str
) -> None:
    """Batch-score a backlog of JSON requests."""
    serving.answer_backlog(spark, requests, model, output, LABELS[labels])


def serve(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    labels: str,
    every: str | None,
) -> None:
    """Score a stream of requests arriving as Parquet files in a folder."""
    requests_df = spark.readStream.schema(REQUEST_SCHEMA).parquet(inbox)
    serve_requests(requests_df, model, output, LABELS[labels], every).awaitTermination()


def cycle(
    spark: SparkSession,
    entries: str,
    patients: str,
    requests: str,
    output: str,
    family: str,
    settings: SearchSettings,
) -> DataFrame:
    """Build the datasets, tune and save a model, and use it to score the requests."""
    return retrain(
        spark.read.parquet(entries),
        spark.read.parquet(patients),
        requests,
        family,
        output,
        settings,
    )


def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None
) -> DataFrame | None:
    """Run a named query over a folder of the standard tables."""
    if name not in QUERIES:
        raise SystemExit(
            f"Unknown query {name!r}; choose one of: {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    return result.write.parquet(save_to) if save_to else result


COMMANDS = (
    make_datasets,
    load_uploads,
    watch,
    merge_diary,
    train,
    train_table,
    train_by_layout,
    search,
    compare,
    evaluate,
    score_uploads,
    answer,
    serve,
    cycle,
    query,
)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name in list(inspect.signature(command).parameters)[1:]:
        parser.add_argument(
            f"--{name.replace('_', '-')}" if name in OPTIONS else name,
            **OPTIONS.get(name, {}),
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dosetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    arguments = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dosetrail").setLevel(logging.INFO)
    result = arguments.pop("command")(get_session(), **arguments)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
