"""Tests for checkpoint cleanup in shared storage during a cross-validated search."""

import time
from pathlib import Path
from urllib.parse import urlparse

from dosetrail.ml import search
from dosetrail.ml.families import get_family
from dosetrail.ml.preprocessing import AdvancedPreprocessor
from dosetrail.ml.search import CrossValidation, SearchSettings, get_pending_fits
from dosetrail.operators.features import FeatureRoles
from dosetrail.workspace import get_shared_root
from tests.test_training import NUMERIC_FEATURES, make_synthetic_training_data


def test_large_input_releases_checkpoints_between_folds_without_changing_scores(
    spark, monkeypatch
):
    df = make_synthetic_training_data(spark, 102, 4).selectExpr(
        "* EXCEPT (noise)", "IF(row_id % 5 = 0, NULL, noise) AS noise"
    )
    settings = SearchSettings(
        folds=2, grids={"random_forest": {"max_depth": [2], "trees": [2]}}
    )
    cross_validation = CrossValidation(
        df, AdvancedPreprocessor(FeatureRoles(NUMERIC_FEATURES)), settings
    )
    fits = get_pending_fits(get_family("random_forest"), settings)
    root = Path(urlparse(get_shared_root(spark)).path)
    existing_checkpoints = set(root.glob("rdd-*"))
    fold_checkpoints = []

    def record_checkpoints(_):
        deadline = time.monotonic() + 20
        while (
            fold_checkpoints
            and any(path.exists() for path in fold_checkpoints[0])
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        fold_checkpoints.append(set(root.glob("rdd-*")) - existing_checkpoints)

    with monkeypatch.context() as patch:
        patch.setattr(search, "ROWS_AT_ONCE", 100, raising=False)
        sequential_scores = cross_validation.run(fits, record_checkpoints)
    assert fold_checkpoints[0] and not fold_checkpoints[0] & fold_checkpoints[1]
    assert sequential_scores == cross_validation.run(fits)
