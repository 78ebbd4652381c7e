"""Performance regression tests for preprocessing steps that process every cell of the feature matrix."""

from dosetrail.ml import scalers
from dosetrail.ml.encoders import MatrixAssembler
from dosetrail.operators.ranking import RankedValues
from dosetrail.workspace import materialize
from tests.helpers import collect_sorted_tuples
from tests.test_distribution import get_final_plan


def test_robust_scaler_computes_quartiles_without_string_keys(spark, monkeypatch):
    dtypes = []
    monkeypatch.setattr(
        scalers,
        "RankedValues",
        lambda values: dtypes.extend(values.dtypes) or RankedValues(values),
    )
    df = spark.range(5).selectExpr("id AS `a b`", "int(NULL) AS empty", "-id / 2 AS c")
    model = scalers.RobustScaler(df.columns).fit(df)
    assert (model.centers, model.spreads) == (
        {"a b": 2, "empty": None, "c": -1},
        {"a b": 2, "empty": None, "c": 1},
    )
    assert "string" not in dict(dtypes).values()


def test_cell_value_lookup_avoids_interpreted_lambdas(spark, capsys):
    assembler = MatrixAssembler(["a"], {"kind": 3}, (), ["rest"])
    df = spark.range(2).selectExpr(
        "id", "2 * id AS a", "int(2 * id) AS kind", "nullif(id, 0) AS rest"
    )
    cells_df = assembler.cells(materialize(assembler.transform(df)), "id")
    assert collect_sorted_tuples(cells_df) == [
        (0, 0, 0),
        (0, 1, 1),
        (0, 4, None),
        (1, 0, 2),
        (1, 3, 1),
        (1, 4, 1),
    ]
    (plan_node,) = [
        line
        for line in get_final_plan(cells_df, capsys).splitlines()
        if "array_position" in line
    ]
    assert "lambda" not in plan_node
