"""CLI commands and CSV input handling."""

import pytest

from dosetrail.cli import main
from dosetrail.sources.days import read_patient_days
from tests.helpers import (
    column,
    configured,
    make_table,
    make_request_body,
    write_linear_model,
)


def test_csv_without_row_id_is_assigned_ids_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age,pulse\n3,NA\n1.0,7.5\n")
    (tmp_path / "b.csv").write_text("age,pulse\n" + "2,60\n" * 50)
    days_df = read_patient_days(spark, str(tmp_path))
    assert days_df.dtypes == [("row_id", "bigint"), ("age", "int"), ("pulse", "double")]
    assert column(days_df, "age") == [3, 1] + [2] * 50
    assert column(read_patient_days(spark, str(tmp_path / "a.csv")), "pulse") == [
        None,
        7.5,
    ]


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    csv_text = "row_id,occupation\n" + "".join(
        f'{row_id},"a, ""b"""\n' for row_id in range(2000)
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        for filename, last_value, is_split in (
            ("plain.csv", "c", True),
            ("spanning.csv", "c\nd", False),
        ):
            (tmp_path / filename).write_text(f'{csv_text}2000,"{last_value}"\n')
            days_df = read_patient_days(spark, str(tmp_path / filename))
            assert column(days_df, "occupation") == ['a, "b"'] * 2000 + [last_value]
            assert (days_df.rdd.getNumPartitions() > 1) == is_split


def test_query_command_shows_or_saves_results(spark, small_dir, tmp_path, capsys):
    main(["query", "adherence_by_band", small_dir])
    assert "taken_share" in capsys.readouterr().out
    main(["query", "best_model", small_dir, "--save-to", str(tmp_path / "best")])
    assert spark.read.parquet(str(tmp_path / "best")).count() == 1
    with pytest.raises(SystemExit, match="Unknown query"):
        main(["query", "everything", small_dir])


@pytest.mark.parametrize("command", ["answer", "serve"])
def test_scoring_commands_respect_labels_option(spark, tmp_path, command):
    make_table(spark, "score_requests", [{"body": make_request_body()}]).write.parquet(
        str(tmp_path / "in")
    )
    model_path = write_linear_model(spark, tmp_path / "model")
    main(
        [
            command,
            str(tmp_path / "in"),
            model_path,
            str(tmp_path / "out"),
            "--labels",
            "doses",
        ]
    )
    assert column(spark.read.parquet(str(tmp_path / "out" / "answers")), "label") == [
        "taken"
    ]
