"""Tests for the command-line interface."""

import pytest

from hintlens import cli
from tests.compare import collect_sorted_tuples


@pytest.mark.parametrize(
    ("text", "bounds"),
    [
        ("5", (5, 5)),
        ("1:10", (1, 10)),
        ("8:", (8, None)),
        (":3", (None, 3)),
        ("all", (None, None)),
    ],
)
def test_parse_bounds(text, bounds):
    assert cli.parse_bounds(text) == bounds


def test_help_includes_query_descriptions():
    assert "The attempts study" in cli.build_parser().format_help()


def test_study_accepts_log_path_and_range_options(spark, small_data, tmp_path):
    range_args = ["--weeks", "all", "--problems", "1:", "--parts", ":99"]
    log_path = f"{small_data}/attempt_log.parquet"
    cli.main(
        [
            "hint_effect_by_attempts",
            log_path,
            *range_args,
            "--save",
            str(tmp_path / "ranged"),
        ]
    )
    cli.main(["attempt_summary", small_data, "--save", str(tmp_path / "whole")])
    scoped_df, full_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("ranged", "whole")
    )
    assert collect_sorted_tuples(scoped_df) == collect_sorted_tuples(full_df)


def test_runs_custom_sql_with_named_parameters(spark, small_data, capsys):
    sql = "SELECT :greeting AS said, count(*) > 0 AS some FROM student"
    cli.main(["query_views", small_data, "--sql", sql, "--args", "greeting=a=b"])
    assert "|a=b |true|" in capsys.readouterr().out


def test_wrong_input_table_raises_value_error(spark, small_data):
    with pytest.raises(ValueError, match="holds no table attempt_log"):
        cli.main(["hint_events", f"{small_data}/submissions.parquet"])
