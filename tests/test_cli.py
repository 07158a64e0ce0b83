"""Tests for the CLI and the README's job list."""

from pathlib import Path

import pytest

from tests.comparing import rows
from voltsift import cli
from voltsift.sources.tables import OutputFolder


def test_help_describes_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ("fault_study_end_to_end", "stream_score_days", "exact quartiles")
    )


def test_run_job_writes_result_alongside_job_tables(spark, tiny_data, tmp_path):
    result_df = cli.run_job(spark, "index_labels", tiny_data, str(tmp_path))
    outputs = OutputFolder(spark, str(tmp_path))
    assert rows(outputs.table("results/index_labels").read()) == rows(result_df)
    class_counts_df = result_df.groupBy(
        "target_multiclass", "target_multiclass_index"
    ).count()
    class_list_df = (
        outputs.table("class_list").read().select("label", "label_index", "n_days")
    )
    assert sorted(rows(class_list_df)) == sorted(rows(class_counts_df))


@pytest.mark.parametrize("unit", ["reading", "sample", "daily"])
def test_class_distributions_are_sorted_by_class(spark, awkward_data, unit):
    classes = [
        row[:2]
        for row in rows(cli.run_job(spark, f"{unit}_class_distribution", awkward_data))
    ]
    assert classes == sorted(classes) and len(classes) > 3


def test_show_prints_small_results_in_full_and_truncates_large_results(spark, capsys):
    for n_rows, n_shown in ((60, 60), (5000, 20)):
        cli.show(spark.range(n_rows).selectExpr("'cell' AS text"))
        assert capsys.readouterr().out.count("cell") == n_shown


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
