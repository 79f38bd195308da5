"""Tests for listing and running jobs from the command line."""

from pathlib import Path

import pytest

from storepulse.__main__ import main
from storepulse.jobs import JOBS
from tests.tables import read_published_csv, read_published_parquet


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


def test_publishing_job_writes_tables_and_saves_result_when_requested(
    spark, awkward_dir, output_dir
):
    main(
        [
            "run",
            "batch_daily_metrics",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "--save-result",
        ]
    )
    daily_metrics = read_published_csv(output_dir, "batch_daily_metrics")
    assert (
        len(daily_metrics)
        == len(read_published_parquet(output_dir, "results/batch_daily_metrics"))
        > 0
    )


def test_analytics_result_is_printed_or_saved(spark, awkward_dir, output_dir, capsys):
    main(["run", "normalize_installs", "--input", awkward_dir])
    assert "installs_lenient" in capsys.readouterr().out
    main(["run", "normalize_installs", "--input", awkward_dir, "--output", output_dir])
    assert len(read_published_parquet(output_dir, "results/normalize_installs")) == 60


def test_parameters_are_passed_to_job(spark, awkward_dir, output_dir):
    main(
        [
            "run",
            "incremental_load_gaps",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "--set",
            "cutoffs=[]",
        ]
    )
    assert len(read_published_parquet(output_dir, "results/incremental_load_gaps")) == 0


@pytest.mark.parametrize(
    ("extra", "message"),
    [([], "holds neither raw_apps/"), (["--set", "colour=red"], "no parameter colour")],
)
def test_invalid_arguments_exit_with_error_message(
    spark, input_dir, capsys, extra, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "dim_apps", "--input", input_dir, *extra])
    assert exc_info.value.code and message in capsys.readouterr().err
