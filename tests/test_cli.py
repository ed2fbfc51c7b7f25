"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallyforge import cli
from tallyforge.plans import credit
from tests.support import rows_of


def test_options_are_parsed_using_job_parameter_types():
    command = (
        "credit request-pages --data-dir tables --pages 2 4 --first-day 2024-02-29"
    )
    assert vars(cli.build_parser().parse_args(command.split())) == {
        "job": credit.request_pages,
        "data_dir": "tables",
        "pages": [2, 4],
        "first_day": date(2024, 2, 29),
        "output": None,
    }


@pytest.mark.parametrize("domain", cli.DOMAINS)
def test_help_lists_every_job(domain, capsys):
    with pytest.raises(SystemExit):
        cli.main([domain, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_domain_jobs(cli.DOMAINS[domain]))


def test_job_publishes_to_warehouse_and_writes_output(
    spark, sample_dir, warehouse, tmp_path
):
    output_dir = str(tmp_path / "result")
    path_args = [
        "--data-dir",
        sample_dir,
        "--warehouse-dir",
        warehouse.folder,
        "--output",
        output_dir,
    ]
    cli.main(["credit", "monthly-rates", *path_args])
    assert (
        rows_of(spark.read.parquet(output_dir))
        == rows_of(warehouse.read("credit_months"))
        != []
    )
