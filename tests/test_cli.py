"""End-to-end CLI tests using synthetic exports and pages."""

from __future__ import annotations

import json

import pytest

from brokerloom.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_and_parse_output(*args: object) -> list[list[str]]:
        main([str(arg) for arg in args], spark)
        lines = (
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        )
        return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines]

    return run_and_parse_output


def test_affiliate_roi_summary_includes_total_row(run, tmp_path):
    (partition_dir := tmp_path / "pages/month_year=2024-10").mkdir(parents=True)
    (partition_dir / "page-1.json").write_text(
        json.dumps([{"group_by": {"aff_id": 7}, "pnl": {"amount": "1,000.50"}}])
    )
    rows = run(
        "affiliate-roi",
        "--pages",
        tmp_path / "pages",
        "--export",
        tmp_path / "out",
        "--last",
        "2024-10-31",
    )
    assert [(row[0], row[-1]) for row in rows[1:]] == [
        ("2024-10", "1000.5"),
        ("total", "1000.5"),
    ]


def test_predefined_query_writes_csv_output(run, spark, sample_dir, tmp_path):
    run(
        "query",
        "audits.table_row_counts",
        "--data",
        sample_dir,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 3
