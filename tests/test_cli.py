"""The command line lists the jobs and runs one over an input folder."""

from __future__ import annotations

from shelfcast.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "data_quality_report" in out and len(out.strip().splitlines()) == len(JOBS)


def test_run_writes_the_result(spark, small_dir, tmp_path, capsys):
    target = str(tmp_path / "closed")
    assert main(["run", "closed_day_sales_total", small_dir, "--show", "1", "--output", target]) == 0
    assert spark.read.parquet(target).count() == 1
    assert "closed_rows" in capsys.readouterr().out
