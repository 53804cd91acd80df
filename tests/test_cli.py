"""The command-line runner lists the jobs and writes a job's result."""

from tidepool.__main__ import job_names, main


def test_list_and_run(spark, small, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "hourly_order_totals" in listed and "order_stream" not in listed
    assert listed == job_names()
    assert main(["word_count", small, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["word", "frequency"]
