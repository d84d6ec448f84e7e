"""The command-line runner."""

from shoplake.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, root, scratch, capsys):
    main(["top_customers", root, "--param", "k=3", "--write", f"{scratch}/top", "--show", "3"])
    assert spark.read.parquet(f"{scratch}/top").count() == 3
    assert "customer_name" in capsys.readouterr().out
