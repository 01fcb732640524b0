import pyarrow.parquet as pq

from blotter.__main__ import available, main


def test_every_job_is_listed():
    assert {"daily_counts", "monthly_share", "import_days", "export_days"} <= set(available())


def test_runs_a_job_and_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/daily"
    assert main(["daily_counts", f"{data_dir}/sf0.001", out, "--param", "day=2012-05-06"]) == 0
    assert pq.read_table(out).column_names == ["borough", "description", "n"]
