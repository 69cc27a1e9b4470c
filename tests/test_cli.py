"""The command-line runner lists the batch jobs and stores a job's result."""

from table_checks import data_dir

from tidemark.__main__ import batch_jobs, main


def test_lists_the_jobs():
    jobs = batch_jobs()
    assert {"monitor_url_status", "running_sum", "login_failure_alert", "tag_count"} <= set(jobs)


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "url_top_k", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
