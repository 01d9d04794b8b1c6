"""The command-line runner."""

from monthwise import cli


def test_every_plan_job_is_listed():
    jobs = cli.jobs()
    assert {"build_monthly_rollup", "total_subs", "renewal_chains",
            "stream_subscription_changes", "churn_rate_by_month"} <= set(jobs)
    assert all(name == fn.__name__ for name, fn in jobs.items())


def test_run_writes_the_result(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "totals")
    cli.main(["run", "subs_over_time", tiny_dir, "--out", out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["date", "total"] and back.count() > 0
