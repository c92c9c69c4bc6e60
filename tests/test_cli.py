"""The command-line runner lists every job and runs one into an output folder."""

import tempfile

from tables import data_dir

from hirefunnel.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out
    for name in ("hourly_fact_batch", "daily_job_funnel", "incremental_refresh", "log_backfill"):
        assert name in listed
    assert len(available_jobs()) >= 60


def test_runs_a_job(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/daily"
    main(["daily_job_funnel", data_dir("sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["job_id", "dates"]
    assert written.count() > 0
