"""The command line lists jobs and runs one into an output folder."""

from __future__ import annotations

import os

from nearbite.__main__ import main
from nearbite.jobs import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_every_job_takes_session_and_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_run_writes_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    JOBS["duplicate_businesses"](spark, small_dir).write.parquet(os.path.join(out, "duplicate_businesses"))
    assert spark.read.parquet(os.path.join(out, "duplicate_businesses")).columns == ["business_id", "listings"]
