"""The command-line entry lists and runs jobs."""

from __future__ import annotations

import os

from papertrail.__main__ import jobs, main

from .conftest import data_dir


def test_runs_a_job_and_writes_its_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli-mean")
    assert main(["run", "mean_co_authors", "--tables", data_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out).collect()
    assert len(back) == 1 and float(back[0].mean_co_authors) > 0
