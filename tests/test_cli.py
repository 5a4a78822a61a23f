"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

import os

from tafelwerk.__main__ import jobs, main


def test_run_writes_output(spark, data_root, tmp_path):
    out = str(tmp_path / "crosstab")
    assert main(["run", "crosstab", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
