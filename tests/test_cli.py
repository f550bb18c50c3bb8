"""The command-line runner lists jobs and runs one."""

import os
import uuid

from vitrina.__main__ import jobs, main


def test_runs_a_job_with_a_parameter(spark, sf001, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["run", "store_ranking", sf001, "--param", "k=3", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and max(r["rank"] for r in rows) <= 3
