"""The command line runs a job end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_help_lists_the_jobs():
    out = subprocess.run([sys.executable, "-m", "loanlake", "--help"], cwd=REPO, capture_output=True, text=True,
                         timeout=60)
    assert out.returncode == 0
    for job in ("clean-reports", "consolidate", "publish-directory", "ingest-directory", "enrich", "metrics"):
        assert job in out.stdout


def test_enrich_job_from_the_command_line(scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    cmd = [sys.executable, "-m", "loanlake", "enrich",
           "--activity", os.path.join(folder, "loan_activity.parquet"),
           "--directory", os.path.join(folder, "school_directory.parquet"),
           "--output", f"{scratch}/joined", "--input-backup", f"{scratch}/databackup",
           "--output-backup", f"{scratch}/backup", "--latest-directory"]
    out = subprocess.run(cmd, cwd=REPO, capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "enriched table" in out.stdout
    assert os.path.isdir(f"{scratch}/joined") and os.listdir(f"{scratch}/databackup")


def test_every_rejected_workbook_is_stored(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    for i in range(25):
        with open(f"{scratch}/raw/broken{i:02d}.xlsx", "wb") as f:
            f.write(b"no workbook; made up for this test")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    cmd = [sys.executable, "-m", "loanlake", "clean-reports", "--raw", f"{scratch}/raw", "--cleaned", f"{scratch}/cleaned", "--rejects", f"{scratch}/rejects"]
    out = subprocess.run(cmd, cwd=REPO, capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert f"25 files skipped; each is listed with its cause in {scratch}/rejects" in out.stdout
    assert {(r["path"], r["cause"]) for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {(f"broken{i:02d}.xlsx", "unreadable") for i in range(25)}
