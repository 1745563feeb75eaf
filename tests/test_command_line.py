"""The command-line entry point lists jobs and runs one end to end."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import data_folder

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> str:
    done = subprocess.run(
        [sys.executable, "-m", "casetrail", *args], cwd=REPO, capture_output=True, text=True, timeout=600, check=True
    )
    return done.stdout


def test_lists_jobs():
    names = run("list").split()
    assert "time_to_grant" in names and "refresh_bronze_to_mart" in names


def test_runs_a_job_to_parquet(tmp_path):
    out = tmp_path / "result"
    run("--master", "local[2]", "job", "bankruptcy_coverage", data_folder("sf0.001"), "--output", str(out))
    assert any(name.endswith(".parquet") for name in os.listdir(out))
