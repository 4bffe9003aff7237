"""The command line writes the filtered report and previews it."""

import os
import subprocess
import sys


def test_report_command(spark, scratch, tables):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch, "report")
    env = {**os.environ, "PYTHONPATH": repo}
    args = [
        sys.executable, "-m", "mergewatch", "report",
        "--tables", tables["sf0.001"],
        "--output", out,
        "--org", "quillfeather", "--start_date", "2023-01-01", "--show", "5",
    ]
    done = subprocess.run(args, env=env, capture_output=True, text=True, timeout=600, check=True)
    assert "is_compliant" in done.stdout
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.org_name == "quillfeather" for r in rows)
    assert all(r.merged_at.year >= 2023 for r in rows)


def test_bad_day_is_refused():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    args = [sys.executable, "-m", "mergewatch", "report", "--tables", "/nonexistent", "--output", "/nonexistent",
            "--start_date", "2024-13-01"]
    done = subprocess.run(args, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode != 0 and "YYYY-MM-DD" in done.stderr
