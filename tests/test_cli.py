"""The command line runs a report on a landed folder."""

import subprocess
import sys
from pathlib import Path

from tooltally.__main__ import resolve
from tooltally.plans import activity

ROOT = Path(__file__).resolve().parents[1]


def test_resolve_names_plan_functions():
    assert resolve("activity.monthly_activity") is activity.monthly_activity


def test_report_command(small_dir, tmp_path):
    out = tmp_path / "report"
    done = subprocess.run(
        [sys.executable, "-m", "tooltally", "--master", "local[2]", "report", "activity.yearly_counts",
         small_dir, "--csv", str(out)],
        cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = "".join(p.read_text() for p in out.glob("part-*.csv")).splitlines()
    assert lines[0] == "year,loans,checkouts" and len(lines) > 1
