"""The command line, run as its own process."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_command_stores_a_report(spark, tmp_path):
    out = f"{tmp_path}/top"
    done = subprocess.run(
        [sys.executable, "-m", "emporium", "report", "top_sellers_masked",
         "--source", data_dir("sf0.001"), "--output", out, "--master", "local[2]"],
        cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.seller_id.startswith("Vendeur ") for r in rows)
