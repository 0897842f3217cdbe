"""The command line runs the export and single queries."""

from __future__ import annotations

import glob
import os

from roadlens.__main__ import main
from comparison import data_dir


def test_query_and_export_commands(spark, scratch_dir):
    src = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "q")
    assert main(["query", "crashes_by_severity_year", src, out]) == 0
    assert spark.read.parquet(out).count() > 0
    root = os.path.join(scratch_dir, "r")
    assert main(["export", src, root, "--report", "two_wheeler_count", "--report", "male_fatality_crashes"]) == 0
    assert sorted(os.listdir(root)) == ["male_fatality_crashes", "two_wheeler_count"]
    assert len(glob.glob(os.path.join(root, "two_wheeler_count", "*.csv"))) == 1
    assert main(["export", src, root, "--report", "missing_report"]) == 1
