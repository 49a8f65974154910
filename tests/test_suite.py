"""The report suite writes every analysis to its own folder, each marked complete."""

from __future__ import annotations

import glob
import os

from arenastat.plans import suite


def test_every_output_is_complete_and_counted(spark, sf0001, tmp_out):
    out = os.path.join(tmp_out, "suite")
    report = {r.analysis: r.rows for r in suite.report_suite(spark, sf0001, out).collect()}
    assert set(report) == {name for name, _, _ in suite.ANALYSES}
    for name, rows in report.items():
        folder = os.path.join(out, name)
        assert os.path.exists(os.path.join(folder, "_SUCCESS"))
        lines = 0
        for part in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True):
            lines += sum(1 for line in open(part) if line.strip("\n"))
        assert lines == rows
    assert report["game_durations_by_cohort"] == suite.A.duration_histogram(
        suite.read_match_log(spark, sf0001)
    ).count()
