"""The balance of the sides, against counting and the error function of Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from arenastat.plans.results import decided_matches, side_balance
from arenastat.sources.tables import read_match_log, read_table


def test_side_balance(spark, odd):
    tables = read_table(spark, odd, "match_results"), read_match_log(spark, odd), read_table(spark, odd, "patch_calendar")
    won: dict[tuple, list[str]] = {}
    for r in decided_matches(*tables, []).collect():
        won.setdefault((r.cohort, r.patch_version), []).append(r.winning_side)
    rows = side_balance(*tables).collect()
    assert len(rows) == len(won) > 10
    for r in rows:
        sides = won[r.cohort, r.patch_version]
        blue = sides.count("blue")
        assert (r.matches, r.blue_wins, r.blue_share) == (len(sides), blue, blue / len(sides))
        assert r.p_value == pytest.approx(math.erfc(abs(2 * blue - len(sides)) / math.sqrt(2 * len(sides))))
    other = F.when(F.col("winning_side") == "blue", "red").when(F.col("winning_side") == "red", "blue")
    swapped = side_balance(tables[0].withColumn("winning_side", other), *tables[1:]).collect()
    assert {(r.cohort, r.patch_version): r.p_value for r in swapped} == pytest.approx({(r.cohort, r.patch_version): r.p_value for r in rows})
