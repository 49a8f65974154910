"""The animated ward map, against counting every frame of every ward."""

from __future__ import annotations

import collections
import math

from arenastat.plans.wards import map_frames
from arenastat.sources.tables import MATCH_SCHEMA


def test_frames_equal_a_count_per_ward(spark):
    wards = [(0.0, 10.0, "499", "0"), (5.0, 1000.0, "500.5", "-1"), (5.0, 5.0, "1", "1"), (990.0, 99999.0, "1", "1"),
             (-50.0, 0.0, "1", "1"), (-50.0, 4.0, "1", "1"), (None, 5.0, "1", "1"), (5.0, None, "1", "1"),
             (5.0, 50.0, "x", "1"), (5.0, 50.0, None, "1"), (5.0, 50.0, "NaN", "1"), (4.9, 15.1, "1", "1"), (1200.0, 1300.0, "1", "1")]
    row = dict.fromkeys(MATCH_SCHEMA.names) | {"region": "na", "queue_type": "7"}
    rows = [row | {"length": n, "data": {"wardFrames": [dict(zip(("startTime", "endTime", "x", "y"), w)) for w in wards]}}
            for n in ("1000", "1000", "777.5", "0", "NaN", "Infinity", None)]
    rows += [row | {"length": "10", "data": None}, row | {"length": "10", "region": "pbe"}]
    expected = collections.Counter()
    for length in (1000.0, 1000.0, 777.5):
        for start, end, x, y in wards:
            if None in (start, end, x) or x in ("x", "NaN"):
                continue
            s, e = (math.floor(t / length * 1000 + 0.5) for t in (start, end))
            cell = (math.floor(float(x) / 500), math.floor(float(y) / 500))
            expected.update(("ranked_rich_english", f, *cell) for f in range(101) if s <= 10 * f < e)
    got = {tuple(r)[:4]: r.wards for r in map_frames(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()}
    assert got == dict(expected)
