"""Player ratings against a plain loop over the days."""

from __future__ import annotations

import uuid
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from arenastat.plans import ratings
from arenastat.plans.ratings import ratings_by_day
from arenastat.sources.tables import read_table

SCHEMA = "match_id long, ended_at timestamp, winning_side string, players array<struct<player_id: long, side: string, champion_id: string>>"


def expected(results):
    """(player_id, date) -> (matches, wins, rating), one day after another."""
    days = defaultdict(list)
    for r in results.collect():
        players = [p for p in r.players or [] if p and p.player_id is not None and p.side in ("blue", "red")]
        ids, sides = [p.player_id for p in players], {p.side for p in players}
        if r.micros is not None and r.winning_side in ("blue", "red") and len(sides) == 2 and len(set(ids)) == len(ids):
            days[(datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=r.micros)).date()].append((r.winning_side, players))
    rating, out = defaultdict(lambda: 1500.0), {}
    for day in sorted(days):
        changes = defaultdict(list)
        for winner, players in days[day]:
            mean = {s: sum(own := [rating[p.player_id] for p in players if p.side == s]) / len(own) for s in ("blue", "red")}
            for p in players:
                other = mean["red" if p.side == "blue" else "blue"]
                chance = 1 / (1 + 10 ** ((other - mean[p.side]) / 400))
                changes[p.player_id].append((p.side == winner, 24 * ((p.side == winner) - chance)))
        for player, found in changes.items():
            rating[player] += sum(c for _, c in found)
            out[player, day] = (len(found), sum(w for w, _ in found), rating[player])
    return out


def compare(results):
    found = {(r.player_id, r.date): (r.matches, r.wins, r.rating) for r in ratings_by_day(results).collect()}
    wanted = expected(results.selectExpr("unix_micros(ended_at) AS micros", "winning_side", "players"))
    assert found.keys() == wanted.keys()
    for key, (matches, wins, rating) in wanted.items():
        assert found[key][:2] == (matches, wins)
        assert found[key][2] == pytest.approx(rating, abs=1e-6)
    return found


def test_ratings_equal_those_of_a_loop_over_days(spark, sf001):
    assert len(compare(read_table(spark, sf001, "match_results"))) > 1000


def test_odd_matches_do_not_count(spark):
    day = datetime(2014, 8, 1, 23, 59, tzinfo=UTC)
    a, b = (1, "blue", "x"), (2, "red", "x")
    rows = [
        (1, day, "blue", [a, b]), (2, day, "blue", [a, b, None, (None, "red", "x"), (3, None, "x"), (3, "BLUE", "x")]),
        (3, day + timedelta(minutes=1), "red", [a, b, (4, "red", None)]), (4, None, "blue", [a, b]), (5, day, "none", [a, b]),
        (6, day, "BLUE", [a, b]), (7, day, "red", [a]), (8, day, "red", [a, b, (1, "red", "x")]), (9, day, "red", None), (10, day, "red", []),
    ]
    found = compare(spark.createDataFrame(rows, SCHEMA))
    assert {(p, str(d)): v[:2] for (p, d), v in found.items()} == {
        (1, "2014-08-01"): (2, 2), (2, "2014-08-01"): (2, 0), (1, "2014-08-02"): (1, 0), (2, "2014-08-02"): (1, 1), (4, "2014-08-02"): (1, 1),
    }


def test_players_of_a_match_are_written_once(spark, tmp_out, monkeypatch):
    monkeypatch.setattr("arenastat.sources.scratch.checkpoint_root", lambda spark: tmp_out)
    start = datetime(2014, 8, 1, 12, tzinfo=UTC)
    players = [(1, "blue", "x"), (2, "red", "x"), (3, "red", "x")]
    compare(spark.createDataFrame([(i, start + timedelta(days=i), "red", players) for i in range(6)], SCHEMA))
    files = [pq.read_metadata(f) for f in Path(tmp_out).rglob("*.parquet")]
    assert sum(f.num_rows for f in files if "match_id" in f.schema.names) == 6 * 3


def test_carried_ratings_are_not_shuffled(spark, tmp_out):
    table = f"ratings_{uuid.uuid4().hex}"
    spark.createDataFrame([(i, 1, 1, 1, 1500.0) for i in range(9)], ratings.CARRIED).write.bucketBy(3, "player_id").option(
        "path", f"{tmp_out}/ratings").saveAsTable(table)
    matches = spark.createDataFrame([(1, 2, 1, 1, 1), (1, 2, 2, 0, 0)], "match_id long, day int, player_id long, blue int, won int")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ratings._after_day(matches, spark.table(table), 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        spark.sql(f"DROP TABLE {table}")
    # The players of the day go to their ratings, to their matches and back.
    assert plan.count("Exchange hashpartitioning") == 3


def test_no_matches(spark):
    assert ratings_by_day(spark.createDataFrame([], SCHEMA)).collect() == []
