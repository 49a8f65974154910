"""Champion pick and ban analyses: trends over dates and patches, rates, ranks and pairs.

Counting happens on exploded picks or bans with partial aggregation before the
shuffle; everything after the first aggregate runs on rows per cohort, date (or
patch) and champion, whose number is bounded by the calendar and the roster,
not by the number of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat import functions as AF
from arenastat.operators.dedupe import latest_stored
from arenastat.operators.histograms import frequency, to_percent, with_share
from arenastat.operators.patches import assign_patch
from arenastat.operators.unnest import explode_bans, explode_picks
from arenastat.plans.activity import (
    daily_ban_counts_from,
    daily_pick_counts_from,
    running_totals,
)
from arenastat.plans.common import in_cohorts, with_local_start, with_start
from arenastat.plans.duckdb_sql import with_matches
from arenastat.sources.scratch import scratch_dir, written
from arenastat.sources.tables import read_match_log, read_table
from arenastat.sources.tsv import read_tsv, write_tsv

MATCH_KEYS = ["match_id", "ingested_at", "source_file"]


def latest_matches(m: DataFrame, columns: list[str]) -> DataFrame:
    """One row per match (latest stored copy) with only ``columns`` carried through the shuffle."""
    return latest_stored(m, columns)


def shares_by_date(totals: DataFrame) -> DataFrame:
    """Each champion's count over all champions' counts of the same cohort and date."""
    return with_share(totals, ["cohort", "date"])


def restrict_to_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows whose ``champion_id`` is on the roster (exact text); the roster is a broadcast dimension."""
    return df.join(F.broadcast(roster.select("champion_id").distinct()), "champion_id", "left_semi")


def with_champion_names(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``champion_name`` from the roster; an id not on the roster gets NULL."""
    return df.join(F.broadcast(roster.select("champion_id", "champion_name")), "champion_id", "left")


def roster_trend(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Shares of running totals taken over all champions, then kept for roster champions with names."""
    shared = shares_by_date(totals)
    named = with_champion_names(restrict_to_roster(shared, roster), roster)
    return named.select("cohort", "date", "champion_id", "champion_name", to_percent("share").alias("percent"))


def mark_patch_dates(trends: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_patch_date``: true where the date is some patch's release date."""
    days = calendar.select(F.col("released_on").alias("date")).distinct().withColumn("_patch", F.lit(True))
    return trends.join(days, "date", "left").select(
        *trends.columns, F.coalesce(F.col("_patch"), F.lit(False)).alias("is_patch_date")
    )


def champion_series(running: DataFrame) -> DataFrame:
    """``(cohort, champion_id, date, share)``: each champion's share of the running totals of its date."""
    return shares_by_date(running).select("cohort", "champion_id", "date", "share")


def champion_series_for(series: DataFrame, champion_id: str) -> DataFrame:
    """One champion's series: ``(cohort, date, share)``."""
    return series.filter(F.col("champion_id") == champion_id).select("cohort", "date", "share")


def export_champion_series(series: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per cohort and champion of ``yyyy-MM-dd TAB share`` lines.

    Rows are clustered by folder first so each series is written by one task.
    """
    clustered = series.repartition("cohort", "champion_id")
    write_tsv(clustered, path, [F.date_format("date", "yyyy-MM-dd"), "share"], ["cohort", "champion_id"], mode)


SERIES_SCHEMA = "date_text string, share double, cohort string, champion_id string"


def read_champion_series(spark: SparkSession, path: str, roster: DataFrame) -> DataFrame:
    """Read exported series back for the roster's champions; series that do not exist are skipped.

    The roster is matched against the folder names, so only the series of
    roster champions are listed and read (partition pruning).
    """
    series = restrict_to_roster(read_tsv(spark, path, SERIES_SCHEMA), roster)
    return with_champion_names(series, roster).select(
        "cohort",
        "champion_id",
        "champion_name",
        AF.parse_series_date("date_text").alias("date"),
        "share",
    )


def bucket_roster(roster: DataFrame, k: int = 1) -> DataFrame:
    """Split the roster, ordered by numeric id (non-integer ids last, by text), into ``k`` runs.

    Run sizes differ by at most one, larger runs first. The roster is a small
    dimension, so the single ordered window is cheap.
    """
    numeric = F.col("champion_id").try_cast("long")
    order = Window.orderBy(numeric.isNull(), numeric, F.col("champion_id"))
    return roster.select("champion_id", "champion_name", F.ntile(k).over(order).alias("bucket"))


def pick_ban_rates(m: DataFrame) -> DataFrame:
    """Share of a cohort's matches in which each champion was picked, banned, or either."""
    latest = in_cohorts(latest_matches(m, ["region", "queue_type", "champion_ids", "banned_champions"]))
    picks = F.array_distinct(F.filter("champion_ids", lambda c: c.isNotNull()))
    bans = F.array_distinct(F.filter(F.transform("banned_champions", lambda b: b["championID"]), lambda c: c.isNotNull()))
    per_match = latest.select(
        "cohort", F.coalesce(picks, F.array()).alias("_p"), F.coalesce(bans, F.array()).alias("_b")
    )
    # Each match also gives one row without a champion; its count is the cohort's match total.
    present = per_match.select(
        "cohort", "_p", "_b",
        F.explode(F.concat(F.array_union("_p", "_b"), F.array(F.lit(None).cast("string")))).alias("champion_id"),
    )
    counts = present.groupBy("cohort", "champion_id").agg(
        F.sum(F.coalesce(F.array_contains("_p", F.col("champion_id")), F.lit(False)).cast("long")).alias("picked_in"),
        F.sum(F.coalesce(F.array_contains("_b", F.col("champion_id")), F.lit(False)).cast("long")).alias("banned_in"),
        F.count(F.lit(1)).alias("present_in"),
    )
    total = F.max(F.when(F.col("champion_id").isNull(), F.col("present_in"))).over(Window.partitionBy("cohort"))
    rates = counts.withColumn("matches", total).filter(F.col("champion_id").isNotNull())
    return rates.select(
        "cohort",
        "champion_id",
        "matches",
        "picked_in",
        "banned_in",
        "present_in",
        (F.col("picked_in") / F.col("matches")).alias("pick_rate"),
        (F.col("banned_in") / F.col("matches")).alias("ban_rate"),
        (F.col("present_in") / F.col("matches")).alias("presence"),
    )


def picks_by_patch(m: DataFrame, calendar: DataFrame, by_cohort: bool, bans: bool = False) -> DataFrame:
    """Picks (or bans) per (cohort,) patch and champion over deduplicated matches with a usable local start."""
    source = "banned_champions" if bans else "champion_ids"
    latest = latest_matches(m, ["region", "queue_type", "length", "end_time", source])
    if by_cohort:
        latest = in_cohorts(latest)
    dated = assign_patch(with_start(latest), "start_date", calendar)
    groups = (["cohort"] if by_cohort else []) + ["patch_version", "patch_order"]
    unnest = explode_bans if bans else explode_picks
    rows = unnest(dated.select(*groups, source), keep=groups)
    return frequency(rows, groups, "champion_id", "bans" if bans else "picks")


def share_by_patch(m: DataFrame, calendar: DataFrame) -> DataFrame:
    counts = picks_by_patch(m, calendar, by_cohort=True)
    shared = with_share(counts, ["cohort", "patch_version"], n="picks")
    return shared.select("cohort", "patch_version", "champion_id", "picks", "share")


def ban_share_by_patch_from(m: DataFrame, calendar: DataFrame) -> DataFrame:
    counts = picks_by_patch(m, calendar, by_cohort=True, bans=True)
    shared = with_share(counts, ["cohort", "patch_version"], n="bans")
    return shared.select("cohort", "patch_version", "champion_id", "bans", "share")


def release_uptake(m: DataFrame, roster: DataFrame, window_days: int = 14) -> DataFrame:
    """How fast roster champions with a release date are taken up, per cohort.

    Over deduplicated cohort matches with a local start: the first local date
    a champion was picked, the days from its release to that date, its picks in
    the ``window_days`` days starting on the release date, and all its picks.
    """
    latest = in_cohorts(latest_matches(m, ["region", "queue_type", "length", "end_time", "champion_ids"]))
    started = with_start(latest).select("cohort", "start_date", "champion_ids")
    picks = explode_picks(started, keep=["cohort", "start_date"])
    released = roster.filter(F.col("released_on").isNotNull()).select("champion_id", "champion_name", "released_on")
    joined = picks.join(F.broadcast(released), "champion_id", "inner")
    early = (F.col("start_date") >= F.col("released_on")) & (
        F.col("start_date") < F.date_add("released_on", window_days)
    )
    out = joined.groupBy("cohort", "champion_id", "champion_name", "released_on").agg(
        F.min("start_date").alias("first_pick_date"),
        F.sum(early.cast("long")).alias("early_picks"),
        F.count(F.lit(1)).alias("picks"),
    )
    return out.select(
        "cohort", "champion_id", "champion_name", "released_on", "first_pick_date",
        F.datediff("first_pick_date", "released_on").alias("days_to_first_pick"),
        "early_picks", "picks",
    )


def rank_changes(m: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rank by picks per patch (ties share a rank) and the move since the previous calendar patch."""
    counts = picks_by_patch(m, calendar, by_cohort=False)
    ranked = counts.withColumn(
        "pick_rank", F.rank().over(Window.partitionBy("patch_version").orderBy(F.col("picks").desc())).cast("int")
    )
    # The champion's previous row counts only if it is the calendar patch just before.
    history = Window.partitionBy("champion_id").orderBy("patch_order")
    prev_rank = F.when(
        F.lag("patch_order").over(history) == F.col("patch_order") - 1, F.lag("pick_rank").over(history)
    )
    return ranked.select(
        "patch_version",
        "champion_id",
        "picks",
        "pick_rank",
        prev_rank.alias("prev_rank"),
        (prev_rank - F.col("pick_rank")).cast("int").alias("rank_change"),
    )


def top_champions(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most picked champions per cohort (ties by id as text), deduplicated matches."""
    latest = in_cohorts(latest_matches(m, ["region", "queue_type", "champion_ids"]))
    counts = frequency(explode_picks(latest.select("cohort", "champion_ids"), keep=["cohort"]), ["cohort"], "champion_id", "picks")
    order = Window.partitionBy("cohort").orderBy(F.col("picks").desc(), F.col("champion_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("cohort", "rank", "champion_id", "picks")


def pair_cooccurrence(m: DataFrame) -> DataFrame:
    """Matches per cohort holding both champions of each unordered pair (``champion_a < champion_b``).

    A match contributes the pairs of its distinct picks, a fixed handful per
    match; counts are combined map-side before the shuffle.
    """
    latest = in_cohorts(latest_matches(m, ["region", "queue_type", "champion_ids"]))
    ids = F.array_sort(F.array_distinct(F.filter("champion_ids", lambda c: c.isNotNull())))
    per_match = latest.select("cohort", ids.alias("_ids"))
    pairs = F.flatten(
        F.transform(
            "_ids",
            lambda a, i: F.transform(
                F.slice("_ids", i + 2, F.greatest(F.size("_ids") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("champion_a"), b.alias("champion_b")),
            ),
        )
    )
    exploded = per_match.filter(F.size("_ids") > 1).select("cohort", F.inline(pairs))
    return exploded.groupBy("cohort", "champion_a", "champion_b").agg(F.count(F.lit(1)).alias("matches"))


def pair_lift(m: DataFrame) -> DataFrame:
    """How much more often two champions are picked together than if picks were independent.

    Per cohort pair: matches holding both, matches holding each, the cohort's
    matches, and ``lift = both * matches / (a * b)``. One pass over the
    deduplicated matches counts pairs, single champions and matches together;
    that count table (bounded by the roster squared) is written once and read
    three times.
    """
    latest = in_cohorts(latest_matches(m, ["region", "queue_type", "champion_ids"]))
    ids = F.array_sort(F.array_distinct(F.filter("champion_ids", lambda c: c.isNotNull())))
    per_match = latest.select("cohort", F.coalesce(ids, F.array().cast("array<string>")).alias("_ids"))
    none = F.lit(None).cast("string")
    pairs = F.flatten(
        F.transform(
            "_ids",
            lambda a, i: F.transform(
                F.slice("_ids", i + 2, F.greatest(F.size("_ids") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
    singles = F.transform("_ids", lambda a: F.struct(a.alias("a"), none.alias("b")))
    match = F.array(F.struct(none.alias("a"), none.alias("b")))
    counts = (
        per_match.select("cohort", F.inline(F.concat(pairs, singles, match)))
        .groupBy("cohort", "a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    both = counts.filter(F.col("b").isNotNull())
    single = counts.filter(F.col("a").isNotNull() & F.col("b").isNull())
    total = counts.filter(F.col("a").isNull()).select("cohort", F.col("n").alias("cohort_matches"))
    with_a = both.join(
        F.broadcast(single.select("cohort", "a", F.col("n").alias("matches_a"))), ["cohort", "a"], "inner"
    )
    with_b = with_a.join(
        F.broadcast(single.select("cohort", F.col("a").alias("b"), F.col("n").alias("matches_b"))),
        ["cohort", "b"],
        "inner",
    )
    out = with_b.join(F.broadcast(total), "cohort", "inner")
    return out.select(
        "cohort",
        F.col("a").alias("champion_a"),
        F.col("b").alias("champion_b"),
        F.col("n").alias("matches"),
        "matches_a",
        "matches_b",
        "cohort_matches",
        (F.col("n") * F.col("cohort_matches") / (F.col("matches_a") * F.col("matches_b"))).alias("lift"),
    )


def pick_rows_from(m: DataFrame) -> DataFrame:
    """One row per non-null pick with its 1-based slot, region, queue and cohort (NULL outside cohorts)."""
    base = m.select("match_id", "region", "queue_type", "champion_ids")
    rows = explode_picks(base, keep=["match_id", "region", "queue_type"], with_slot=True)
    return rows.select("match_id", "slot", "champion_id", "region", "queue_type", AF.cohort().alias("cohort"))


def ban_rows_from(m: DataFrame) -> DataFrame:
    """One row per ban with a non-null id, with its 1-based slot, region, queue and cohort."""
    base = m.select("match_id", "region", "queue_type", "banned_champions")
    rows = explode_bans(base, keep=["match_id", "region", "queue_type"], with_slot=True)
    return rows.select("match_id", "slot", "champion_id", "region", "queue_type", AF.cohort().alias("cohort"))


# ---- queries over a tables folder -----------------------------------------


def champion_trends(spark: SparkSession, tables: str, cumulative: bool = True) -> DataFrame:
    """Roster champions' percentage of running pick totals by date and cohort, with names.

    With ``cumulative=False`` the shares are of each date's own picks instead.
    """
    daily = daily_pick_counts_from(read_match_log(spark, tables))
    counts = running_totals(daily) if cumulative else daily
    return roster_trend(counts, read_table(spark, tables, "champion_roster"))


def ban_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Roster champions' percentage of running ban totals by date and cohort, with names."""
    running = running_totals(daily_ban_counts_from(read_match_log(spark, tables)))
    return roster_trend(running, read_table(spark, tables, "champion_roster"))


def patch_date_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Champion trend rows flagged where the date is a patch release date."""
    return mark_patch_dates(champion_trends(spark, tables), read_table(spark, tables, "patch_calendar"))


def champion_pick_ban_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per cohort, the share of matches in which each champion was picked, banned or either."""
    return pick_ban_rates(read_match_log(spark, tables))


def champion_share_by_patch(spark: SparkSession, tables: str) -> DataFrame:
    """Each champion's share of picks within each patch, per cohort."""
    return share_by_patch(read_match_log(spark, tables), read_table(spark, tables, "patch_calendar"))


def ban_share_by_patch(spark: SparkSession, tables: str) -> DataFrame:
    """Each champion's share of bans within each patch, per cohort."""
    return ban_share_by_patch_from(read_match_log(spark, tables), read_table(spark, tables, "patch_calendar"))


def champion_release_uptake(spark: SparkSession, tables: str) -> DataFrame:
    """Days from release to first pick, and picks in the first two weeks, of roster champions per cohort."""
    return release_uptake(read_match_log(spark, tables), read_table(spark, tables, "champion_roster"))


def champion_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Pick rank per patch and its change since the previous patch."""
    return rank_changes(read_match_log(spark, tables), read_table(spark, tables, "patch_calendar"))


def top_champions_per_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most picked champions of each cohort."""
    return top_champions(read_match_log(spark, tables), 10)


def champion_pair_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Matches per cohort that hold both champions of each pair."""
    return pair_cooccurrence(read_match_log(spark, tables))


def champion_pair_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Per cohort pair of champions, how much more often they are picked together than independently."""
    return pair_lift(read_match_log(spark, tables))


def pick_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per champion pick."""
    return pick_rows_from(read_match_log(spark, tables))


def ban_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per champion ban."""
    return ban_rows_from(read_match_log(spark, tables))


def daily_pick_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each champion's share of the picks of its local start date, per cohort."""
    daily = daily_pick_counts_from(read_match_log(spark, tables))
    return shares_by_date(daily).select("cohort", "date", "champion_id", "n", "share")


def observed_champions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct champion ids picked or banned in any cohort (with a usable local start).

    Picks and bans of a match are unnested together, so one scan suffices.
    """
    started = with_start(in_cohorts(read_match_log(spark, tables)))
    ban_ids = F.transform("banned_champions", lambda b: b["championID"])
    ids = F.concat(F.coalesce("champion_ids", F.array()), F.coalesce(ban_ids, F.array()))
    return (
        started.select(F.explode(ids).alias("champion_id"))
        .filter(F.col("champion_id").isNotNull())
        .distinct()
    )


def champion_buckets(spark: SparkSession, tables: str, k: int = 1) -> DataFrame:
    """The roster split into ``k`` consecutive runs by numeric id."""
    return bucket_roster(read_table(spark, tables, "champion_roster"), k)


def champion_series_export(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Each champion's daily share of running pick totals, per cohort, exported to ``path`` (a new shared folder by default)."""
    series = written(champion_series(running_totals(daily_pick_counts_from(read_match_log(spark, tables)))), "series")
    export_champion_series(series, path or scratch_dir(spark, "champion-series"))
    return series


def champion_series_reload(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Export the champion series to ``path`` (a new shared folder by default) and read back the roster's."""
    out = path or scratch_dir(spark, "champion-series")
    champion_series_export(spark, tables, out)
    return read_champion_series(spark, out, read_table(spark, tables, "champion_roster"))


def daily_choices(m: DataFrame) -> DataFrame:
    """Picks and bans per cohort, local start date and champion, from one scan.

    Matches outside the cohorts or without a usable start are counted too, under a NULL cohort or date. The result has
    a row per key and day, however many matches there are.
    """
    def chosen(ids: F.Column, pick: int) -> F.Column:
        return F.coalesce(F.transform(ids, lambda c: F.struct(c.alias("champion_id"), F.lit(pick).alias("pick"))), F.array())

    bans = F.transform("banned_champions", lambda b: b["championID"])
    started = with_local_start(m.withColumn("cohort", AF.cohort()))
    rows = started.select(
        "cohort", F.col("start_date").alias("date"), F.inline(F.concat(chosen(F.col("champion_ids"), 1), chosen(bans, 0)))
    )
    counts = rows.filter(F.col("champion_id").isNotNull()).groupBy("cohort", "date", "champion_id")
    return counts.agg(F.sum("pick").alias("picks"), F.sum(1 - F.col("pick")).alias("bans"))


def most_picked(counts: DataFrame, roster: DataFrame) -> str | None:
    """The roster champion with the most `picks` in :func:`daily_choices`; ties: smallest id."""
    picks = counts.groupBy("champion_id").agg(F.sum("picks").alias("picks")).filter("picks > 0")
    first = restrict_to_roster(picks, roster).orderBy(F.desc("picks"), "champion_id").first()
    return first and first.champion_id


def single_champion_series(spark: SparkSession, tables: str, champion_id: str | None = None) -> DataFrame:
    """One champion's daily picks, bans and share of running pick totals per cohort (the most picked one by default)."""
    m, roster = read_match_log(spark, tables), read_table(spark, tables, "champion_roster")
    counts = daily_choices(m).checkpoint()
    champion = F.lit(champion_id or most_picked(counts, roster)).cast("string")
    mine = F.col("champion_id") == champion
    dated = counts.filter(F.col("cohort").isNotNull() & F.col("date").isNotNull())
    picks = dated.filter("picks > 0").select("cohort", "date", "champion_id", F.col("picks").alias("n"))
    own = F.sum(F.when(mine, F.col("n")).otherwise(0))
    shares = running_totals(picks).groupBy("cohort", "date").agg((own / F.sum("n")).alias("share"))
    picked = picks.where(mine).select("cohort", "date", F.col("n").alias("picks"))
    banned = dated.where(mine).select("cohort", "date", "bans")
    series = shares.join(picked, ["cohort", "date"], "left").join(banned, ["cohort", "date"], "left")
    return with_champion_names(series.withColumn("champion_id", champion), roster).select(
        "cohort", "date", "champion_id", "champion_name",
        F.coalesce("picks", F.lit(0)).cast("long").alias("picks"),
        F.coalesce("bans", F.lit(0)).cast("long").alias("bans"),
        "share",
    )


# ---- what each analysis returns, as DuckDB statements over the same tables ----

_RUNNING = """
daily AS (
  SELECT cohort, date, champion_id, count(*) AS n
  FROM (SELECT cohort, start_date AS date, {element} AS champion_id FROM s WHERE cohort IS NOT NULL)
  WHERE champion_id IS NOT NULL
  GROUP BY cohort, date, champion_id
),
active AS (SELECT DISTINCT cohort, date FROM daily),
firsts AS (SELECT cohort, champion_id, min(date) AS first_date FROM daily GROUP BY cohort, champion_id),
grid AS (SELECT a.cohort, a.date, f.champion_id FROM active a JOIN firsts f
         ON a.cohort = f.cohort AND f.first_date <= a.date),
running AS (
  SELECT g.cohort, g.date, g.champion_id,
         CAST(sum(coalesce(d.n, 0)) OVER (PARTITION BY g.cohort, g.champion_id ORDER BY g.date) AS BIGINT) AS n
  FROM grid g LEFT JOIN daily d USING (cohort, date, champion_id)
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY cohort, date) AS share FROM running)"""

_PICKS = "unnest(champion_ids)"
_BANS = "unnest(banned_champions).championID"

CHAMPION_TRENDS_SQL = with_matches("WITH " + _RUNNING.format(element=_PICKS).lstrip() + """
SELECT s.cohort, s.date, s.champion_id, r.champion_name, 100.0 * s.share AS percent
FROM shares s JOIN champion_roster r USING (champion_id)
""")

BAN_TRENDS_SQL = with_matches("WITH " + _RUNNING.format(element=_BANS).lstrip() + """
SELECT s.cohort, s.date, s.champion_id, r.champion_name, 100.0 * s.share AS percent
FROM shares s JOIN champion_roster r USING (champion_id)
""")

PATCH_DATE_MARKERS_SQL = with_matches("WITH " + _RUNNING.format(element=_PICKS).lstrip() + """
SELECT s.cohort, s.date, s.champion_id, r.champion_name, 100.0 * s.share AS percent,
       s.date IN (SELECT released_on FROM patch_calendar) AS is_patch_date
FROM shares s JOIN champion_roster r USING (champion_id)
""")

CHAMPION_SERIES_EXPORT_SQL = with_matches("WITH " + _RUNNING.format(element=_PICKS).lstrip() + """
SELECT cohort, champion_id, date, share FROM shares
""")

CHAMPION_SERIES_RELOAD_SQL = with_matches("WITH " + _RUNNING.format(element=_PICKS).lstrip() + """
SELECT s.cohort, s.champion_id, r.champion_name, s.date, s.share
FROM shares s JOIN champion_roster r USING (champion_id)
""")

SINGLE_CHAMPION_SERIES_SQL = with_matches("WITH " + _RUNNING.format(element=_PICKS).lstrip() + """,
chosen AS (
  SELECT r.champion_id, r.champion_name
  FROM (SELECT unnest(champion_ids) AS champion_id FROM match_log) JOIN champion_roster r USING (champion_id)
  GROUP BY ALL ORDER BY count(*) DESC, r.champion_id LIMIT 1
),
bans AS (
  SELECT cohort, date, champion_id, count(*) AS n
  FROM (SELECT cohort, start_date AS date, unnest(banned_champions).championID AS champion_id FROM s WHERE cohort IS NOT NULL)
  GROUP BY ALL
)
SELECT a.cohort, a.date, c.champion_id, c.champion_name, coalesce(d.n, 0) AS picks, coalesce(b.n, 0) AS bans,
       coalesce(x.share, 0) AS share
FROM active a CROSS JOIN chosen c
LEFT JOIN daily d ON d.cohort = a.cohort AND d.date = a.date AND d.champion_id = c.champion_id
LEFT JOIN bans b ON b.cohort = a.cohort AND b.date = a.date AND b.champion_id = c.champion_id
LEFT JOIN shares x ON x.cohort = a.cohort AND x.date = a.date AND x.champion_id = c.champion_id
""")

DAILY_PICK_SHARE_SQL = with_matches("""
WITH daily AS (
  SELECT cohort, date, champion_id, count(*) AS n
  FROM (SELECT cohort, start_date AS date, unnest(champion_ids) AS champion_id FROM s WHERE cohort IS NOT NULL)
  WHERE champion_id IS NOT NULL GROUP BY ALL
)
SELECT cohort, date, champion_id, n, n / sum(n) OVER (PARTITION BY cohort, date) AS share FROM daily
""")

OBSERVED_CHAMPIONS_SQL = with_matches("""
SELECT DISTINCT champion_id FROM (
  SELECT unnest(champion_ids) AS champion_id FROM s WHERE cohort IS NOT NULL
  UNION ALL
  SELECT unnest(banned_champions).championID FROM s WHERE cohort IS NOT NULL
) WHERE champion_id IS NOT NULL
""")

CHAMPION_BUCKETS_SQL = """
SELECT champion_id, champion_name,
       CAST(ntile(1) OVER (ORDER BY TRY_CAST(champion_id AS BIGINT) IS NULL,
                                  TRY_CAST(champion_id AS BIGINT), champion_id) AS INTEGER) AS bucket
FROM champion_roster
"""

CHAMPION_PICK_BAN_RATES_SQL = with_matches("""
WITH lc AS (SELECT * FROM latest WHERE cohort IS NOT NULL),
matches AS (SELECT cohort, count(*) AS matches FROM lc GROUP BY cohort),
p AS (SELECT DISTINCT cohort, match_id, c AS champion_id FROM (SELECT cohort, match_id, unnest(champion_ids) AS c FROM lc) WHERE c IS NOT NULL),
b AS (SELECT DISTINCT cohort, match_id, c AS champion_id FROM (SELECT cohort, match_id, unnest(banned_champions).championID AS c FROM lc) WHERE c IS NOT NULL),
u AS (SELECT cohort, match_id, champion_id, max(pk) AS pk, max(bn) AS bn FROM (
        SELECT *, 1 AS pk, 0 AS bn FROM p UNION ALL SELECT *, 0, 1 FROM b) GROUP BY ALL),
c AS (SELECT cohort, champion_id, sum(pk) AS picked_in, sum(bn) AS banned_in, count(*) AS present_in FROM u GROUP BY ALL)
SELECT c.cohort, c.champion_id, m.matches, CAST(picked_in AS BIGINT) AS picked_in, CAST(banned_in AS BIGINT) AS banned_in,
       present_in, picked_in / m.matches AS pick_rate, banned_in / m.matches AS ban_rate, present_in / m.matches AS presence
FROM c JOIN matches m USING (cohort)
""", latest=True)

_PATCHED = """
cal AS (SELECT patch_version, released_on, lead(released_on) OVER (ORDER BY released_on) AS next_on,
               row_number() OVER (ORDER BY released_on) AS patch_order FROM patch_calendar),
pm AS (SELECT ls.*, cal.patch_version, cal.patch_order FROM ls JOIN cal
       ON ls.start_date >= cal.released_on AND (cal.next_on IS NULL OR ls.start_date < cal.next_on)),
pp AS (SELECT cohort, patch_version, patch_order, c AS champion_id
       FROM (SELECT cohort, patch_version, patch_order, unnest(champion_ids) AS c FROM pm) WHERE c IS NOT NULL)"""

CHAMPION_SHARE_BY_PATCH_SQL = with_matches("WITH " + _PATCHED.lstrip() + """,
cnt AS (SELECT cohort, patch_version, champion_id, count(*) AS picks FROM pp WHERE cohort IS NOT NULL GROUP BY ALL)
SELECT cohort, patch_version, champion_id, picks, picks / sum(picks) OVER (PARTITION BY cohort, patch_version) AS share
FROM cnt
""", latest=True)

BAN_SHARE_BY_PATCH_SQL = with_matches("""
WITH cal AS (SELECT patch_version, released_on, lead(released_on) OVER (ORDER BY released_on) AS next_on
             FROM patch_calendar),
pm AS (SELECT ls.cohort, ls.banned_champions, cal.patch_version FROM ls JOIN cal
       ON ls.start_date >= cal.released_on AND (cal.next_on IS NULL OR ls.start_date < cal.next_on)
       WHERE ls.cohort IS NOT NULL),
b AS (SELECT cohort, patch_version, c AS champion_id
      FROM (SELECT cohort, patch_version, unnest(banned_champions).championID AS c FROM pm) WHERE c IS NOT NULL),
cnt AS (SELECT cohort, patch_version, champion_id, count(*) AS bans FROM b GROUP BY ALL)
SELECT cohort, patch_version, champion_id, bans, bans / sum(bans) OVER (PARTITION BY cohort, patch_version) AS share
FROM cnt
""", latest=True)

CHAMPION_RELEASE_UPTAKE_SQL = with_matches("""
WITH p AS (SELECT cohort, start_date, c AS champion_id
           FROM (SELECT cohort, start_date, unnest(champion_ids) AS c FROM ls WHERE cohort IS NOT NULL)
           WHERE c IS NOT NULL)
SELECT p.cohort, p.champion_id, r.champion_name, r.released_on, min(p.start_date) AS first_pick_date,
  CAST(datediff('day', r.released_on, min(p.start_date)) AS INTEGER) AS days_to_first_pick,
  CAST(sum(CASE WHEN p.start_date >= r.released_on AND p.start_date < r.released_on + INTERVAL 14 DAY
           THEN 1 ELSE 0 END) AS BIGINT) AS early_picks,
  count(*) AS picks
FROM p JOIN champion_roster r USING (champion_id)
WHERE r.released_on IS NOT NULL
GROUP BY p.cohort, p.champion_id, r.champion_name, r.released_on
""", latest=True)

CHAMPION_RANK_CHANGES_SQL = with_matches("WITH " + _PATCHED.lstrip() + """,
cnt AS (SELECT patch_version, patch_order, champion_id, count(*) AS picks FROM pp GROUP BY ALL),
rk AS (SELECT *, CAST(rank() OVER (PARTITION BY patch_version ORDER BY picks DESC) AS INTEGER) AS pick_rank FROM cnt)
SELECT a.patch_version, a.champion_id, a.picks, a.pick_rank, b.pick_rank AS prev_rank,
       CAST(b.pick_rank - a.pick_rank AS INTEGER) AS rank_change
FROM rk a LEFT JOIN rk b ON b.patch_order = a.patch_order - 1 AND b.champion_id = a.champion_id
""", latest=True)

TOP_CHAMPIONS_PER_COHORT_SQL = with_matches("""
WITH cnt AS (
  SELECT cohort, champion_id, count(*) AS picks FROM (
    SELECT cohort, unnest(champion_ids) AS champion_id FROM latest WHERE cohort IS NOT NULL)
  WHERE champion_id IS NOT NULL GROUP BY ALL
)
SELECT cohort, CAST(rank AS INTEGER) AS rank, champion_id, picks FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY picks DESC, champion_id ASC) AS rank FROM cnt)
WHERE rank <= 10
""", latest=True)

CHAMPION_PAIR_COOCCURRENCE_SQL = with_matches("""
WITH ids AS (
  SELECT DISTINCT cohort, match_id, c FROM (
    SELECT cohort, match_id, unnest(champion_ids) AS c FROM latest WHERE cohort IS NOT NULL) WHERE c IS NOT NULL
)
SELECT a.cohort, a.c AS champion_a, b.c AS champion_b, count(*) AS matches
FROM ids a JOIN ids b ON a.cohort = b.cohort AND a.match_id = b.match_id AND a.c < b.c
GROUP BY ALL
""", latest=True)

CHAMPION_PAIR_LIFT_SQL = with_matches("""
WITH lc AS (SELECT * FROM latest WHERE cohort IS NOT NULL),
total AS (SELECT cohort, count(*) AS cohort_matches FROM lc GROUP BY cohort),
ids AS (SELECT DISTINCT cohort, match_id, c FROM (SELECT cohort, match_id, unnest(champion_ids) AS c FROM lc)
        WHERE c IS NOT NULL),
single AS (SELECT cohort, c, count(*) AS n FROM ids GROUP BY ALL),
pairs AS (SELECT a.cohort, a.c AS champion_a, b.c AS champion_b, count(*) AS matches
          FROM ids a JOIN ids b ON a.cohort = b.cohort AND a.match_id = b.match_id AND a.c < b.c GROUP BY ALL)
SELECT p.cohort, p.champion_a, p.champion_b, p.matches, sa.n AS matches_a, sb.n AS matches_b, t.cohort_matches,
       p.matches * t.cohort_matches / (sa.n * sb.n) AS lift
FROM pairs p JOIN single sa ON sa.cohort = p.cohort AND sa.c = p.champion_a
JOIN single sb ON sb.cohort = p.cohort AND sb.c = p.champion_b
JOIN total t ON t.cohort = p.cohort
""", latest=True)

PICK_ROWS_SQL = """
SELECT match_id, CAST(slot AS INTEGER) AS slot, champion_id, region, queue_type,
  CASE WHEN queue_type = '7' THEN 'ranked' WHEN queue_type = '14' THEN 'unranked' END || '_' ||
  CASE WHEN region IN ('eune', 'euw', 'na', 'oce') THEN 'rich_english'
       WHEN region IN ('br', 'lan', 'las', 'ru', 'tr') THEN 'poor_nonenglish' END AS cohort
FROM (SELECT *, unnest(champion_ids) AS champion_id, generate_subscripts(champion_ids, 1) AS slot FROM match_log)
WHERE champion_id IS NOT NULL
"""

BAN_ROWS_SQL = """
SELECT match_id, CAST(slot AS INTEGER) AS slot, b.championID AS champion_id, region, queue_type,
  CASE WHEN queue_type = '7' THEN 'ranked' WHEN queue_type = '14' THEN 'unranked' END || '_' ||
  CASE WHEN region IN ('eune', 'euw', 'na', 'oce') THEN 'rich_english'
       WHEN region IN ('br', 'lan', 'las', 'ru', 'tr') THEN 'poor_nonenglish' END AS cohort
FROM (SELECT *, unnest(banned_champions) AS b, generate_subscripts(banned_champions, 1) AS slot FROM match_log)
WHERE b.championID IS NOT NULL
"""
