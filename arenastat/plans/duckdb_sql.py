"""Shared pieces of the DuckDB statements that state what the analyses return.

Each analysis module keeps its statement as a top-level ``*_SQL`` constant; the
tests run it over the same tables (one view per table) and compare results row
for row. These pieces spell out the parsing rules once.
"""

# Match rows with the parsed length (NULL when missing or NaN), the local wall
# end time (NULL unless the end time reads 'yyyy-MM-dd HH:mm:ss +hhmm' with a real
# date), the local start and its derived keys, and the cohort labels.
MATCHES_CTE = r"""
m0 AS (
  SELECT *,
    CASE WHEN NOT isnan(TRY_CAST(length AS DOUBLE)) THEN TRY_CAST(length AS DOUBLE) END AS len,
    TRY_CAST(length AS DOUBLE) AS len_raw,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}')
          AND try_strptime(end_time, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
         THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS end_local,
    CASE WHEN region IN ('eune', 'euw', 'na', 'oce') THEN 'rich_english'
         WHEN region IN ('br', 'lan', 'las', 'ru', 'tr') THEN 'poor_nonenglish' END AS region_group,
    CASE WHEN region = 'na' THEN 'NA' WHEN region IN ('br', 'lan', 'las') THEN 'SA' END AS continent,
    CASE WHEN queue_type = '7' THEN 'ranked' WHEN queue_type = '14' THEN 'unranked' END AS game_type
  FROM match_log
),
m AS (
  SELECT *,
    game_type || '_' || region_group AS cohort,
    CAST(floor(len / 60 + 0.5) AS INTEGER) AS minutes,
    end_local - to_milliseconds(CAST(trunc(len * 1000) AS BIGINT)) AS start_local
  FROM m0
),
s AS (
  SELECT *,
    CAST(start_local AS DATE) AS start_date,
    CAST(hour(start_local) AS INTEGER) AS start_hour,
    CAST((isodow(start_local) - 1) * 24 + hour(start_local) AS INTEGER) AS hour_of_week
  FROM m WHERE start_local IS NOT NULL
)"""

# One row per match_id: the latest stored copy, ties to the smallest source file.
LATEST_CTE = r"""
latest AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC, source_file ASC, region ASC NULLS FIRST, queue_type ASC NULLS FIRST, map_id ASC NULLS FIRST, length ASC NULLS FIRST, end_time ASC NULLS FIRST, champion_ids IS NOT NULL, banned_champions IS NOT NULL, data IS NOT NULL) = 1
),
ls AS (
  SELECT *,
    CAST(start_local AS DATE) AS start_date,
    CAST(hour(start_local) AS INTEGER) AS start_hour,
    CAST((isodow(start_local) - 1) * 24 + hour(start_local) AS INTEGER) AS hour_of_week
  FROM latest WHERE start_local IS NOT NULL
)"""


def with_matches(body: str, latest: bool = False) -> str:
    """A full statement: the shared match CTEs followed by ``body``'s own CTEs and query."""
    ctes = MATCHES_CTE + ("," + LATEST_CTE if latest else "")
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + body[5:]
    return "WITH " + ctes + "\n" + body


def ks_sql(samples: str, pairs: str, keys: tuple[str, ...] = ()) -> str:
    """Two-sample KS rows for the pairs in ``pairs`` over the observations in ``samples``.

    ``samples`` is a CTE body with columns ``(*keys, g, x)``, one row per
    observation; ``pairs`` one with ``(*keys, group_a, group_b)``. Returns the CTE
    text ``ks`` with ``(*keys, group_a, group_b, n_a, n_b, statistic, p_value)``.
    """
    k = "".join(f"{c}, " for c in keys)
    pk = "".join(f"p.{c}, " for c in keys)
    jk = "".join(f" AND o.{c} = p.{c}" for c in keys)
    return f"""
obs AS ({samples}),
prs AS ({pairs}),
bins AS (
  SELECT {pk}p.group_a, p.group_b, o.x,
         sum(CASE WHEN o.g = p.group_a THEN 1 ELSE 0 END) AS na,
         sum(CASE WHEN o.g = p.group_b THEN 1 ELSE 0 END) AS nb
  FROM prs p JOIN obs o ON o.g IN (p.group_a, p.group_b){jk}
  GROUP BY ALL
),
cdfs AS (
  SELECT {k}group_a, group_b,
    sum(na) OVER (PARTITION BY {k}group_a, group_b ORDER BY x) AS ca,
    sum(nb) OVER (PARTITION BY {k}group_a, group_b ORDER BY x) AS cb,
    sum(na) OVER (PARTITION BY {k}group_a, group_b) AS n_a,
    sum(nb) OVER (PARTITION BY {k}group_a, group_b) AS n_b
  FROM bins
),
st AS (
  SELECT {k}group_a, group_b, CAST(max(n_a) AS BIGINT) AS n_a, CAST(max(n_b) AS BIGINT) AS n_b,
         max(abs(ca / n_a - cb / n_b)) AS statistic
  FROM cdfs WHERE n_a > 0 AND n_b > 0 GROUP BY ALL
),
lam AS (
  SELECT *, (sqrt(n_a * n_b / (n_a + n_b)) + 0.12 + 0.11 / sqrt(n_a * n_b / (n_a + n_b))) * statistic AS l
  FROM st
),
ks AS (
  SELECT {k}group_a, group_b, n_a, n_b, statistic,
    CASE WHEN l < 0.2 THEN 1.0 ELSE least(greatest(
      2 * (SELECT sum(pow(-1.0, r - 1) * exp(-2.0 * r * r * l * l)) FROM range(1, 101) t(r)), 0.0), 1.0)
    END AS p_value
  FROM lam
)"""
