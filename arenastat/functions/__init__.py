"""Column expressions: parsing, labelling and rounding rules of the match data."""

from arenastat.functions.labels import (
    cohort,
    continent,
    game_type,
    game_type_or_other,
    region_group,
)
from arenastat.functions.parsing import (
    duration_minutes,
    end_local,
    end_time_is_valid,
    end_utc,
    hour_of_week,
    length_number,
    length_seconds,
    match_fraction,
    parse_series_date,
    round_half_up,
    start_local,
    utc_offset_minutes,
)

__all__ = [
    "cohort",
    "continent",
    "duration_minutes",
    "end_local",
    "end_time_is_valid",
    "end_utc",
    "game_type",
    "game_type_or_other",
    "hour_of_week",
    "length_number",
    "length_seconds",
    "match_fraction",
    "parse_series_date",
    "region_group",
    "round_half_up",
    "start_local",
    "utc_offset_minutes",
]
