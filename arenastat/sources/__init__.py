"""Readers and writers: Parquet tables, JSON match lines and tab-separated exports."""

from arenastat.sources.tables import (
    MATCH_JSON_SCHEMA,
    MATCH_SCHEMA,
    parse_matches,
    read_match_log,
    read_matches_json,
    read_table,
    write_table,
)
from arenastat.sources.tsv import read_tsv, write_lines, write_tsv
from arenastat.sources.scratch import scratch_dir

__all__ = [
    "MATCH_JSON_SCHEMA",
    "MATCH_SCHEMA",
    "parse_matches",
    "read_match_log",
    "read_matches_json",
    "read_table",
    "read_tsv",
    "scratch_dir",
    "write_lines",
    "write_table",
    "write_tsv",
]
