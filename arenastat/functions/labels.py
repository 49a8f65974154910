"""Cohort labels derived from the raw region and queue text (exact matches only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenastat import config


def _label(c: Column, mapping: dict[str, tuple[str, ...]]) -> Column:
    out = None
    for label, members in mapping.items():
        cond = c.isin(*members)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def region_group(region: str | Column = "region") -> Column:
    """``rich_english`` or ``poor_nonenglish``; NULL for any other text."""
    return _label(F.col(region) if isinstance(region, str) else region, config.REGION_GROUPS)


def continent(region: str | Column = "region") -> Column:
    """``NA`` or ``SA``; NULL for any other text."""
    return _label(F.col(region) if isinstance(region, str) else region, config.CONTINENTS)


def game_type(queue: str | Column = "queue_type") -> Column:
    """``ranked`` for queue text ``7``, ``unranked`` for ``14``; NULL otherwise."""
    q = F.col(queue) if isinstance(queue, str) else queue
    return _label(q, {label: (code,) for label, code in config.GAME_TYPES.items()})


def game_type_or_other(queue: str | Column = "queue_type") -> Column:
    """As :func:`game_type`, with every other queue (null included) labelled ``other``."""
    return F.coalesce(game_type(queue), F.lit("other"))


def cohort(region: str | Column = "region", queue: str | Column = "queue_type") -> Column:
    """``<game_type>_<region_group>``, e.g. ``ranked_rich_english``; NULL outside the four cohorts."""
    return F.concat(game_type(queue), F.lit("_"), region_group(region))
