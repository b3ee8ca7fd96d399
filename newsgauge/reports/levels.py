"""Report aggregation levels and the grouping columns for each."""

from __future__ import annotations

from collections.abc import Mapping

TIME_LEVELS = {
    "all": (),
    "year": ("calendaryear",),
    "month": ("year_month",),
    "week": ("week_start",),
    "day": ("event_date",),
}
PLACE_LEVELS = {
    "world": (),
    "continent": ("continent",),
    "region": ("continent", "region"),
    "country": ("cntrycd",),
}
TYPE_LEVELS = {
    "all": (),
    "class": ("envtclsdesc",),
    "type": ("envtclsdesc", "evnttypdesc"),
    "subtype": ("envtclsdesc", "evnttypdesc", "evntsubtypdesc"),
    "event": ("evntcd",),
}


def level_columns(levels: Mapping[str, tuple[str, ...]], level: str) -> tuple[str, ...]:
    if level not in levels:
        raise ValueError(f"unknown level {level!r}; choose from {', '.join(levels)}")
    return levels[level]
