"""CLI registry of jobs that run on a table folder and return a DataFrame."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame

from newsgauge.matching import actors as actor_matching
from newsgauge.matching import events as event_matching
from newsgauge.model import Period
from newsgauge.models import coverage, forecast, imputation, peers
from newsgauge.networks import actors, countries, stories
from newsgauge.plans import dry_runs, previews
from newsgauge.quality import (
    expectations,
    feed_audits,
    gates,
    late_mentions,
    load_audits,
)
from newsgauge.reports import (
    drilldowns,
    estimates,
    explore,
    outlets,
    stability,
    trends,
    volume,
)
from newsgauge.streaming import countries as live_countries
from newsgauge.streaming import loads as live_loads
from newsgauge.streaming import mentions as live_mentions
from newsgauge.streaming.runtime import Pace

Job = Callable[..., DataFrame]

MODULES_BY_TOPIC = {
    "reports": (stability, volume, drilldowns, trends, outlets, estimates, explore),
    "quality": (gates, expectations, feed_audits, load_audits, late_mentions),
    "networks": (stories, actors, countries),
    "models": (forecast, coverage, imputation, peers),
    "matching": (actor_matching, event_matching),
    "streams": (live_loads, live_countries, live_mentions),
    "dry runs": (dry_runs,),
    "previews": (previews,),
}


def get_jobs(topic: str) -> dict[str, Job]:
    """Return a topic's public functions that take a session and a table folder, keyed by name."""
    return {
        name: function
        for module in MODULES_BY_TOPIC[topic]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[1:2]
        in (["data_dir"], ["star_dir"])
    }


def find_job(name: str) -> Job:
    for topic in MODULES_BY_TOPIC:
        if job := get_jobs(topic).get(name):
            return job
    raise ValueError(f"there is no job named {name!r}")


def parse_period(text: str) -> Period:
    """Parse a month (``2019-02``) or a date range (``2019-01-01..2019-02-28``)."""
    first, separator, last = text.partition("..")
    if separator:
        return Period(date.fromisoformat(first), date.fromisoformat(last))
    start = date.fromisoformat(f"{text}-01")
    return Period.month(start.year, start.month)


# Parsers for setting values, keyed by parameter type.
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
    Period: parse_period,
    Period | None: parse_period,
    Pace: lambda interval: Pace(interval),
    Sequence[str]: lambda text: text.split(","),
    Sequence[expectations.Expectation]: expectations.read_expectations,
    Mapping[str, str | None]: json.loads,
}


def parse_settings(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job keyword arguments. ``expectations`` is a file path."""
    types = get_type_hints(job)
    optional_params = list(inspect.signature(job).parameters)[2:]
    parsers = {
        name: _PARSERS[types[name]]
        for name in optional_params
        if types[name] in _PARSERS
    }
    parsed = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}, only: {', '.join(parsers)}"
            )
        parsed[name] = parsers[name](text)
    return parsed
