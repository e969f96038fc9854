"""Roadlake: Spark pipelines that turn raw weather and traffic feeds into tables and reports."""

from roadlake.feeds import TRAFFIC, WEATHER, Feed
from roadlake.operators.repair import repair_columns
from roadlake.rules import Label, Measure
from roadlake.session import build_session
from roadlake.sources.lake import Lake

__all__ = [
    "TRAFFIC",
    "WEATHER",
    "Feed",
    "Label",
    "Lake",
    "Measure",
    "build_session",
    "repair_columns",
]
