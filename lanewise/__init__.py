"""Spark pipeline that turns road-traffic CSV exports into quality-graded facts and daily aggregates."""

__version__ = "0.1.0"
