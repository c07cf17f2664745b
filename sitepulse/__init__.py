"""sitepulse: conversion and traffic reporting over multi-site web event exports.

The library turns the nested, sharded event export of many lodging websites into
per-site, per-period metric tables (conversion rate, booking funnel, first-touch
traffic, demographics, top pages) and report tables, using Spark DataFrames.
Every heavy step is keyed by dataset and user so that it spreads across a
cluster; only registry-sized tables are broadcast.
"""

from sitepulse.config import AnalysisConfig, ReportWindow, trailing_window

__all__ = ["AnalysisConfig", "ReportWindow", "trailing_window"]
