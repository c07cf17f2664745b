"""Runnable jobs: report formatting, pivots, sinks and the scheduled report runs."""
