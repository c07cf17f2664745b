"""Readers of the event export, the site registry and the run-request log."""

from sitepulse.sources.events import event_scan, read_events, read_landed_events, window_rows
from sitepulse.sources.registry import dataset_registry, enabled_entries, read_registry, site_entries
from sitepulse.sources.runs import read_runs
from sitepulse.sources.sharded import read_sharded_export

__all__ = [
    "event_scan",
    "read_events",
    "read_landed_events",
    "window_rows",
    "dataset_registry",
    "enabled_entries",
    "read_registry",
    "site_entries",
    "read_runs",
    "read_sharded_export",
]
