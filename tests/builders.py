"""Small hand-built inputs with the declared schemas. All rows are made up for the tests."""

from __future__ import annotations

from sitepulse.schema import EVENT_SCHEMA, REGISTRY_SCHEMA


def params(**kv):
    """event_params list from key=value pairs, in the given order (string values)."""
    return [(k, (v, None, None)) for k, v in kv.items()]


def event(site, date, user, name, t, prm=None, device=None, source=None, medium=None, city=None, suffix=None):
    ts = None if source is None and medium is None else ("x", medium, source)
    return (
        site,
        suffix or date,
        date,
        t,
        name,
        user,
        prm,
        ts,
        (device, None, None),
        (None, None, city),
    )


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def registry_df(spark, rows):
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)
