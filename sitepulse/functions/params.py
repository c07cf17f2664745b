"""Lookups into the repeated `event_params` key/value list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_value(key: str, params: str = "event_params", field: str = "string_value") -> Column:
    """`field` of the first parameter whose key equals `key`; NULL when absent.

    Uses array_position over the key array instead of a lambda so the
    expression stays inside whole-stage code generation. A repeated key
    resolves to its first occurrence; NULL or empty lists give NULL.
    """
    keys = F.col(params).getField("key")
    pos = F.array_position(keys, F.lit(key)).cast("int")
    values = F.col(params).getField("value").getField(field)
    return F.get(values, pos - F.lit(1))


def param_values_max(key: str, params: str = "event_params") -> Column:
    """Greatest string value among all parameters named `key` (NULLs ignored).

    Most lists hold a key at most once, so the first occurrence is found with
    array_position (code-generated); only when the key occurs again after it
    does the slower filter/transform lambda compute the maximum.
    """
    keys = F.col(params).getField("key")
    first = F.array_position(keys, F.lit(key)).cast("int")
    again = F.when(first > 0, F.array_position(F.slice(keys, first + F.lit(1), F.size(keys)), F.lit(key)))
    matching = F.filter(F.col(params), lambda p: p.getField("key") == F.lit(key))
    greatest = F.array_max(F.transform(matching, lambda p: p.getField("value").getField("string_value")))
    return F.when(F.coalesce(again, F.lit(0)) > 0, greatest).otherwise(param_value(key, params))
