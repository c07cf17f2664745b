"""Access to the DuckDB statements that state what some queries return.

Each `.sql` file sits beside the code of the query it checks and is named for
what it computes. The statements read views named after the input tables
(`ga_events`, `site_registry`, `report_runs`) and use the standard reporting
parameters (as_of 2025-03-15, twelve months). Tests run them and compare.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("sitepulse.operators", "sitepulse.plans", "sitepulse.sources", "sitepulse.streaming")


def statement(name: str) -> str:
    for pkg in SQL_PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def all_statements() -> dict[str, str]:
    out = {}
    for pkg in SQL_PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
