"""DuckDB SQL that states the result of a job: one `.sql` file per job,
named after it, plus the composed statements of `freight_sql` and `report_sql`.  Tables are
referred to by their names as views."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every `.sql` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    from haulpath.plans.sql import freight_sql, report_sql

    out.update(freight_sql.ORACLE_SQL)
    out.update(report_sql.ORACLE_SQL)
    return dict(sorted(out.items()))
