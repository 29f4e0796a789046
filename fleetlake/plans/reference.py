"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes what the query of the same name returns, over
the same tables registered as views under their table names. It is written for DuckDB
and serves as an independent check of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("fleetlake.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("fleetlake.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
