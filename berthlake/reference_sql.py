"""Reference SQL for reports whose result SQL can state.

Each ``<name>.sql`` file beside the operator modules is a DuckDB/ANSI query
over the trusted tables registered as views under their table names. The
test suite runs each one and compares it with the Spark result, which keeps
the DataFrame plans honest against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference query ``name``."""
    return resources.files("berthlake.operators").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference queries shipped with the library."""
    return sorted(p.name[:-4] for p in resources.files("berthlake.operators").iterdir()
                  if p.name.endswith(".sql"))
