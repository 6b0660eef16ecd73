"""Named queries: each binds a table folder to a job and its standard parameters.

Every function here takes ``(spark, path)`` where ``path`` is the folder that
holds the tables as ``<name>.parquet``, and returns a DataFrame. Many queries
also ship a DuckDB reference SQL file of the same name in this folder, used by
the tests to check the Spark job against an independent statement of the result.
"""

from __future__ import annotations

from importlib import resources

# Standard parameters of the reporting dashboards.
AS_OF = "2026-07-01 12:00:00"          # the reference "now" for look-back windows
LOOKBACK_DAYS = 30
REVENUE_MONTHS = 12
SIGNING_KEY = "demo-signing-key-7"      # gateway signing key of the stored feeds


def reference_sql(name: str) -> str | None:
    """The DuckDB reference statement for query ``name``, if one exists."""
    try:
        return resources.files(__name__).joinpath(f"{name}.sql").read_text()
    except FileNotFoundError:
        return None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
