"""Loads the DuckDB reference SQL that defines each query's result independently of Spark.

Each statement is stored next to its query as ``<package>/<query>.sql``. A ``{{package/name}}``
placeholder includes another SQL file, so that shared definitions are written once.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{([\w/]+)\}\}")


def load_sql(name: str) -> str:
    """Load the statement ``name``, e.g. ``reports/agent_performance``, and expand its includes."""
    sql = (
        resources.files("ringtally").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE.sub(lambda match: load_sql(match[1]), sql).strip()
