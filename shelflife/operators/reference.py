"""Reference SQL: each query's result stated directly in DuckDB SQL.

The ``sql`` folder beside this module holds one file per query, named for
what it computes, with ``${param}`` placeholders. Tests run these over the
same tables (as views named like the tables) and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def available() -> list[str]:
    folder = resources.files("shelflife.operators") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, **params: object) -> str:
    """The reference SQL of query ``name`` with its parameters filled in."""
    text = (resources.files("shelflife.operators") / "sql" / f"{name}.sql").read_text()
    return Template(text).substitute({k: str(v) for k, v in params.items()})
