"""Reference SQL queries that define each job's expected output with default settings.

Each query is in the ``sql`` folder next to its job and uses the DuckDB dialect. The queries favour
readability over scalability, and the tests compare job output against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def get_job_statement(job: Callable) -> str | None:
    """Return the job's reference query over the source tables, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        build_source_query(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def build_source_query(query: str) -> str:
    """Prepend the parsed table definitions and expand each ``$name`` from ``name.sql``."""
    return _expand_template(f"$parsed_tables\nSELECT * FROM (\n{query})")


def _expand_template(query: str) -> str:
    template = Template(query)
    paths = {
        name: next(_PACKAGE_DIR.rglob(f"sql/{name}.sql"))
        for name in template.get_identifiers()
    }
    return template.substitute(
        {
            name: _expand_template(path.read_text(encoding="utf-8"))
            for name, path in paths.items()
        }
    )
