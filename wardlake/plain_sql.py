"""Reference DuckDB SQL for the queries, written for clarity rather than scale.

Each statement is stored in the ``sql`` folder of its query's package and reads the raw files
through views of the same name. The tests compare each query against its reference SQL. A directive
such as ``-- include sources/logical_tables`` expands to that file's common table expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def get_plain_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if its result is approximate or model-based."""
    root_package, *subpackages = query.__module__.split(".")
    return (
        _statement(subpackages[0], query.__name__)
        if root_package == __package__
        else None
    )


def _statement(package: str, name: str) -> str | None:
    sql_file = files("wardlake") / package / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: _statement(*match.groups()), sql_file.read_text(encoding="utf-8")
    )
