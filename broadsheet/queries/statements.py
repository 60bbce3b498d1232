"""What the queries return, stated independently in DuckDB's SQL. The tests compare the two.

A statement lies beside its query, in a file of the same name. Within one, `{{name}}` stands for another
file's text, and `{{name(argument)}}` for a file of `sql_rules/` applied to the argument, which that file
calls `$input`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\(([^{}]*)\))?\}\}")


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name != "sql_rules"
    )


def statement(name: str) -> str:
    """A query's statement with everything it builds on filled in."""

    def included(match: re.Match) -> str:
        part, argument = match.groups(default="")
        return f"(\n{_read_sql(part).replace('$input', argument)})"

    text, replaced = _read_sql(name), True
    while replaced:
        text, replaced = _INCLUDE_PATTERN.subn(included, text)
    return text


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
