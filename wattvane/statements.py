"""DuckDB reference queries that define a job's expected output, for documentation and testing.

Each query is named after its job and stored in the ``sql`` directory next to it. Queries are
written for clarity, not for scale. ``{{ name }}`` includes another file, and ``{{ name(a, b) }}``
includes it with the arguments substituted for ``$1`` and ``$2``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+)(?:\((.*?)\))? \}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _find_sql_files()


def render_statement(name: str) -> str:
    """Expand includes into one self-contained query over views named after the input tables."""

    def expand_include(match: re.Match) -> str:
        arguments = (match[2] or "").split(", ")
        body = re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            render_statement(match[1]),
        )
        return f"(\n{body})"

    return _INCLUDE_PATTERN.sub(
        expand_include, _find_sql_files()[name].read_text(encoding="utf-8")
    )
