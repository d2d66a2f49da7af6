"""DuckDB reference implementations of the queries, written for readability rather than scale.

Statements reference the dataset's tables by name. ``{{other}}`` includes the statement in ``other.sql``, and
``{{other: x}}`` includes it with ``x`` substituted for ``%1``.
"""

from __future__ import annotations

import re
from importlib.resources import files

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: (.+?))?\}\}")


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str, argument: str | None = None) -> str:
    """Load ``<name>.sql``, substitute ``argument`` for ``%1`` and recursively expand includes."""
    lines = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    sql = "\n".join(line for line in lines if not line.startswith("--")).replace(
        "%1", argument or ""
    )
    return INCLUDE_PATTERN.sub(lambda match: f"({statement(*match.groups())})", sql)
