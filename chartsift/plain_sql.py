"""DuckDB reference queries for validating job results against a second engine.

Each query is stored next to the code it validates and reads the warehouse tables by name.
The queries are deliberately naive: they specify the expected result and are not meant to scale.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def plain_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, recursively expanding each ``{{other}}`` placeholder as a subquery."""
    files = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(files) != 1:
        raise ValueError(f"expected one file {name}.sql, found {len(files)}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{plain_sql(match[1])})",
        files[0].read_text(encoding="utf-8"),
    )
