"""Reference SQL definitions of the queries.

Every query with an exact result has an equivalent DuckDB `.sql` file next to its code, not
optimized for scale. The tests validate the Spark implementations against these definitions.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{([\w/]+)\}")


def load_definition(name: str) -> str:
    """Load a SQL definition such as `marts/top_products`, with its includes expanded."""
    return expand_includes(
        (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each `${package/name}` in `sql` with the referenced definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
