"""DuckDB reference implementations of the queries, for validating results on small tables.

The SQL favours readability over performance. Within a file, ``$other`` expands to the contents
of ``other.sql``, so definitions are not duplicated.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` with references expanded. The SQL expects the input tables as views."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", text)
