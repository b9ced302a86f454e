"""Reference DuckDB SQL for each job, over the input tables. Tests compare the job outputs against these queries."""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and resolve its placeholders with :func:`expand_placeholders`."""
    return expand_placeholders(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder with the SQL statement of that name."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda placeholder: load_statement(placeholder[1]), sql
    )
