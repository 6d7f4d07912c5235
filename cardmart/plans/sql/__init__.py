"""DuckDB SQL reference implementations of the jobs, used to independently verify their results.

Each file is named for what it computes and reads the input tables as views. A ``{{name}}``
placeholder expands to the query in this folder's ``name.sql``, wrapped in parentheses.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_job_sql(job: Callable) -> str | None:
    """Load a job's SQL from the ``sql`` folder next to its module, or return None if missing."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def load_named_sql(name: str) -> str:
    """Load the named SQL file from this folder and expand its placeholders."""
    return _render_sql_template(_SQL_DIR / f"{name}.sql")


def _render_sql_template(path: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_named_sql(match[1])})",
        path.read_text("utf-8"),
    )
