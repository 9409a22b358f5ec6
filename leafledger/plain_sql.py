"""Reference DuckDB queries for jobs that can be expressed in SQL.

Each query is the simplest definition of its job's output for the default arguments, without regard
to scalability. The queries serve as documentation, and tests compare job output against them.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def read_job_sql(job: Callable) -> str | None:
    """Read ``sql/<job>.sql`` from the job's package, or return None if it does not exist."""
    package = sys.modules[job.__module__].__package__
    if not package:
        return None
    path = files(package) / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
