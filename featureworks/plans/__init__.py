"""Runnable jobs, with one package per domain.

A job is a function ``job(spark, input_dir)`` that returns a DataFrame. Jobs that also write files or
persist state take an ``output_dir``. If a job can be expressed in SQL, ``<job>.sql`` next to its module
contains the equivalent DuckDB query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str | None:
    """Return the SQL query equivalent to ``job``, or ``None`` if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
