"""Registry of jobs and their reference SQL implementations (DuckDB dialect).

The queries live in ``sql`` folders next to the jobs and favour clarity over speed. They document
the expected results, and the tests compare each job against its query. A file's ``-- uses:`` line
lists the other files it depends on as views.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from boretrace.plans import (
    archive,
    audits,
    charts,
    drilling,
    envelopes,
    feeds,
    fits,
    fleet,
    forecasts,
    learning,
    reports,
    series,
    sessions,
    similarity,
    studies,
    tool_logs,
)
from boretrace.streaming import growing_files, history, loggers, monitors

JOB_MODULES = (
    reports,
    charts,
    archive,
    audits,
    series,
    drilling,
    studies,
    envelopes,
    fleet,
    fits,
    similarity,
    learning,
    forecasts,
    feeds,
    sessions,
    tool_logs,
    loggers,
    monitors,
    history,
    growing_files,
)

# A job is any public function in these modules that takes ``(spark, data_dir)``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}

SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_sql_query(name: str) -> str:
    """Build one query over the input tables, with the named file and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
