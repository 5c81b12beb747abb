"""Discovery of built-in jobs and the reference SQL that defines their expected output.

A job is any public function in ``JOB_PACKAGES`` whose first parameters are ``(spark, data_dir)``.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGE_FOLDER = Path(__file__).parent
JOB_PACKAGES = (
    "analytics",
    "history",
    "models",
    "plans",
    "quality",
    "rules",
    "sources",
    "streaming",
    "tracing",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    jobs = {}
    for path in _files("[!_]*.py"):
        module = importlib.import_module(
            f"{__package__}.{path.parent.name}.{path.stem}"
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def list_sql_names() -> list[str]:
    """Return the sorted names of the SQL statements in each job package's ``sql`` directory."""
    return sorted(_find_sql_files())


def load_sql_statement(name: str) -> str:
    """Build the named DuckDB query over the source tables, prepending its ``-- uses:`` dependencies as CTEs."""
    files = _find_sql_files()
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        statements[current] = files[current].read_text(encoding="utf-8").strip()
        dependencies[current] = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)", statements[current], re.MULTILINE)),
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in statements
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _files("sql/*.sql")}


def _files(pattern: str) -> list[Path]:
    return [
        path
        for package in JOB_PACKAGES
        for path in (PACKAGE_FOLDER / package).glob(pattern)
    ]
