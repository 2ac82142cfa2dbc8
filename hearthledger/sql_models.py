"""Reference SQL models of the job outputs, run on DuckDB over the input tables.

Each package's ``sql`` folder holds one ``SELECT`` per file. The queries are deliberately naive,
using correlated subqueries and range joins, so they share no optimizations with the Spark plans
that the tests compare them against. A model can reference others as tables by listing them on a
``-- uses:`` line, or inline one as ``${name}`` to run it against tables that it has redefined.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


def names() -> Collection[str]:
    """Return all model names. A model named after a job defines that job's expected output."""
    return _files().keys()


def build_model_sql(name: str) -> str:
    """Build a self-contained query for the model ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{model} AS (\n{_read_model_sql(model)})"
        for model in _resolve_dependencies(name)
    )
    expanded_ctes = re.sub(
        r"\$\{(\w+)\}", lambda match: build_model_sql(match[1]), ctes
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _read_model_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_model_sql(name), re.MULTILINE)
    ).split()
    all_deps = [dep for model in direct_deps for dep in _resolve_dependencies(model)]
    return list(dict.fromkeys([*all_deps, name]))
