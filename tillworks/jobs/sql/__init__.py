"""Reference implementations of the jobs in plain DuckDB SQL.

`<job>.sql` reads the input tables by name, and may use the shared definitions in `views`. The
statements are written for clarity, not for scale; the tests compare each job with its reference query.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def _resolve_view_dependencies(query: str, views: dict[str, str]) -> list[str]:
    """Return a query's direct and transitive view dependencies in topological order."""
    direct_deps = (
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query) if name in views
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_view_dependencies(views[name], views), name)
        )
    )


def with_views(query: str) -> str:
    """Make `query` self-contained by prepending the views it depends on as CTEs."""
    views = _read_sql_files(resources.files(__name__) / "views")
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(query, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def load_statements() -> dict[str, str]:
    """Load a self-contained statement for every job whose result can be expressed exactly in SQL."""
    return {
        name: with_views(query)
        for name, query in _read_sql_files(resources.files(__name__)).items()
    }
