"""Reference DuckDB SQL that defines each query's expected result. It is not written to scale.

A query's definition is the ``.sql`` file of the same name next to its module. Approximate queries
use ``<name>_bounds.sql`` instead, where ``x_low`` and ``x_high`` are the bounds for column ``x``.
In both, ``$name`` expands to the shared subquery ``name.sql`` in this package.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template


def definition_of(query: Callable[..., object]) -> str:
    """Return the reference SQL that produces the same rows as a query function."""
    return _load(_get_package_name(query), query.__name__)


def bounds_of(query: Callable[..., object]) -> str:
    """Return SQL that produces a query's rows with lower and upper bounds in place of estimates."""
    return _load(_get_package_name(query), f"{query.__name__}_bounds")


def _get_package_name(query: Callable[..., object]) -> str:
    return query.__module__.rpartition(".")[0]


def _load(package: str, name: str) -> str:
    template = Template((files(package) / f"{name}.sql").read_text(encoding="utf-8"))
    subqueries = {
        key: f"(\n{_load(__name__, key)})" for key in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
