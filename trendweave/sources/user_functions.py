"""User-defined scalar and table functions (UDFs), written in Spark SQL.

Spark inlines them into the calling statement, so they add no overhead over the equivalent SQL. A TOML
definitions file has one section per function:

    [functions.doubled]
    parameters = "n INT"
    returns = "INT"             # or "TABLE", with a query as the body
    body = "2 * n"
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter
from importlib.resources.abc import Traversable
from pathlib import Path

from trendweave.sources.catalog import validate_identifier


@dataclass(frozen=True)
class UserFunction:
    """A SQL UDF definition. Its ``body`` may reference warehouse tables and call other SQL UDFs."""

    name: str
    returns: str
    body: str
    parameters: str = ""

    @property
    def creation(self) -> str:
        signature = f"`{validate_identifier(self.name)}`({self.parameters}) RETURNS {self.returns}"
        return f"CREATE TEMPORARY FUNCTION {signature} RETURN {self.body}"


def load_functions(path: Path | Traversable) -> list[UserFunction]:
    sections = tomllib.loads(path.read_text(encoding="utf-8"))["functions"]
    return [UserFunction(name, **definition) for name, definition in sections.items()]


def find_referenced_names(sql: str, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that appear in ``sql`` as whole words, ignoring case."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    return [name for name in names if name.lower() in tokens]


def find_function_calls(sql: str) -> set[str]:
    """Return the lowercased tokens that precede an opening parenthesis."""
    return set(re.findall(r"\w+(?=`?\s*\()", sql.lower()))


def resolve_function_dependencies(
    sql: str, functions: Mapping[str, UserFunction]
) -> list[UserFunction]:
    """Return the functions that ``sql`` calls directly or transitively, in topological order (dependencies first)."""

    def find_udf_calls(sql_text: str) -> list[str]:
        return find_referenced_names(" ".join(find_function_calls(sql_text)), functions)

    dependencies, pending = {}, find_udf_calls(sql)
    while pending:
        if (name := pending.pop()) not in dependencies:
            dependencies[name] = find_udf_calls(functions[name].body)
            pending += dependencies[name]
    return [functions[name] for name in TopologicalSorter(dependencies).static_order()]
