"""Query registry. A query takes a session and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# Each of these packages has a `queries` module whose public functions are registered as queries.
AREAS = (
    "plans",
    "ingestion",
    "quality",
    "waits",
    "market",
    "zones",
    "demand",
    "dispatch",
    "models",
    "streaming",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by area."""
    modules = (import_module(f"hailmark.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_description(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def get_parameter_defaults(query: Query) -> dict[str, object]:
    """Return a query's parameter defaults, excluding the session and the data directory."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings like 'k=5' into keyword arguments, casting each to the type of its default."""
    defaults = get_parameter_defaults(query)
    kwargs = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(f"{query.__name__} has no parameter {name!r}")
        param_type = type(defaults[name])
        kwargs[name] = (
            date.fromisoformat(value) if param_type is date else param_type(value)
        )
    return kwargs
