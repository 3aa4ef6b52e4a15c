"""The jobs and queries that the command line offers, found by looking at their modules."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

Command = Callable[..., DataFrame]

_JOB_MODULES = ("loading", "planner", "analysis", "studies", "live")
_QUERY_PACKAGES = (
    "sources",
    "tracking",
    "planning",
    "matching",
    "ridership",
    "transfers",
    "service",
    "network",
    "models",
    "streaming",
    "plans",
)


def discover_jobs() -> dict[str, Command]:
    """The functions that read input folders and write output folders."""
    return _collect_public_functions(f"ridetrace.plans.{name}" for name in _JOB_MODULES)


def queries() -> dict[str, Command]:
    """The functions that answer a question from a session and a data folder."""
    return _collect_public_functions(
        f"ridetrace.{name}.queries" for name in _QUERY_PACKAGES
    )


def _collect_public_functions(module_names: Iterable[str]) -> dict[str, Command]:
    return {
        name: member
        for module_name in module_names
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and name[0] != "_"
    }
