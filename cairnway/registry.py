"""Registry of the queries that run against a folder of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "cairnway.plans.huts",
    "cairnway.plans.gps",
    "cairnway.plans.speed",
    "cairnway.plans.tracks",
    "cairnway.plans.places",
    "cairnway.streaming",
)


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module."""
    module = import_module(f"{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
