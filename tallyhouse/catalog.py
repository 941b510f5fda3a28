"""Named query discovery. Every public function in a `queries` module takes a session and an input directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans.loading",
    "plans.warehouse",
    "plans.weather",
    "plans.quality",
    "plans.reports",
    "plans.models",
    "plans.steps",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
