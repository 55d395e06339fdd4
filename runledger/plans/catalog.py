"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runledger.plans import (
    audit,
    audit_table,
    cluster,
    exports,
    failures,
    learned,
    logs,
    runs,
    security,
    streams,
)

_MODULES = (
    audit,
    audit_table,
    exports,
    logs,
    runs,
    failures,
    security,
    cluster,
    streams,
    learned,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
