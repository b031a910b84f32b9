"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haggle.learning import queries as learning
from haggle.operators import queries as operators
from haggle.plans import queries as plans
from haggle.reports import queries as reports
from haggle.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, learning, streaming, operators)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
