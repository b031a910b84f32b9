"""Helpers for building expressions cheaply and for getting them to the tasks."""

import json
import sys
from collections.abc import Callable, Iterable, Mapping
from functools import cache, wraps

from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def reusable(build: Callable) -> Callable:
    """Remember the expression built for given column names and settings.

    Every operator on a ``Column`` is a round trip to the JVM, and the text rules take hundreds.
    Calls with a ``Column`` or another unhashable argument build afresh.
    """

    @cache
    def remembered(context: SparkContext, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def expression(*args, **kwargs):
        try:
            hash((*args, *kwargs.values()))
        except TypeError:
            return build(*args, **kwargs)
        # An expression lives in the JVM, so it is remembered only for the context that built it.
        return remembered(SparkContext.getOrCreate(), *args, **kwargs)

    return expression


def prevent_pushdown(costly: Column) -> Column:
    """A column that later filters test as a value.

    Catalyst would otherwise copy the whole expression into each predicate that it pushes down.
    """
    return F.explode(F.array(costly))


def constant_array(values: Iterable, element_type: str) -> Column:
    """An array literal made in one call to the JVM, where ``lit`` would take one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(column: str, values: Mapping[str, float], value_type: str) -> Column:
    """The value that a small mapping has for a text column; null where it has none."""
    table = F.map_from_arrays(
        constant_array(values, "string"), constant_array(values.values(), value_type)
    )
    return F.try_element_at(table, F.col(column))


def explode_named_values(values: Mapping[str, Column]) -> Column:
    """A generator that turns each row into one row per name, with that name and its value as two columns."""
    return F.explode(
        F.map_from_arrays(constant_array(values, "string"), F.array(*values.values()))
    )


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks that call them, so executors need no installation."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
