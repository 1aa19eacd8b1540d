"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattshed.plans import (
    analysis,
    dashboard,
    evaluation,
    layers,
    modelling,
    source,
    streams,
    topic,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            source,
            topic,
            layers,
            analysis,
            dashboard,
            modelling,
            evaluation,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
