"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reviewprep.queries import (
    exports,
    features,
    imputation,
    joins,
    models,
    preparation,
    products,
    profiles,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    preparation,
    text,
    imputation,
    products,
    profiles,
    features,
    joins,
    exports,
    models,
    streams,
)


def discover_queries(*topics: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the modules, keyed by name in definition order."""
    return {
        name: member
        for topic in topics
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is topic
        and name[0] != "_"
    }
