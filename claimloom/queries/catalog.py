"""Catalog of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries import (
    events,
    features,
    feedback,
    ingestion,
    monitoring,
    platform,
    scoring,
    store,
    training,
)

AREAS = (
    ingestion,
    features,
    store,
    scoring,
    training,
    events,
    monitoring,
    feedback,
    platform,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in AREAS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
