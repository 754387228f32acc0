"""Small expression helpers shared by all plans."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit, when


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings, which the event tables use for missing values, with null."""
    return when(col(col_name) != "", col(col_name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null. Evaluation short-circuits."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown past an expensive ``withColumn`` expression, keeping its value.

    Catalyst inlines an expression into each filter that it pushes below the projection, but it
    cannot push a filter below the generator that produces the column.
    """
    return explode(array(column))
