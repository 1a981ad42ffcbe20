"""Helpers that evaluate an expensive expression once, however often it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding the value to a lambda variable instead of inlining each use."""
    return transform(array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap an expression so that downstream filters read its result instead of re-evaluating it.

    The optimizer pushes predicates down through a projection, but not through this single-element
    explode.
    """
    return explode(array(value))
