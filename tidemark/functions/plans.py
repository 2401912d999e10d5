"""Expressions that shape how Spark evaluates a query, not what it returns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def evaluated_once(value: Column) -> Column:
    """The same value, computed once per row however many later columns and filters use it.

    The optimizer copies an expression into everything that refers to it, filters included, so a
    parsed document would be parsed again for each.  It copies nothing across a generator.  Only
    for use in ``select``, once in each.
    """
    return F.explode(F.array(value))
