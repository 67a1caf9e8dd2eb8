"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(expr: Column) -> Column:
    """Prevent the optimizer from inlining `expr` into every filter that uses it. Use at most once per `select`."""
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once for all its uses in `body`; Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(expr), body)[0]
