"""Binding a value once inside higher-order functions.

Spark eliminates common subexpressions in ordinary projections, but not inside
lambda bodies: a lambda that mentions an expensive expression three times
evaluates it three times per element.  ``let`` evaluates the expression once
into a one-element array and hands the lambda a cheap variable for it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` where ``v`` is ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), 0)
