"""Evaluate an expression once and refer to it many times.

Passing a computed column (a parsed path, say) into an expression that uses
it several times, some of them inside higher-order lambdas, lets the
optimizer copy the computation into every use.  ``bind`` evaluates the value
once, as the start value of a one-step ``aggregate``, and hands it to ``fn``
as a lambda variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _x: acc, fn)
