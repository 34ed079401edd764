"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it.

    Unlike a column of its own, the value stays bound when the optimizer moves a
    filter below the projection.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
