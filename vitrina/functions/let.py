"""Binding a per-row value once inside a column expression."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and return ``body(value)``.

    A one-element ``transform`` binds the value to a lambda variable, so an
    expensive expression (regular expressions, parsing) that ``body`` reads
    several times is not copied into every reference by the optimizer.
    """
    return F.transform(F.array(value), body).getItem(0)
