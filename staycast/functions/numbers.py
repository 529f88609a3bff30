"""Expressions for handling NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Never true for null, infinity or NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    Relies on zero times infinity being NaN. Unlike a conditional, this evaluates an expensive expression only once.
    """
    return F.nanvl(value + value * 0.0, F.lit(None))
