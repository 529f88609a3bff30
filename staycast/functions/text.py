"""Text normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase A-Z, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
