"""Case folding of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unicode_lower(text: Column) -> Column:
    """Unicode lower case, as used for every text test."""
    return F.lower(text)
