"""Money as integer cents, so sums are exact and engine independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(dollars: Column) -> Column:
    """Dollars to cents, rounded half away from zero."""
    return F.round(dollars * 100).cast("bigint")


def sum_cents(dollars: Column) -> Column:
    return F.sum(cents(dollars)).cast("bigint")
