"""URL handling for the download site's probe log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query(url: Column) -> Column:
    """The URL without any text from its first ``?``; case and slashes kept."""
    return F.substring_index(url, "?", 1)


def last_segment(url: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(url, "/", -1)


def is_success(status: Column) -> Column:
    return status.between(200, 299)
