"""Text cleaning for lookup names and identifiers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nfc(text: Column) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.
    The UDF is built here rather than at module level so it travels to the
    executors by value and needs nothing of this package installed there."""

    @F.pandas_udf(T.StringType())
    def _nfc(s: pd.Series) -> pd.Series:
        return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return _nfc(text)


def strip_space(text: Column) -> Column:
    """Leading and trailing white space removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def name_key(text: Column) -> Column:
    """A name as a lookup key: NFC form, white space trimmed, lower case."""
    return F.lower(strip_space(nfc(text)))


def clean_code(text: Column) -> Column:
    """An identifier such as a base number: trimmed and upper case."""
    return F.upper(strip_space(text))
