"""snake_case column names, as the loaded tables store them.

Rule: put ``_`` between a lower-case letter or digit and a following capital,
and between a capital and a following capital that begins a lower-case run;
then lower-case everything.  ``VendorID`` gives ``vendor_id``,
``PULocationID`` gives ``pu_location_id`` and ``dropOff_datetime`` gives
``drop_off_datetime``.  Normalizing a normalized name changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER_THEN_CAPITAL = r"([a-z0-9])([A-Z])"
_CAPITAL_THEN_WORD = r"([A-Z])([A-Z][a-z])"


def snake_case(name: str) -> str:
    out = re.sub(_LOWER_THEN_CAPITAL, r"\1_\2", name)
    out = re.sub(_CAPITAL_THEN_WORD, r"\1_\2", out)
    return out.lower()


def snake_case_col(name: Column) -> Column:
    """The same rule as :func:`snake_case`, as a column expression."""
    out = F.regexp_replace(name, _LOWER_THEN_CAPITAL, "$1_$2")
    out = F.regexp_replace(out, _CAPITAL_THEN_WORD, "$1_$2")
    return F.lower(out)


class NameCollision(ValueError):
    """Two columns of one file normalize to the same name."""


def normalized_names(columns: list[str]) -> list[str]:
    """snake_case every name, refusing a file whose names collide."""
    seen: dict[str, str] = {}
    out = []
    for c in columns:
        n = snake_case(c)
        if n in seen:
            raise NameCollision(f"columns {seen[n]!r} and {c!r} both normalize to {n!r}")
        seen[n] = c
        out.append(n)
    return out
