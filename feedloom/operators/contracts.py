"""Record contracts: project rows onto a model and list the rules they break.

A contract is an ordered list of rules.  Each rule names a field and a check;
a row's violations are the names of the rules it breaks, in contract order.
Contracts are opt-in: a default load applies none.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.names import snake_case


@dataclass(frozen=True)
class Field:
    """A model field: its raw name and kind (``positive``, ``positive_int``
    or ``datetime``)."""

    name: str
    kind: str


# Fields of the trip record model shared by every category, in model order.
TRIP_MODEL_FIELDS = (
    Field("VendorID", "positive"),
    Field("RatecodeID", "positive_int"),
    Field("extra", "positive"),
    Field("tolls_amount", "positive"),
    Field("trip_distance", "positive"),
    Field("PULocationID", "positive"),
    Field("DOLocationID", "positive_int"),
    Field("passenger_count", "positive"),
    Field("total_amount", "positive"),
    Field("fare_amount", "positive"),
    Field("improvement_surcharge", "positive"),
    Field("cbd_congestion_fee", "positive"),
    Field("congestion_surcharge", "positive"),
    Field("mta_tax", "positive"),
    Field("store_and_fwd_flag", "positive"),
    Field("payment_type", "positive_int"),
    Field("tip_amount", "positive"),
)

# The yellow record model: shared fields, then its timestamps and airport fee.
YELLOW_MODEL = TRIP_MODEL_FIELDS + (
    Field("tpep_pickup_datetime", "datetime"),
    Field("tpep_dropoff_datetime", "datetime"),
    Field("Airport_fee", "positive"),
)

# The green record model: shared fields, then its timestamps, trip type and e-hail fee.
GREEN_MODEL = TRIP_MODEL_FIELDS + (
    Field("lpep_pickup_datetime", "datetime"),
    Field("lpep_dropoff_datetime", "datetime"),
    Field("trip_type", "positive_int"),
    Field("ehail_fee", "positive"),
)

MODELS = {"yellow": YELLOW_MODEL, "green": GREEN_MODEL, "fhv": TRIP_MODEL_FIELDS, "fhvhv": TRIP_MODEL_FIELDS}


def column_for(df: DataFrame, name: str) -> str | None:
    """The frame's column for a model field: its raw name, else its snake_case name."""
    if name in df.columns:
        return name
    snake = snake_case(name)
    return snake if snake in df.columns else None


def _as_double(df: DataFrame, name: str) -> Column:
    c = column_for(df, name)
    if c is None:
        return F.lit(None).cast("double")
    return F.col(c).try_cast("double")


def converted(df: DataFrame, f: Field) -> Column:
    """The field's value in the model's type; NULL when it does not convert
    exactly (text that is not a number, a fraction in an integer field)."""
    if f.kind == "datetime":
        c = column_for(df, f.name)
        return F.col(c).cast("timestamp_ntz") if c else F.lit(None).cast("timestamp_ntz")
    d = _as_double(df, f.name)
    if f.kind == "positive_int":
        whole = d.isNotNull() & ~F.isnan(d) & (d == F.floor(d))
        return F.when(whole, d.try_cast("bigint"))
    return d


def apply_model(df: DataFrame, model: tuple[Field, ...], keep: tuple[str, ...] = ("source_file", "file_row")) -> DataFrame:
    """Project rows onto a model under snake_case names, converting each field."""
    cols = [F.col(k) for k in keep if k in df.columns]
    cols += [converted(df, f).alias(snake_case(f.name)) for f in model]
    return df.select(*cols)


def breaks(df: DataFrame, f: Field) -> Column:
    """True when the row breaks the field's rule.  NULL and NaN break a
    positive rule; so do text that is not a number, zero and negatives, and
    fractions where a whole number is required."""
    if f.kind == "datetime":
        c = column_for(df, f.name)
        return F.lit(True) if c is None else F.col(c).isNull()
    d = _as_double(df, f.name)
    bad = d.isNull() | F.isnan(d) | (d <= 0)
    if f.kind == "positive_int":
        bad = bad | (d != F.floor(d))
    return F.coalesce(bad, F.lit(True))


@dataclass(frozen=True)
class Rule:
    """A caller-supplied rule: ``check`` returns a column that is true when a
    row satisfies it (NULL counts as broken unless ``null_ok``)."""

    name: str
    check: Callable[[DataFrame], Column]


def violations_col(broken: list[tuple[str, Column]]) -> Column:
    return F.filter(
        F.array(*[F.when(c, F.lit(n)) for n, c in broken]), lambda x: x.isNotNull()
    )


def model_violations(df: DataFrame, model: tuple[Field, ...]) -> Column:
    """Array of the model fields a row breaks, in model order."""
    return violations_col([(f.name, breaks(df, f)) for f in model])


def rule_violations(df: DataFrame, rules: list[Rule]) -> Column:
    """Array of the caller rules a row breaks, in rule order."""
    return violations_col([(r.name, ~F.coalesce(r.check(df), F.lit(False))) for r in rules])


def split_valid(df: DataFrame, violations: Column) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``; rejected rows carry their ``violations``."""
    tagged = df.withColumn("violations", violations)
    valid = tagged.where(F.size("violations") == 0).drop("violations")
    rejected = tagged.where(F.size("violations") > 0)
    return valid, rejected
