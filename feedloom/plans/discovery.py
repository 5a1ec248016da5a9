"""Which monthly files a load needs and which of them the site can serve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.listing import availability
from feedloom.functions.dates import month_steps_value, parse_iso_value
from feedloom.specs import CATEGORIES, DEFAULT_BASE_URL, WRITE_DISPOSITIONS, file_name

_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("start_datetime", T.StringType()),
        T.StructField("end_datetime", T.StringType()),
        T.StructField("write_disposition", T.StringType()),
    ]
)


class InvalidRequest(ValueError):
    pass


def single_request(spark: SparkSession, categories, start: str, end: str | None, disposition: str | None = "merge", submitted_at: dt.datetime | None = None) -> DataFrame:
    """A one-row request frame, bound like a submitted load command."""
    now = submitted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (1, now, list(categories) if categories is not None else None, start, end, disposition)
    return spark.createDataFrame([row], _REQUEST_SCHEMA)


def site_state(listing: DataFrame) -> DataFrame:
    """The probe log reduced to one row of state per object, kept for reuse
    by several loads (one small row per object the site was probed for)."""
    return availability(listing).cache()


def with_availability(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Join manifest rows (``url``) to the latest probe of their object."""
    state = availability(listing)
    return files.join(state, files["url"] == state["object_url"], "left").drop("object_url").withColumn(
        "available", F.coalesce(F.col("available"), F.lit(False))
    )


def wanted_files(categories, start: str, end: str | None, base_url: str = DEFAULT_BASE_URL, include_end: bool = True, disposition: str = "merge") -> list[tuple]:
    """``(category, month, file name, resource key, url)`` of every file of one
    load.  Its arguments are bound under the same rules as submitted requests."""
    cats = list(dict.fromkeys(categories)) if categories else list(CATEGORIES)
    if any(c not in CATEGORIES for c in cats):
        raise InvalidRequest("invalid load request: categories")
    start_at = parse_iso_value(start)
    if start_at is None:
        raise InvalidRequest("invalid load request: start")
    if end is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        end_at = dt.datetime(now.year, now.month, 1)
    else:
        end_at = parse_iso_value(end)
    if end_at is None:
        raise InvalidRequest("invalid load request: end")
    if end_at < start_at:
        raise InvalidRequest("invalid load request: order")
    if disposition not in WRITE_DISPOSITIONS:
        raise InvalidRequest("invalid load request: disposition")
    months = [s.strftime("%Y-%m") for s in month_steps_value(start_at, end_at, include_end)]
    wanted = []
    for c in sorted(cats):
        for m in months:
            name = file_name(c, m)
            wanted.append((c, m, name, f"{c}:{m}", base_url + name))
    return wanted


def plan_files(spark: SparkSession, listing: DataFrame, categories, start: str, end: str | None, base_url: str = DEFAULT_BASE_URL, include_end: bool = True, disposition: str = "merge") -> list:
    """Manifest of one load with availability: one row per category and
    month, bounded by the period rather than the data.  The probe log is
    reduced in Spark."""
    wanted = wanted_files(categories, start, end, base_url, include_end, disposition)
    urls = [w[4] for w in wanted]
    # ``listing`` may already be reduced to object state (see :func:`site_state`).
    reduced = listing if "available" in listing.columns else availability(listing)
    state = {r["object_url"]: r for r in reduced.where(F.col("object_url").isin(urls)).collect()}
    out = []
    for c, m, name, key, url in wanted:
        st = state.get(url)
        out.append(
            Row(
                category=c,
                month=m,
                file_name=name,
                resource_key=key,
                url=url,
                status_code=st["status_code"] if st else None,
                error_text=st["error_text"] if st else None,
                available=bool(st["available"]) if st else False,
            )
        )
    return out
