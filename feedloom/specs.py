"""Table specs: what each trip category's table looks like and how it is keyed."""

from __future__ import annotations

from dataclasses import dataclass, field

from feedloom.functions.names import snake_case

# Trip categories published by the download site, in their documented order.
CATEGORIES: tuple[str, ...] = ("yellow", "green", "fhv", "fhvhv")

# Base location of the public monthly trip files.
DEFAULT_BASE_URL = "https://trip-records.example.org/trip-data/"

# Rows per extraction batch when the caller gives none.
DEFAULT_CHUNK_SIZE = 100_000

# Dataset (catalog database) the tables are loaded into by default.
DEFAULT_DATASET = "nyc"

WRITE_DISPOSITIONS: tuple[str, ...] = ("merge", "append", "replace")


@dataclass(frozen=True)
class TableSpec:
    """How one monthly feed lands in its table.

    Column names are the feed's raw names; the loaded table stores them in
    snake_case (see :func:`feedloom.functions.names.snake_case`).
    """

    name: str
    primary_key: tuple[str, ...]
    pickup: str
    dropoff: str
    fare: str | None = None
    distance: str | None = None
    pu_zone: str | None = None
    do_zone: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def keyed(self) -> bool:
        return bool(self.primary_key)

    @property
    def partition_column(self) -> str:
        """Keyed tables are partitioned by pickup month, so a key lives in
        exactly one partition whatever file delivered it; keyless tables by
        the month of the file that delivered the row."""
        return "pickup_month" if self.keyed else "file_month"


YELLOW = TableSpec(
    name="yellow",
    primary_key=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    fare="fare_amount",
    distance="trip_distance",
    pu_zone="PULocationID",
    do_zone="DOLocationID",
)
GREEN = TableSpec(
    name="green",
    primary_key=("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    fare="fare_amount",
    distance="trip_distance",
    pu_zone="PULocationID",
    do_zone="DOLocationID",
)
FHV = TableSpec(
    name="fhv",
    primary_key=(),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    pu_zone="PUlocationID",
    do_zone="DOlocationID",
)
FHVHV = TableSpec(
    name="fhvhv",
    primary_key=(),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    fare="base_passenger_fare",
    distance="trip_miles",
    pu_zone="PULocationID",
    do_zone="DOLocationID",
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (YELLOW, GREEN, FHV, FHVHV)}


def key_columns(spec: TableSpec) -> list[str]:
    """The key under the names of the loaded table."""
    return [snake_case(k) for k in spec.primary_key]


def spec_for(category: str) -> TableSpec:
    try:
        return SPECS[category]
    except KeyError:
        raise ValueError(f"unknown trip category {category!r}; expected one of {CATEGORIES}") from None


def file_name(category: str, month: str) -> str:
    """Name of the monthly file of ``category`` for ``month`` (YYYY-MM)."""
    return f"{category}_tripdata_{month}.parquet"


def landed_table_name(category: str) -> str:
    """Name of the landed table holding every delivered row of a category."""
    return f"{category}_trips"
