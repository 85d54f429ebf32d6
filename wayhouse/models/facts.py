"""The flight and hotel booking fact tables.

Every lookup is a left join to a dimension with one row per id: a booking with a null or
unmatched id is kept with a null key, and no join can duplicate a booking.

When the target ``table`` is given, the fact is partitioned for writing while its rows are still narrow.
The fact's own key, small-dimension keys and date attributes are added afterwards and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wayhouse.functions.keys import pack_key, surrogate_key, unpack_key
from wayhouse.functions.temporal import audit_columns, nights_booked
from wayhouse.models.bookings import FLIGHTS, HOTEL_STAYS, BookingKind
from wayhouse.models.dimensions import (
    AIRCRAFTS,
    AIRLINES,
    AIRPORTS,
    CUSTOMERS,
    HOTELS,
    Dimension,
)
from wayhouse.operators.joins import Lookup, frequent_values
from wayhouse.session import in_parallel
from wayhouse.sources.tables import WRITE_PARTITION_COLUMN, PartitionedTable

# Dimension DataFrames by table name, including the date and time dimensions.
Dimensions = Mapping[str, DataFrame]

_FLIGHT_CALENDAR_COLUMNS = (
    "week_of_year",
    "quarter_actual",
    "year_actual",
    "weekend_indr",
    "month_name_abbreviated",
)
_CHECK_IN_CALENDAR_COLUMNS = {
    "week_of_year": "check_in_week",
    "year_actual": "check_in_year",
    "quarter_actual": "check_in_quarter",
    "month_name": "check_in_month",
    "weekend_indr": "check_in_weekend",
}


class DimensionRole(NamedTuple):
    """A dimension's role in a fact: maps the booking's id ``column`` to the fact's foreign ``key``."""

    column: str
    dimension: Dimension
    key: str


# Join customers first, while rows are still narrow: that join is the most likely to need a shuffle.
CUSTOMER_ROLE = DimensionRole("customer_id", CUSTOMERS, "sk_customer_id")
FLIGHT_ROLES = (
    CUSTOMER_ROLE,
    DimensionRole("airline_id", AIRLINES, "sk_airline_id"),
    DimensionRole("aircraft_id", AIRCRAFTS, "sk_aircraft_id"),
    DimensionRole("airport_src", AIRPORTS, "sk_airport_src_id"),
    DimensionRole("airport_dst", AIRPORTS, "sk_airport_dst_id"),
)
HOTEL_ROLES = (CUSTOMER_ROLE, DimensionRole("hotel_id", HOTELS, "sk_hotel_id"))


def flight_booking_key() -> Column:
    """Return a flight's surrogate key. Correcting the flight number changes the key of the same booking."""
    return surrogate_key(
        "trip_id", "departure_date", "departure_time", "flight_number"
    ).alias("sk_flight_booking_id")


def hotel_booking_key() -> Column:
    """Return a stay's surrogate key. Correcting the check-out date changes the key of the same booking."""
    return surrogate_key("trip_id", "check_in_date", "check_out_date").alias(
        "sk_hotel_booking_id"
    )


class SurrogateKeyLookups:
    """Adds the surrogate keys for the given roles in two phases, to minimize the data shuffled in between.

    Hot keys are detected from ``key_rows``, which should be cheap to scan.
    """

    def __init__(
        self,
        roles: Sequence[DimensionRole],
        dimensions: Dimensions,
        key_rows: DataFrame,
    ) -> None:
        def build_lookup(dimension: Dimension) -> Lookup:
            keys_df = dimensions[dimension.name].select(
                dimension.natural_key, pack_key(dimension.surrogate_key)
            )
            return Lookup(keys_df.toDF("_id", "_key"), "_id")

        required_dims = {role.dimension.name: role.dimension for role in roles}
        self._lookups = dict(
            zip(
                required_dims,
                in_parallel(
                    key_rows.sparkSession, build_lookup, required_dims.values()
                ),
            )
        )
        self._small = [
            role for role in roles if self._lookups[role.dimension.name].is_small
        ]
        self._large = [role for role in roles if role not in self._small]
        self._key_rows = key_rows

    def large(self) -> dict[str, DataFrame]:
        """Return the id-to-packed-key lookups that ``begin`` joins, by id column, for callers with their own shuffle."""
        return {
            column: self._lookups[dimension.name].named(column, rename={"_key": key})
            for column, dimension, key in self._large
        }

    def begin(self, bookings: DataFrame) -> DataFrame:
        """Add the packed keys of the large dimensions, which require a shuffle join."""
        key_counts = frequent_values(
            self._key_rows, [role.column for role in self._large]
        )
        return self._attach(bookings, self._large, key_counts)

    def complete(self, bookings: DataFrame) -> DataFrame:
        """Add the keys of the small dimensions and unpack all keys, without a shuffle."""
        unpacked_keys = {
            role.key: unpack_key(role.key) for role in (*self._large, *self._small)
        }
        return self._attach(bookings, self._small, {}).withColumns(unpacked_keys)

    def _attach(
        self,
        bookings: DataFrame,
        roles: Sequence[DimensionRole],
        key_counts: Mapping[str, DataFrame],
    ) -> DataFrame:
        for column, dimension, key in roles:
            lookup = self._lookups[dimension.name]
            bookings = lookup.attach(
                bookings,
                column,
                rename={"_key": key},
                key_counts=key_counts.get(column),
            )
        return bookings


def with_surrogate_keys(
    bookings: DataFrame,
    roles: Sequence[DimensionRole],
    dimensions: Dimensions,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Add each role's surrogate key. Pass ``key_rows`` to detect hot keys from a DataFrame that is cheaper to scan."""
    lookups = SurrogateKeyLookups(
        roles, dimensions, bookings if key_rows is None else key_rows
    )
    return lookups.complete(lookups.begin(bookings))


def _current_bookings_with_keys(
    kind: BookingKind,
    rows: DataFrame,
    roles: Sequence[DimensionRole],
    dimensions: Dimensions,
    table: PartitionedTable | None,
) -> DataFrame:
    if table is None:
        return with_surrogate_keys(kind.current(rows), roles, dimensions, key_rows=rows)
    lookups = SurrogateKeyLookups(roles, dimensions, rows)
    return lookups.complete(kind.current_for(table, rows, lookups.large()))


def flight_fact(
    rows: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Build the flight fact: one row per flight, with customer, airline, aircraft, airport, date and time keys.

    Dates outside ``dim_date`` and times with nonzero seconds match no dimension row and get a null key.
    """
    flights = _current_bookings_with_keys(
        FLIGHTS, rows, FLIGHT_ROLES, dimensions, table
    )
    return _select_flight_columns(flights, dimensions, run_time)


def _select_flight_columns(
    flights: DataFrame, dimensions: Dimensions, run_time: datetime
) -> DataFrame:
    date_lookup = _build_date_lookup(dimensions, "date_id", *_FLIGHT_CALENDAR_COLUMNS)
    time_lookup = Lookup(
        dimensions["dim_time"].select("time_actual", "time_id"),
        "time_actual",
        bounded=True,
    )

    flights = time_lookup.attach(
        date_lookup.attach(flights, "departure_date"), "departure_time"
    )
    return flights.select(
        flight_booking_key(),
        *(role.key for role in FLIGHT_ROLES),
        "date_id",
        "time_id",
        col("trip_id").alias("nk_trip_id"),
        "flight_number",
        "seat_number",
        "departure_time",
        "departure_date",
        "flight_duration",
        "travel_class",
        "price",
        *audit_columns(run_time),
        *_FLIGHT_CALENDAR_COLUMNS,
        *{WRITE_PARTITION_COLUMN}.intersection(flights.columns),
    )


def hotel_fact(
    rows: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Build the hotel fact: one row per stay, with customer, hotel, check-in and check-out keys and nights booked."""
    stays = _current_bookings_with_keys(
        HOTEL_STAYS, rows, HOTEL_ROLES, dimensions, table
    )
    return _select_stay_columns(stays, dimensions, run_time)


def _select_stay_columns(
    stays: DataFrame, dimensions: Dimensions, run_time: datetime
) -> DataFrame:
    check_in_columns = {"date_id": "check_in_date_id", **_CHECK_IN_CALENDAR_COLUMNS}
    check_in_lookup = _build_date_lookup(dimensions, *check_in_columns)
    check_out_lookup = _build_date_lookup(dimensions, "date_id")

    stays = check_in_lookup.attach(stays, "check_in_date", rename=check_in_columns)
    stays = check_out_lookup.attach(
        stays, "check_out_date", rename={"date_id": "check_out_date_id"}
    )
    return stays.select(
        hotel_booking_key(),
        *(role.key for role in HOTEL_ROLES),
        "check_in_date_id",
        "check_out_date_id",
        col("trip_id").alias("nk_trip_id"),
        "check_in_date",
        "check_out_date",
        "price",
        "breakfast_included",
        nights_booked().alias("duration_nights"),
        *audit_columns(run_time),
        *_CHECK_IN_CALENDAR_COLUMNS.values(),
        *{WRITE_PARTITION_COLUMN}.intersection(stays.columns),
    )


def _build_date_lookup(dimensions: Dimensions, *columns: str) -> Lookup:
    return Lookup(
        dimensions["dim_date"].select("date_actual", *columns),
        "date_actual",
        bounded=True,
    )


@dataclass(frozen=True)
class Fact:
    """A fact table definition: name, booking kind, merge key, referenced dimensions and build functions.

    ``finish`` is the last step of ``build``: it turns current bookings that already have their surrogate keys into fact rows.
    """

    name: str
    bookings: BookingKind
    key: str
    roles: tuple[DimensionRole, ...]
    generated_dimensions: tuple[str, ...]
    build: Callable[..., DataFrame]
    finish: Callable[[DataFrame, Dimensions, datetime], DataFrame]

    @property
    def dimensions(self) -> tuple[str, ...]:
        """The names of the dimensions that must be built before this fact."""
        return (
            *dict.fromkeys(role.dimension.name for role in self.roles),
            *self.generated_dimensions,
        )


FLIGHT_FACT = Fact(
    name="fct_flight_bookings",
    bookings=FLIGHTS,
    key="sk_flight_booking_id",
    roles=FLIGHT_ROLES,
    generated_dimensions=("dim_date", "dim_time"),
    build=flight_fact,
    finish=_select_flight_columns,
)
HOTEL_FACT = Fact(
    name="fct_hotel_bookings",
    bookings=HOTEL_STAYS,
    key="sk_hotel_booking_id",
    roles=HOTEL_ROLES,
    generated_dimensions=("dim_date",),
    build=hotel_fact,
    finish=_select_stay_columns,
)
FACTS = (FLIGHT_FACT, HOTEL_FACT)
