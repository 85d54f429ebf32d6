"""Explicit schemas for the source tables, with columns in table order.

Schemas are never inferred: inference would parse the aircraft code ``007`` as a number. Travel
dates and times arrive as strings and are validated when the fact tables are built.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOADED_ON = "loaded_on"

_ID = LongType()
_TEXT = StringType()
_PRICE = DecimalType(18, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS = {
    "aircrafts": _build_schema(
        aircraft_id=_TEXT,
        aircraft_name=_TEXT,
        aircraft_iata=_TEXT,
        aircraft_icao=_TEXT,
        seats=IntegerType(),
        loaded_on=DateType(),
    ),
    "airlines": _build_schema(
        airline_id=_ID,
        airline_name=_TEXT,
        country=_TEXT,
        airline_iata=_TEXT,
        airline_icao=_TEXT,
        alias=_TEXT,
        loaded_on=DateType(),
    ),
    "airports": _build_schema(
        airport_id=_ID,
        airport_name=_TEXT,
        city=_TEXT,
        latitude=DoubleType(),
        longitude=DoubleType(),
        country=_TEXT,
        loaded_on=DateType(),
    ),
    "customers": _build_schema(
        customer_id=_ID,
        customer_first_name=_TEXT,
        customer_family_name=_TEXT,
        customer_gender=_TEXT,
        customer_country=_TEXT,
        birthdate=_TEXT,
        loaded_on=DateType(),
    ),
    "hotel": _build_schema(
        hotel_id=_ID,
        hotel_name=_TEXT,
        hotel_address=_TEXT,
        city=_TEXT,
        country=_TEXT,
        hotel_score=DoubleType(),
        loaded_on=DateType(),
    ),
    "flight_bookings": _build_schema(
        trip_id=_ID,
        flight_number=_TEXT,
        seat_number=_TEXT,
        departure_time=_TEXT,
        departure_date=_TEXT,
        flight_duration=_TEXT,
        travel_class=_TEXT,
        price=_PRICE,
        customer_id=_ID,
        airline_id=_ID,
        aircraft_id=_TEXT,
        airport_src=_ID,
        airport_dst=_ID,
        loaded_on=DateType(),
    ),
    "hotel_bookings": _build_schema(
        trip_id=_ID,
        customer_id=_ID,
        hotel_id=_ID,
        check_in_date=_TEXT,
        check_out_date=_TEXT,
        price=_PRICE,
        breakfast_included=BooleanType(),
        loaded_on=DateType(),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
MASTER_TABLES = ("aircrafts", "airlines", "airports", "customers", "hotel")
BOOKING_TABLES = ("flight_bookings", "hotel_bookings")

# Columns used only by some reports. The star schema does not depend on them.
OPTIONAL_COLUMNS = {
    "aircrafts": ("seats",),
    "airports": ("country",),
    "customers": ("birthdate",),
}

# Raw CSV files pending ingestion, one row per line. Line 1 is the file's header.
LANDING_LINES = "landing_lines"
LANDING_LINES_SCHEMA = _build_schema(
    file_id=_ID,
    line_no=IntegerType(),
    source_table=_TEXT,
    file_date=DateType(),
    line_text=_TEXT,
)


def get_schema(table: str) -> StructType:
    """Return the declared schema of a source table or of ``landing_lines``."""
    return LANDING_LINES_SCHEMA if table == LANDING_LINES else SOURCE_SCHEMAS[table]


def id_column(table: str) -> str:
    """Return the name of a table's first column: the record id for master tables, or ``trip_id`` for bookings."""
    return SOURCE_SCHEMAS[table].names[0]
