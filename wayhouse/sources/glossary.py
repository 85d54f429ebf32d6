"""Warehouse table and column descriptions, published to the catalog as comments for ``DESCRIBE``."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

TABLE_DESCRIPTIONS = {
    "dim_customers": "One row per customer id, from its latest record.",
    "dim_airlines": "One row per airline id, from its latest record.",
    "dim_aircrafts": "One row per aircraft type, from its latest record.",
    "dim_airports": "One row per airport id, from its latest record. Flights refer to it twice.",
    "dim_hotels": "One row per hotel id, from its latest record.",
    "dim_date": "One row per day from 2020 to 2030.",
    "dim_time": "One row per minute of the day.",
    "fct_flight_bookings": "One row per trip and departure. A flight number corrected in a later run adds another.",
    "fct_hotel_bookings": "One row per trip and check-in. A check-out corrected in a later run adds another.",
}

COLUMN_DESCRIPTIONS = {
    "sk_customer_id": "Joins to dim_customers. It changes with the customer's names and country.",
    "sk_airline_id": "Joins to dim_airlines. It changes with the airline's ICAO code and name.",
    "sk_aircraft_id": "Joins to dim_aircrafts. It changes with the type's name.",
    "sk_airport_id": "Changes with the airport's name, city and coordinates.",
    "sk_airport_src_id": "Where the flight leaves from; joins to sk_airport_id of dim_airports.",
    "sk_airport_dst_id": "Where the flight lands; joins to sk_airport_id of dim_airports.",
    "sk_hotel_id": "Joins to dim_hotels. It changes with the hotel's name, city and country.",
    "sk_flight_booking_id": "What runs merge on: a hash of trip, date, time and flight number.",
    "sk_hotel_booking_id": "What runs merge on: a hash of trip, check-in and check-out.",
    **dict.fromkeys(
        [
            "nk_customer_id",
            "nk_airline_id",
            "nk_aircraft_id",
            "nk_airport_id",
            "nk_hotel_id",
        ],
        "The id in the source. All records without one share a row, which no booking refers to.",
    ),
    "nk_trip_id": "The trip, which its flights and stays have in common.",
    **dict.fromkeys(
        ["date_id", "check_in_date_id", "check_out_date_id"],
        "The day as yyyyMMdd; joins to dim_date. Null outside the calendar, like the other calendar columns.",
    ),
    "time_id": "The minute as HHmm; joins to dim_time. Null for a time with seconds.",
    "day_of_week": "From 1 for Monday to 7 for Sunday.",
    **dict.fromkeys(
        ["week_of_year", "check_in_week"],
        "The ISO week, which around New Year may be another year's.",
    ),
    **dict.fromkeys(
        ["weekend_indr", "check_in_weekend"], "True on Saturdays and Sundays."
    ),
    "day_night": "Day from 06:00 to 17:59, otherwise Night.",
    "flight_duration": "Text as the source wrote it: mostly minutes, now and then like 2h 15m.",
    "travel_class": "Meant to be Economy, Business or First, but spelled as in the source.",
    "price": "What one flight leg or one whole stay cost. It can be zero or negative.",
    "duration_nights": "Days from check-in to check-out; zero or negative if the dates are.",
    "hotel_score": "Meant to lie from 1 to 5, but not corrected.",
    "loaded_on": "The day of the load that delivered the row. A later row replaces an earlier one.",
    **dict.fromkeys(
        ["created_at", "updated_at"],
        "The run that last wrote the row, in Asia/Jakarta wall time.",
    ),
    "dwh_loaded_at": "The run that last wrote the row, as an instant.",
}


def with_column_comments(schema: StructType) -> StructType:
    """Return the schema with comment metadata on the columns listed in ``COLUMN_DESCRIPTIONS``."""
    comments = {
        name: {"comment": description}
        for name, description in COLUMN_DESCRIPTIONS.items()
    }
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=comments.get(field.name))
            for field in schema
        ]
    )
