"""Streaming jobs that match flights to hotel stays and sessionize each customer's flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    when,
)

from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import parse_date
from wayhouse.models.bookings import FLIGHTS, HOTEL_STAYS, BookingKind
from wayhouse.operators.joins import salted_join
from wayhouse.operators.merge import UpsertTable
from wayhouse.session import working_copy
from wayhouse.sources.inputs import Source
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.memory import (
    BATCH_ID_COLUMN,
    get_delivery_name,
    distinct_with_first_batch,
)

MAX_SESSION_GAP_DAYS = 14


class TripBundles(StreamingJob):
    """Joins flights to hotel stays of the same trip with a check-in on the departure date or the next day.

    Both sides are kept in state with their first-seen batch ID, and a pair is appended by the batch
    that completes it. Each pair is therefore emitted exactly once, regardless of arrival order or delay.
    """

    name = "trip_bundles"

    def prepare(self, source: Source) -> DataFrame:
        def read_bookings(kind: BookingKind, location_column: str) -> DataFrame:
            columns = [
                lit(kind.product),
                "trip_id",
                parse_date(kind.travel_date),
                location_column,
            ]
            return (
                source(kind.table)
                .select(*columns)
                .toDF("product", "trip_id", "day", "place")
                .dropna()
            )

        return read_bookings(FLIGHTS, "airport_dst").union(
            read_bookings(HOTEL_STAYS, "hotel_id")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.memory.with_earlier_rows(
            batch_df, batch_id, ["trip_id"], day="day", days_apart=1
        )
        deduped_df = distinct_with_first_batch(history_df, batch_df.columns)
        flights_df, stays_df = (
            deduped_df.filter(col("product") == kind.product).drop("product")
            for kind in (FLIGHTS, HOTEL_STAYS)
        )
        check_in_dates = explode(
            array("departure_date", date_add("departure_date", 1))
        ).alias("check_in_date")
        flights_df = flights_df.toDF(
            "trip_id", "departure_date", "airport_dst", "flight_since"
        ).select("*", check_in_dates)
        stays_df = stays_df.toDF("trip_id", "check_in_date", "hotel_id", "stay_since")
        new_bundles_df = (
            salted_join(stays_df, flights_df, ["trip_id", "check_in_date"], "inner")
            .filter(greatest("flight_since", "stay_since") == batch_id)
            .select(
                "trip_id", "departure_date", "airport_dst", "check_in_date", "hotel_id"
            )
        )
        self.output.append(new_bundles_df, get_delivery_name(batch_id))


class TravelSpells(StreamingJob):
    """Maintains each customer's travel sessions. A late-arriving flight can extend a session or merge two.

    Sessions are recomputed from the full flight history of every customer in the micro-batch.
    """

    name = "travel_spells"

    @property
    def output(self) -> UpsertTable:
        return UpsertTable(
            self.warehouse.mart(self.name),
            ["customer_id"],
            self.warehouse.compact_beyond,
        )

    def prepare(self, source: Source) -> DataFrame:
        flights_df = source(FLIGHTS.table).select(
            "customer_id", parse_date("departure_date").alias("day"), "trip_id"
        )
        return flights_df.filter(all_not_null("customer_id", "day"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.memory.with_earlier_rows(
            batch_df.distinct(), batch_id, ["customer_id"]
        )
        with working_copy(
            history_df.drop(BATCH_ID_COLUMN), "flights"
        ) as customer_flights_df:
            self.output.replace_groups(sessionize_flights(customer_flights_df))


def sessionize_flights(
    flights_df: DataFrame, max_gap_days: int = MAX_SESSION_GAP_DAYS
) -> DataFrame:
    """Group ``customer_id``, ``day`` and ``trip_id`` rows into sessions, splitting at gaps over ``max_gap_days``.

    Only each customer's distinct days are sorted; trips are then joined back by day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    session_window = Window.partitionBy("customer_id", "spell_start")
    is_same_session = datediff("day", lag("day").over(customer_window)) <= max_gap_days
    session_days_df = (
        flights_df.select("customer_id", "day")
        .distinct()
        .withColumn("opens", when(is_same_session, None).otherwise(col("day")))
        .withColumn("spell_start", F.max("opens").over(customer_window))
        .withColumns(
            {
                "spell_end": F.max("day").over(session_window),
                "travel_days": count("*").over(session_window),
            }
        )
    )
    return (
        salted_join(flights_df, session_days_df, ["customer_id", "day"], "inner")
        .groupBy("customer_id", "spell_start", "spell_end", "travel_days")
        .agg(count_distinct("trip_id").alias("trips"))
    )
