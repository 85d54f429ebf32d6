"""Running totals over the flight stream. Each micro-batch reprocesses only the bookings it contains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, explode, sequence

from wayhouse.functions.money import sum_or_zero
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import parse_date
from wayhouse.models.bookings import FLIGHTS, ROUTE_COLUMNS
from wayhouse.operators.dedup import latest_per_key
from wayhouse.operators.merge import LOOKBACK_DAYS
from wayhouse.session import run_concurrently
from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import LOADED_ON
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.memory import (
    BATCH_ID_COLUMN,
    get_delivery_name,
    distinct_with_first_batch,
)

WINDOW_DAYS = 7


class DailyAirlineRevenue(StreamingJob):
    """Aggregates bookings and revenue by departure date and airline. A correction retracts the row it replaces."""

    name = "daily_airline_revenue"

    def prepare(self, source: Source) -> DataFrame:
        return (
            FLIGHTS.typed(source(FLIGHTS.table))
            .filter(all_not_null("departure_date"))
            .drop("aircraft_id", *ROUTE_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_cols = ["departure_date", "airline_id"]
        history_df = self.memory.with_earlier_rows(
            batch_df, batch_id, FLIGHTS.key, day="departure_date"
        )
        prior_df = history_df.filter(col(BATCH_ID_COLUMN) < batch_id)
        after_df, before_df = (
            latest_per_key(df, FLIGHTS.key, [*group_cols, "price"])
            for df in (history_df, prior_df)
        )
        deltas_df = (
            after_df.selectExpr(*group_cols, "1 AS flights", "price")
            .union(before_df.selectExpr(*group_cols, "-1", "-price"))
            .groupBy(*group_cols)
            .agg(F.sum("flights").alias("bookings"), sum_or_zero().alias("revenue"))
        )
        self.output.replace(
            self.memory.totals_after(deltas_df, batch_id, group_cols).filter(
                "bookings > 0"
            )
        )


class AirportDemandWindows(StreamingJob):
    """Counts on-time bookings per origin airport in seven-day windows that slide by one day.

    Bookings are deduplicated by trip, date and origin. A row loaded more than three days after its own
    departure date is late and is quarantined unchanged; lateness does not depend on previously seen rows.
    """

    name = "airport_demand_windows"
    booking = ("trip_id", "airport_src", "departure_date")

    def prepare(self, source: Source) -> DataFrame:
        has_valid_key = (
            all_not_null("trip_id", "airport_src")
            & parse_date("departure_date").isNotNull()
        )
        return source(FLIGHTS.table).filter(has_valid_key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_cols = ["airport_src", "departure_date"]
        departure_date = parse_date("departure_date")
        is_late = datediff(LOADED_ON, departure_date) > LOOKBACK_DAYS
        on_time_df = (
            batch_df.filter(~is_late)
            .withColumn("departure_date", departure_date)
            .select(*self.booking)
        )
        history_df, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self.memory.with_earlier_rows(
                on_time_df, batch_id, self.booking, day="departure_date"
            ),
            lambda: self.warehouse.quarantine(self.name).append(
                batch_df.filter(is_late), get_delivery_name(batch_id)
            ),
        )
        new_bookings_df = distinct_with_first_batch(history_df, self.booking).filter(
            col(BATCH_ID_COLUMN) == batch_id
        )
        window_starts = sequence(
            date_sub("departure_date", WINDOW_DAYS - 1), "departure_date"
        )
        self.output.replace(
            self.memory.totals_after(
                new_bookings_df.groupBy(*group_cols).count(), batch_id, group_cols
            )
            .withColumn("window_start", explode(window_starts))
            .groupBy(
                "airport_src",
                "window_start",
                date_add("window_start", WINDOW_DAYS).alias("window_end"),
            )
            .agg(F.sum("count").alias("bookings"))
        )
