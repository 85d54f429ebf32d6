"""Forecast weekly departures per airport from its share of network traffic and last year's seasonality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
)

from wayhouse.defaults import FORECAST_START
from wayhouse.models.bookings import read_flights
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike

WEEKS_PER_YEAR = 52
RECENT_WEEKS = 8
SMOOTHING_WEEKS = 2
SHARE_HALF_LIFE_WEEKS = 26
# Pseudocount added to the seasonal ratio's numerator and denominator, shrinking it towards 1 when data is sparse.
SEASON_PRIOR_FLIGHTS = 10


def airport_demand_forecast(
    spark: SparkSession,
    source: SourceLike,
    *,
    forecast_start: date = FORECAST_START,
    weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual departures per known origin airport for ``weeks`` weeks from ``forecast_start``.

    Most airports have too few flights to estimate seasonality, so the forecast is top-down: the network
    total is forecast, then allocated by each airport's exponentially weighted share of past departures.
    """
    flights = read_flights(spark, source, "airport_src", "departure_date").dropna()
    week = (
        floor(datediff("departure_date", lit(forecast_start)) / 7)
        .cast("int")
        .alias("week")
    )
    weekly_counts = materialize(
        flights.groupBy("airport_src", week).agg(count("*").alias("actual")),
        "airport-weeks",
    )
    history = weekly_counts.filter("week < 0")
    network_totals = dict(history.groupBy("week").agg(F.sum("actual")).collect())

    latest_week = max(network_totals, default=-1)
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_WEEKS)
    weighted_total = sum(
        departures * decay ** (latest_week - week)
        for week, departures in network_totals.items()
    )
    share = F.sum(col("actual") * decay ** (latest_week - col("week"))) / weighted_total
    network_forecast = lit(
        [
            forecast_total_departures(network_totals, week_offset)
            for week_offset in range(weeks)
        ]
    )
    return (
        history.groupBy("airport_src")
        .agg(share.alias("share"))
        .select("*", posexplode(network_forecast).alias("week", "network"))
        .join(weekly_counts.filter("week >= 0"), ["airport_src", "week"], "left")
        .select(
            "airport_src",
            date_add(lit(forecast_start), 7 * col("week")).alias("week_start"),
            coalesce("actual", lit(0)).alias("actual"),
            (col("share") * col("network")).alias("forecast"),
        )
    )


def forecast_total_departures(
    weekly_departures: Mapping[int, int], week_offset: int
) -> float:
    """Forecast total departures in week ``week_offset`` from past weekly totals, where -1 is the most recent week.

    The recent average is scaled by last year's seasonal ratio, if there is enough history to compute it.
    """

    def mean_departures(first_week: int, last_week: int) -> float:
        return fmean(
            weekly_departures.get(week, 0) for week in range(first_week, last_week + 1)
        )

    level = mean_departures(-RECENT_WEEKS, -1)
    prior_year_week = week_offset % WEEKS_PER_YEAR - WEEKS_PER_YEAR
    baseline_weeks = range(-WEEKS_PER_YEAR - RECENT_WEEKS, -WEEKS_PER_YEAR)
    if not all(week in weekly_departures for week in baseline_weeks):
        return level
    prior_year_level = mean_departures(
        prior_year_week - SMOOTHING_WEEKS, min(prior_year_week + SMOOTHING_WEEKS, -1)
    )
    return (
        level
        * (prior_year_level + SEASON_PRIOR_FLIGHTS)
        / (
            mean_departures(baseline_weeks[0], baseline_weeks[-1])
            + SEASON_PRIOR_FLIGHTS
        )
    )
