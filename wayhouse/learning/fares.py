"""Flight fare prediction from historical fares."""

from __future__ import annotations

from datetime import date
from math import tau

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    exp,
    greatest,
    least,
    lit,
    log,
    sin,
    when,
    zeroifnull,
)

from wayhouse.defaults import TRAINING_END
from wayhouse.functions.temporal import parse_duration_minutes
from wayhouse.learning.features import (
    cabin_indicators,
    compute_category_effects,
    fit_linear_score,
)
from wayhouse.models.bookings import FLIGHTS, ROUTE_COLUMNS, read_flights
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike

RIDGE_PENALTY = 1e-4
# Pseudocount of zero-residual flights per airline and route, which shrinks their effects towards zero.
PRIOR_FLIGHTS = 10
DAYS_PER_YEAR = 365.25


def fare_prediction(
    spark: SparkSession, source: SourceLike, *, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the predicted and actual price of each priced flight departing on or after ``training_end``.

    A ridge regression models log fare from duration, cabin and seasonality. Airline effects and then route
    effects are fitted to its residuals. Only prices of flights before ``training_end`` are used for training,
    and predictions are clipped to their range.
    """
    flights = (
        read_flights(
            spark,
            source,
            *FLIGHTS.key,
            "flight_duration",
            "travel_class",
            "price",
            "airline_id",
            *ROUTE_COLUMNS,
        )
        .filter("price > 0 AND departure_date IS NOT NULL")
        .withColumn("label", when(col("departure_date") < training_end, log("price")))
        .withColumns(
            {
                "log_minutes": log(parse_duration_minutes("flight_duration")),
                **cabin_indicators(),
            }
        )
    )
    flights = materialize(flights.drop("flight_duration", "travel_class"), "fares")
    train_df = flights.filter("label IS NOT NULL")
    min_label, max_label, mean_log_minutes = train_df.agg(
        F.min("label"), F.max("label"), avg("log_minutes")
    ).first()
    if min_label == max_label:
        predictions = flights.filter("label IS NULL").withColumn(
            "log_fare", lit(min_label or 0.0)
        )
    else:
        predictions = _predict_log_fare(
            _impute_durations(flights, mean_log_minutes or 0.0)
        )
        predictions = predictions.withColumn(
            "log_fare", least(greatest("log_fare", lit(min_label)), lit(max_label))
        )
    return predictions.select(
        *FLIGHTS.key, "price", exp("log_fare").alias("predicted_price")
    )


def _impute_durations(flights: DataFrame, default_log_minutes: float) -> DataFrame:
    """Fill null log durations with the route's mean in the training set, falling back to ``default_log_minutes``."""
    by_route = flights.filter("label IS NOT NULL").groupBy(*ROUTE_COLUMNS)
    route_means = materialize(
        by_route.agg(avg("log_minutes").alias("on_route")), "route-durations"
    )
    imputed_log_minutes = coalesce("log_minutes", "on_route", lit(default_log_minutes))
    return (
        Lookup(route_means, *ROUTE_COLUMNS)
        .attach(flights)
        .withColumn("log_minutes", imputed_log_minutes)
    )


def _predict_log_fare(flights: DataFrame) -> DataFrame:
    """Train on the labelled flights and return the unlabelled ones with a predicted ``log_fare``."""
    train_df = flights.filter("label IS NOT NULL")
    test_df = flights.filter("label IS NULL")
    log_minutes = col("log_minutes")
    season_angle = dayofyear("departure_date") * (tau / DAYS_PER_YEAR)
    features = [
        log_minutes,
        log_minutes * log_minutes,
        sin(season_angle),
        cos(season_angle),
        *map(col, cabin_indicators()),
    ]
    score = fit_linear_score(
        GeneralizedLinearRegression(regParam=RIDGE_PENALTY),
        train_df,
        features,
        col("label"),
    )

    residuals = train_df.groupBy("airline_id", *ROUTE_COLUMNS).agg(
        F.sum(col("label") - score).alias("error"), count("*").alias("weight")
    )
    residuals = materialize(residuals, "fare-errors")
    airline_effects = compute_category_effects(
        residuals, ["airline_id"], "airline_effect", PRIOR_FLIGHTS
    )
    adjusted_residual = col("error") - col("weight") * zeroifnull("airline_effect")
    route_effects = compute_category_effects(
        airline_effects.attach(residuals).withColumn("error", adjusted_residual),
        ROUTE_COLUMNS,
        "effect",
        PRIOR_FLIGHTS,
    )
    log_fare = score + zeroifnull("airline_effect") + zeroifnull("effect")
    return route_effects.attach(airline_effects.attach(test_df)).withColumn(
        "log_fare", log_fare
    )
