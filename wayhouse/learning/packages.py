"""Predict the probability that a trip includes a hotel booking, using only flight features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from wayhouse.analytics.trips import leg_sort_key
from wayhouse.defaults import TRAINING_END
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import parse_duration_minutes
from wayhouse.learning.features import (
    cabin_indicators,
    compute_category_effects,
    indicator,
    fit_linear_score,
)
from wayhouse.models.bookings import FLIGHTS, ROUTE_COLUMNS, HOTEL_STAYS, read_flights
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike, read_table

RIDGE_PENALTY = 0.001
MAX_ITERATIONS = 25
# Shrinks a destination's effect halfway to zero when it has about 40 trips.
DESTINATION_PRIOR = 10


def hotel_attach_propensity(
    spark: SparkSession, source: SourceLike, *, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the hotel booking probability for each trip that starts on or after ``training_end``.

    Fits a logistic regression on the itinerary, duration and cabin class of earlier trips, then adjusts
    the log-odds by a per-destination effect estimated from the residuals. ``has_hotel`` is the observed
    label, returned for evaluation; it is not used as a feature.
    """
    hotel_trip_ids = (
        read_table(spark, source, HOTEL_STAYS.table).select("trip_id").distinct()
    )
    trips = (
        _build_trip_features(
            read_flights(
                spark,
                source,
                *FLIGHTS.key,
                "flight_duration",
                "travel_class",
                *ROUTE_COLUMNS,
            )
        )
        .join(hotel_trip_ids.withColumn("has_hotel", lit(True)), "trip_id", "left")
        .fillna({"has_hotel": False})
    )
    trips = materialize(trips, "trips")
    is_train = col("first_departure") < training_end
    train_df = trips.filter(is_train)
    test_df = trips.filter(~is_train)
    n_train, n_positive = train_df.agg(count("*"), count_if("has_hotel")).first()
    if n_positive in (0, n_train):
        test_df = test_df.withColumn(
            "probability", lit((n_positive + 1) / (n_train + 2))
        )
    else:
        test_df = _predict_probability(train_df, test_df)
    return test_df.select("trip_id", "first_departure", "has_hotel", "probability")


def _build_trip_features(flights: DataFrame) -> DataFrame:
    cabins = cabin_indicators()
    return (
        flights.filter(all_not_null("trip_id", "departure_date"))
        .withColumn("leg", leg_sort_key())
        .groupBy("trip_id")
        .agg(
            F.min("departure_date").alias("first_departure"),
            datediff(F.max("departure_date"), F.min("departure_date")).alias(
                "days_away"
            ),
            count("*").alias("legs"),
            F.sum(parse_duration_minutes("flight_duration")).alias("minutes"),
            (min_by("airport_src", "leg") == max_by("airport_dst", "leg")).alias(
                "returns_home"
            ),
            # With more than two legs, the first arrival is probably a layover rather than the destination.
            when(count("*") <= 2, min_by("airport_dst", "leg")).alias("destination"),
            *(F.max(is_in_cabin).alias(name) for name, is_in_cabin in cabins.items()),
        )
    )


def _predict_probability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    features = [
        indicator(col("returns_home")),
        indicator(col("days_away") == 0),
        indicator(col("days_away") == 1),
        log("legs"),
        log1p("days_away"),
        log1p(zeroifnull("minutes")),
        *map(col, cabin_indicators()),
    ]
    label = indicator(col("has_hotel"))
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS)
    log_odds = fit_linear_score(estimator, train_df, features, label)
    probability = _sigmoid(log_odds)
    residuals = train_df.withColumns(
        {"error": label - probability, "weight": probability * (1 - probability)}
    )
    destination_effects = compute_category_effects(
        residuals, ["destination"], "effect", DESTINATION_PRIOR
    )
    return destination_effects.attach(test_df).withColumn(
        "probability", _sigmoid(log_odds + zeroifnull("effect"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
