"""Recommend hotels from each guest's own stays and those of guests with the same most-visited hotel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    struct,
)

from wayhouse.defaults import TRAINING_END
from wayhouse.models.bookings import read_stays
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike

# Weight of the global popularity prior in a cohort's scores, as a pseudo-count of visits.
POPULARITY_WEIGHT = 30.0
# Weight of the cohort prior in a guest's scores, as a pseudo-count of stays.
CIRCLE_WEIGHT = 8.0


def hotel_recommendations(
    spark: SparkSession,
    source: SourceLike,
    *,
    training_end: date = TRAINING_END,
    hotels: int = 10,
) -> DataFrame:
    """Return the top ``hotels`` hotels by score for each guest with a check-in before ``training_end``.

    Guests with the same most-visited hotel form a cohort (the ``circle`` column), whose candidate list
    blends its members' visits with global popularity. A hotel's score is the guest's stay count there
    plus its candidate weight. Cost scales with the number of stays, as guests are never cross joined
    with all hotels.
    """
    stays = read_stays(
        spark, source, "customer_id", "hotel_id", "check_in_date"
    ).dropna()
    stays = stays.filter(col("check_in_date") < training_end)
    visits = materialize(
        stays.groupBy("customer_id", "hotel_id").agg(count("*").alias("score")),
        "hotel-visits",
    )
    most_visited = min_by("hotel_id", struct(-col("score"), "hotel_id"))
    guests = materialize(
        visits.groupBy("customer_id").agg(most_visited.alias("circle")), "guests"
    )

    candidate_lookup = Lookup(
        materialize(_build_candidate_lists(visits, guests, hotels), "shortlists"),
        "circle",
    )
    candidates = candidate_lookup.attach(guests).select(
        "customer_id", inline("shortlist")
    )
    ranked = _select_top_hotels(visits.unionByName(candidates), "customer_id", hotels)
    return ranked.select("customer_id", "rank_no", "hotel_id", "score")


def _build_candidate_lists(
    visits: DataFrame, guests: DataFrame, top_n: int
) -> DataFrame:
    popular_hotels = (
        visits.groupBy("hotel_id")
        .count()
        .orderBy(desc("count"), "hotel_id")
        .take(top_n)
    )
    weight_per_visit = POPULARITY_WEIGHT / max(visits.count(), 1)
    prior = array(
        *(
            struct(lit(hotel_id), lit(n_guests * weight_per_visit))
            for hotel_id, n_guests in popular_hotels
        )
    )
    cohort_counts = (
        Lookup(guests, "customer_id")
        .attach(visits)
        .groupBy("circle", "hotel_id")
        .count()
    )
    cohort_totals = cohort_counts.groupBy("circle").agg(F.sum("count").alias("visits"))
    prior_scores = cohort_totals.select(
        "circle", inline(prior.cast("array<struct<hotel_id: bigint, score: double>>"))
    )
    weight = CIRCLE_WEIGHT * col("score") / (col("visits") + POPULARITY_WEIGHT)
    return (
        _select_top_hotels(prior_scores.union(cohort_counts), "circle", top_n)
        .join(cohort_totals, "circle")
        .groupBy("circle")
        .agg(collect_list(struct("hotel_id", weight.alias("score"))).alias("shortlist"))
    )


def _select_top_hotels(scores: DataFrame, group_column: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` hotels by total score in each group, breaking ties by lowest hotel id."""
    return (
        scores.groupBy(group_column, "hotel_id")
        .agg(F.sum("score").alias("score"))
        .withColumn(
            "rank_no",
            row_number().over(
                Window.partitionBy(group_column).orderBy(desc("score"), "hotel_id")
            ),
        )
        .filter(col("rank_no") <= top_n)
    )
