"""Tests for the ML models: accuracy on held-out bookings, absence of data leakage, and robustness to edge cases."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import (
    make_customer,
    make_flight,
    listed,
    march_date,
    make_source,
    make_stay,
)
from wayhouse import crosscheck
from wayhouse.analytics.customers import customer_travel_profile
from wayhouse.defaults import TRAINING_END
from wayhouse.learning.demand import airport_demand_forecast
from wayhouse.learning.fares import fare_prediction
from wayhouse.learning.identity import customer_golden_records, customer_identity_map
from wayhouse.learning.linkage import DIFFERENT, EQUAL, estimate_match_probabilities
from wayhouse.learning.packages import hotel_attach_propensity
from wayhouse.learning.recommendations import hotel_recommendations
from wayhouse.learning.segments import customer_clusters
from wayhouse.sources.inputs import open_source


def query_pandas(tables_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(tables_dir).sql(crosscheck.expand_includes(sql)).df()


def make_modified_source(spark, tables_dir: str, table: str, transform):
    base_source = open_source(spark, tables_dir)
    return lambda name: (
        transform(base_source(name)) if name == table else base_source(name)
    )


def test_fare_model_outperforms_median_baseline(spark, medium_tables):
    flights = query_pandas(
        medium_tables,
        "SELECT * FROM (${current_flights}) WHERE price > 0 AND departure_date NOTNULL",
    )
    is_train = flights.departure_date < pd.Timestamp(TRAINING_END)
    fares = fare_prediction(spark, medium_tables).toPandas().astype({"price": float})
    assert len(fares) == (~is_train).sum()
    error = np.log(fares.predicted_price / fares.price).abs().mean()
    assert (
        error
        <= 0.5 * np.log(flights.price[is_train].median() / fares.price).abs().mean()
    )


def test_holdout_prices_do_not_leak_into_fare_model(spark, rough_tables):
    is_holdout = col("departure_date") >= TRAINING_END.isoformat()
    tripled_price = when(is_holdout, col("price") * 3).otherwise(col("price"))
    modified_source = make_modified_source(
        spark,
        rough_tables,
        "flight_bookings",
        lambda df: df.withColumn("price", tripled_price),
    )
    before, after = (
        listed(fare_prediction(spark, source), "predicted_price")
        for source in (rough_tables, modified_source)
    )
    assert before and all(0 < price < np.inf for price in before)
    assert after == pytest.approx(before)


def test_invalid_holdout_prices_do_not_affect_other_predictions(spark, rough_tables):
    should_invalidate = (col("departure_date") >= TRAINING_END.isoformat()) & (
        col("trip_id") % 2 == 0
    )
    invalidated_price = when(should_invalidate, -F.abs("price")).otherwise(col("price"))
    modified_source = make_modified_source(
        spark,
        rough_tables,
        "flight_bookings",
        lambda df: df.withColumn("price", invalidated_price),
    )
    before_df, after_df = (
        fare_prediction(spark, source).where("trip_id % 2 <> 0")
        for source in (rough_tables, modified_source)
    )
    assert listed(after_df, "predicted_price") == pytest.approx(
        listed(before_df, "predicted_price")
    )


def test_fare_is_predicted_without_training_data(spark):
    source = make_source(
        spark,
        flight_bookings=[
            make_flight(1, "2024-11-01", airline_id=None, airport_src=None)
        ],
    )
    assert fare_prediction(spark, source).first().predicted_price > 0


def test_hotel_attach_propensity_meets_minimum_auc(spark, medium_tables):
    trips_df = hotel_attach_propensity(spark, medium_tables)
    sql = """
        SELECT trip_id, min(departure_date) AS first_departure,
            EXISTS (FROM hotel_bookings WHERE trip_id = flights.trip_id) AS has_hotel
        FROM (${current_flights}) AS flights WHERE trip_id NOTNULL
        GROUP BY trip_id HAVING first_departure >= '2024-10-01'
    """
    assert_matches_sql(
        trips_df.drop("probability"), crosscheck.expand_includes(sql), medium_tables
    )
    scored = trips_df.toPandas()
    pairwise_diffs = np.subtract.outer(
        *(
            scored.probability[scored.has_hotel == label].to_numpy()
            for label in (True, False)
        )
    )
    assert np.heaviside(pairwise_diffs, 0.5).mean() >= 0.62


def test_holdout_hotel_bookings_do_not_leak_into_propensity_model(spark, rough_tables):
    before_df = hotel_attach_propensity(spark, rough_tables)
    holdout_trip_ids = listed(before_df, "trip_id")
    modified_source = make_modified_source(
        spark,
        rough_tables,
        "hotel_bookings",
        lambda df: df.where(~df.trip_id.isin(holdout_trip_ids)),
    )
    probabilities = listed(before_df, "probability")
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
    assert listed(
        hotel_attach_propensity(spark, modified_source), "probability"
    ) == pytest.approx(probabilities)


def test_clusters_are_compact_and_non_empty(spark, medium_tables):
    clusters_df = customer_clusters(spark, medium_tables)
    sql = """
        SELECT customer_id, count(*) FILTER (product = 'flight') AS flights, count(*) - flights AS stays,
            greatest(sum(price), 0)::DECIMAL(28, 2) AS spend
        FROM (${current_bookings}) WHERE customer_id NOTNULL GROUP BY customer_id
    """
    assert_matches_sql(
        clusters_df.drop("cluster_id"), crosscheck.expand_includes(sql), medium_tables
    )
    customers = clusters_df.toPandas()
    features = np.log1p(customers[["flights", "stays", "spend"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.cluster_id].sum()
        <= 0.3 * (features**2).sum().sum()
    )


def test_identical_customers_share_cluster_with_fewer_distinct_points_than_clusters(
    spark,
):
    flights = [
        make_flight(n, customer_id=n, price=price)
        for n, price in enumerate([None, -5, 900, 900])
    ]
    clusters_df = customer_clusters(spark, make_source(spark, flight_bookings=flights))
    assert listed(clusters_df, "customer_id", "spend", "cluster_id") == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 900, 1),
        (3, 900, 1),
    ]


@pytest.mark.parametrize("folder", ["medium_tables", "rough_tables"])
def test_recommendations_are_complete_with_hit_rate_near_popularity_baseline(
    spark, request, folder
):
    tables_dir = request.getfixturevalue(folder)
    stays = query_pandas(
        tables_dir,
        "SELECT customer_id, hotel_id, check_in_date FROM (${current_stays})",
    ).dropna()
    earlier = stays[stays.check_in_date < pd.Timestamp(TRAINING_END)]
    later = stays.drop(earlier.index).query("customer_id in @earlier.customer_id")
    recs = (
        hotel_recommendations(spark, tables_dir)
        .toPandas()
        .sort_values(["customer_id", "rank_no"])
    )

    assert set(recs.customer_id) == set(earlier.customer_id) and set(
        recs.hotel_id
    ) <= set(earlier.hotel_id)
    for _, group in recs.groupby("customer_id"):
        assert (
            list(group.rank_no) == list(range(1, 11))
            and group.hotel_id.is_unique
            and group.score.is_monotonic_decreasing
        )
    popular_hotel_ids = (
        earlier.groupby("hotel_id").customer_id.nunique().nlargest(10).index
    )
    hits = later.merge(recs).customer_id.nunique()
    assert (
        hits
        >= 0.9 * later[later.hotel_id.isin(popular_hotel_ids)].customer_id.nunique()
    )


def test_recommends_all_hotels_when_fewer_than_ten(spark):
    stays = [
        make_stay(1),
        make_stay(2, customer_id=2, hotel_id=2),
        make_stay(3, "2024-11-01", hotel_id=3),
        make_stay(4, hotel_id=None),
    ]
    recs_df = hotel_recommendations(spark, make_source(spark, hotel_bookings=stays))
    assert listed(recs_df, "customer_id", "rank_no", "hotel_id") == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 2),
        (2, 2, 1),
    ]


def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, medium_tables):
    sql = """
        SELECT airport_src, floor((departure_date - DATE '2024-12-02') / 7)::INT AS week
        FROM (${current_flights}) WHERE airport_src NOTNULL AND departure_date NOTNULL
    """
    flights = query_pandas(medium_tables, sql)
    airports = sorted(flights.airport_src[flights.week < 0].unique())
    weekly_counts = pd.crosstab(flights.airport_src, flights.week).reindex(
        airports, columns=range(-8, 8), fill_value=0
    )
    recent, actual = np.hsplit(weekly_counts.to_numpy(), 2)
    forecast = (
        airport_demand_forecast(spark, medium_tables)
        .toPandas()
        .pivot(index="airport_src", columns="week_start")
    )
    assert (forecast.actual.to_numpy() == actual).all()
    error = np.abs(forecast.forecast.to_numpy() - actual).sum()
    assert error <= 1.1 * np.abs(recent.mean(axis=1, keepdims=True) - actual).sum()


def test_forecast_handles_sparse_history_and_ignores_future_flights(spark):
    history = [
        make_flight(1, "1950-01-01"),
        make_flight(2, "2024-11-30", airport_src=2),
        make_flight(3, None),
    ]
    future = [make_flight(4, "2024-12-02"), make_flight(5, "2024-12-03", airport_src=3)]
    before, after = (
        listed(
            airport_demand_forecast(
                spark, make_source(spark, flight_bookings=flights)
            ).drop("actual")
        )
        for flights in (history, history + future)
    )
    assert before == after and len(before) == 16
    assert all(0 <= forecast < np.inf for *_, forecast in before)


def test_identity_map_merges_duplicate_registrations_but_not_relatives(
    spark, medium_tables
):
    sql = """
        SELECT * FROM (${current_customers})
        WHERE COLUMNS(*) NOTNULL AND birthdate > '1901' AND length(trim(customer_first_name)) > 3
            AND trim(customer_family_name) <> ''
        ORDER BY customer_id LIMIT 200
    """
    customers = (
        connect_duckdb(medium_tables)
        .sql(crosscheck.expand_includes(sql))
        .to_arrow_table()
        .to_pylist()
    )
    # Synthetic records: duplicate registrations with a typo in the first name, and relatives of other customers.
    id_offset = 10**9
    with_duplicate = customers[:100]
    with_relative = customers[100:]
    synthetic_rows = [
        customer
        | {"customer_first_name": customer["customer_first_name"].strip() + "e"}
        for customer in with_duplicate
    ]
    synthetic_rows += [
        customer | {"customer_first_name": f"Relative {n:03}"}
        for n, customer in enumerate(with_relative)
    ]
    synthetic_source = make_source(
        spark,
        customers=[
            row | {"customer_id": row["customer_id"] + id_offset}
            for row in synthetic_rows
        ],
    )
    source = make_modified_source(
        spark,
        medium_tables,
        "customers",
        lambda df: df.union(synthetic_source("customers")),
    )

    golden_ids = dict(customer_identity_map(spark, source).collect())
    is_merged = [
        golden_ids[row["customer_id"]] == golden_ids[row["customer_id"] + id_offset]
        for row in customers
    ]
    assert sum(is_merged[:100]) >= 95 and sum(is_merged[100:]) == 0


def test_travel_history_disambiguates_same_name_customers_without_birthdate(
    spark, medium_tables
):
    sql = """
        SELECT DISTINCT ON (lower(trim(customer_first_name)), lower(trim(customer_family_name))) *
        FROM (${current_customers})
        WHERE COLUMNS(*) NOTNULL AND trim(customer_first_name) <> '' AND trim(customer_family_name) <> ''
        ORDER BY customer_id LIMIT 100
    """
    # Synthetic pairs of customer IDs with the same name. Only the first 50 pairs also share an airport and a hotel.
    synthetic_tables = {"customers": [], "flight_bookings": [], "hotel_bookings": []}
    id_offset = 10**9
    for n, customer in enumerate(
        connect_duckdb(medium_tables)
        .sql(crosscheck.expand_includes(sql))
        .to_arrow_table()
        .to_pylist()
    ):
        for copy_index, birthdate in enumerate(
            [f"{1800 + n}-03-{n % 28 + 1:02}", "1900-01-01"]
        ):
            customer_id = id_offset + 2 * n + copy_index
            location_id = id_offset + 2 * n + (copy_index and n >= 50)
            synthetic_tables["customers"].append(
                customer | {"customer_id": customer_id, "birthdate": birthdate}
            )
            synthetic_tables["flight_bookings"].append(
                make_flight(
                    customer_id, customer_id=customer_id, airport_src=location_id
                )
            )
            synthetic_tables["hotel_bookings"].append(
                make_stay(customer_id, customer_id=customer_id, hotel_id=location_id)
            )
    base_source = open_source(spark, medium_tables)
    synthetic_source = make_source(spark, **synthetic_tables)

    golden_ids = dict(
        customer_identity_map(
            spark, lambda table: base_source(table).union(synthetic_source(table))
        ).collect()
    )
    is_merged = [
        golden_ids[id_offset + 2 * n] == golden_ids[id_offset + 2 * n + 1]
        for n in range(100)
    ]
    assert is_merged == [True] * 50 + [False] * 50


def test_golden_records_preserve_id_count_and_travel_totals(spark, rough_tables):
    totals = [F.sum(name) for name in ("flights", "stays", "spend")]
    golden_df = customer_golden_records(spark, rough_tables)
    profiles_df = customer_travel_profile(spark, rough_tables)
    assert (
        golden_df.agg(F.sum("merged_ids"), *totals).first()[:]
        == profiles_df.agg(count("*"), *totals).first()[:]
    )


def test_match_probability_is_high_for_agreement_patterns_rare_among_non_matches():
    full_agreement = (EQUAL, EQUAL, EQUAL)
    partial_agreement = (EQUAL, DIFFERENT, DIFFERENT)
    non_match_counts = {
        (DIFFERENT, DIFFERENT, DIFFERENT): 9000,
        partial_agreement: 1000,
    }
    probabilities = estimate_match_probabilities(
        {full_agreement: 200, partial_agreement: 300}, non_match_counts, records=10_000
    )
    assert (
        probabilities[full_agreement] > 0.99 and probabilities[partial_agreement] < 0.01
    )


def test_golden_record_uses_latest_non_null_value_per_attribute(spark):
    unrelated_customers = [
        make_customer(n, f"{n} {n}", f"Family {n * n}", birthdate=f"{1800 + n}-01-01")
        for n in range(100, 200)
    ]
    records = [
        make_customer(1, "Jos\u00e9", customer_gender="M"),
        make_customer(2, " JOSE\u0301", customer_gender="M"),
        make_customer(3, "Jose", customer_gender=None, loaded_on=march_date(9)),
        make_customer(4, "Jos\u00e9", birthdate="1900-01-01"),
        make_customer(None),
    ]
    flights = [make_flight(1, customer_id=1), make_flight(2, customer_id=3)]
    golden_df = customer_golden_records(
        spark,
        make_source(
            spark, customers=unrelated_customers + records, flight_bookings=flights
        ),
    )
    columns = [
        "golden_customer_id",
        "merged_ids",
        "customer_first_name",
        "customer_gender",
        "birthdate",
        "spend",
    ]
    golden_rows = listed(golden_df, *columns)
    assert golden_rows[:2] == [
        (1, 3, "Jose", "M", date(1990, 5, 17), 200),
        (4, 1, "Jos\u00e9", "F", None, 0),
    ]
    assert len(golden_rows) == 102
