"""Compare sketch estimates and iterative scores with exact results on handcrafted, typical and corrupted, skewed data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.brute_force import reference_page_rank
from tests.compare import connect_duckdb
from tests.rows import make_flight, make_stay, write_parquet_tables
from wayhouse import crosscheck
from wayhouse.analytics.estimates import (
    FARE_QUANTILES,
    approx_active_customers_30d,
    approx_fare_quantiles,
    approx_route_travellers,
)
from wayhouse.analytics.network import airport_hub_rank


@pytest.fixture(scope="module")
def hand_made_tables(tmp_path_factory) -> str:
    flights = [
        *(
            make_flight(
                n, f"2024-03-{n:02}", customer_id=n % 4, airport_dst=n % 3, price=n - 5
            )
            for n in range(1, 32)
        ),
        *[
            make_flight(
                40,
                "2024-04-29",
                customer_id=7,
                airport_src=2,
                airport_dst=5,
                travel_class="",
            )
        ]
        * 3,
        make_flight(None, None, customer_id=None, airline_id=None, airport_src=None),
        make_flight(41, "2024-02-30", price=None),
    ]
    stays = [
        make_stay(1, "2024-04-30", customer_id=8),
        make_stay(2, None, hotel_id=None),
    ]
    return write_parquet_tables(
        tmp_path_factory.mktemp("hand-made"),
        flight_bookings=flights,
        hotel_bookings=stays,
    )


@pytest.fixture(params=["hand_made_tables", "medium_tables", "rough_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(tables_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(tables_dir).sql(crosscheck.expand_includes(sql)).fetchall()


def approx_count(count: int):
    return pytest.approx(count, rel=0.04, abs=1)


def test_route_travellers(spark, tables):
    sql = """
        SELECT if(airport_src IS NULL, 'total', if(airport_dst IS NULL, 'origin', 'route')), airport_src, airport_dst,
            count(*), count(DISTINCT customer_id)
        FROM flight_bookings WHERE customer_id NOTNULL AND airport_src NOTNULL AND airport_dst NOTNULL
        GROUP BY ROLLUP (airport_src, airport_dst)
    """
    estimated = {
        row[:4]: row.travellers
        for row in approx_route_travellers(spark, tables).collect()
    }
    assert estimated == {
        row[:4]: approx_count(row[4]) for row in query_exact_results(tables, sql)
    }


def test_active_customers(spark, tables):
    sql = """
        SELECT DISTINCT travel_date, count(*) OVER (PARTITION BY travel_date),
            count(DISTINCT customer_id) OVER (ORDER BY travel_date RANGE INTERVAL 29 DAYS PRECEDING)
        FROM (${landed_bookings}) WHERE customer_id NOTNULL AND travel_date NOTNULL
    """
    estimated = {
        row[:2]: row.active_customers
        for row in approx_active_customers_30d(spark, tables).collect()
    }
    assert estimated == {
        row[:2]: approx_count(row[2]) for row in query_exact_results(tables, sql)
    }


def test_fare_quantiles_are_observed_prices_within_rank_tolerance(spark, tables):
    sql = """
        SELECT airline_id, travel_class, list(price ORDER BY price)
        FROM (${current_flights}) WHERE price NOTNULL GROUP BY ALL
    """
    prices_by_group = {row[:2]: row[2] for row in query_exact_results(tables, sql)}
    rows = approx_fare_quantiles(spark, tables).collect()
    assert {row[:2]: row.bookings for row in rows} == {
        group: len(prices) for group, prices in prices_by_group.items()
    }
    for row in rows:
        prices, tolerance = prices_by_group[row[:2]], 0.005 * row.bookings + 1
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in FARE_QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.bookings
                <= max_rank + tolerance
            )


def test_hub_rank_matches_reference_page_rank(spark, tables):
    sql = "SELECT airport_src AS a, airport_dst AS b, count(*) FROM (${current_flights}) WHERE a <> b GROUP BY ALL"
    routes = query_exact_results(tables, sql)
    rows = airport_hub_rank(spark, tables).collect()
    assert {row.airport_id: row.hub_score for row in rows} == pytest.approx(
        reference_page_rank(routes), abs=1e-11
    )
    assert all(
        row.departures == sum(n for origin, _, n in routes if origin == row.airport_id)
        for row in rows
    )
