"""Run multiple reports against one source and publish the results as SQL tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayhouse.analytics import (
    customers,
    destinations,
    duplicates,
    estimates,
    hotels,
    network,
    revenue,
    routes,
    timelines,
    traffic,
    trips,
)
from wayhouse.defaults import RUN_TIME
from wayhouse.learning import (
    demand,
    fares,
    identity,
    packages,
    recommendations,
    segments,
)
from wayhouse.models import history
from wayhouse.models.bookings import SettledSource
from wayhouse.plans import upkeep
from wayhouse.plans.marts import read_marts, rebuild_marts
from wayhouse.quality import audits, failures, profiles
from wayhouse.session import in_parallel
from wayhouse.sources.inputs import SourceLike, open_source
from wayhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Read-only jobs that do not modify the warehouse. Each takes a session and a source and returns a DataFrame.
REPORTS = {
    report.__name__: report
    for report in (
        revenue.class_yield_monthly,
        revenue.revenue_calendar_rollup,
        revenue.airline_revenue_trend,
        revenue.airline_top_routes,
        routes.route_revenue,
        routes.route_distance_yield,
        routes.route_airline_share,
        routes.fare_outliers,
        timelines.calendar_daily_bookings,
        timelines.clock_departure_profile,
        traffic.day_night_mix,
        traffic.airport_monthly_traffic,
        traffic.airline_seat_load,
        traffic.airport_connections,
        hotels.hotel_occupancy_daily,
        hotels.city_room_rate_monthly,
        hotels.stay_length_by_score,
        hotels.overlapping_stays,
        hotels.destination_affinity,
        trips.trip_bundles,
        trips.hotel_attach_rate,
        trips.trip_itineraries,
        customers.customer_spend_segments,
        customers.customer_rfm_scores,
        customers.customer_cohort_retention,
        customers.passenger_demographics,
        customers.customer_travel_profile,
        duplicates.duplicate_customer_pairs,
        network.travel_companion_groups,
        network.airport_hub_rank,
        network.cheapest_airport_paths,
        estimates.approx_route_travellers,
        estimates.approx_fare_quantiles,
        estimates.approx_active_customers_30d,
        history.customer_history,
        history.flights_with_customer_as_of,
        history.dimension_key_rotations,
        failures.failing_required_values,
        failures.failing_unique_ids,
        failures.failing_references,
        failures.failing_accepted_values,
        failures.failing_date_time_casts,
        audits.source_to_fact_reconciliation,
        audits.dedup_lost_bookings,
        audits.load_volume_monitor,
        audits.lookback_miss_report,
        audits.arrival_delay_profile,
        audits.conflicting_booking_values,
        audits.fact_key_coverage,
        upkeep.incremental_drift_audit,
        profiles.approx_source_profile,
        profiles.approx_dominant_keys,
        fares.fare_prediction,
        packages.hotel_attach_propensity,
        segments.customer_clusters,
        recommendations.hotel_recommendations,
        demand.airport_demand_forecast,
        identity.customer_golden_records,
        identity.customer_identity_map,
    )
}

# Reports that read the stored star schema. Each takes the dimensions and facts, keyed by name.
MART_REPORTS = {"mart_destination_report": destinations.destination_report}
ALL_REPORTS = REPORTS | MART_REPORTS


def mart_destination_report(
    spark: SparkSession, source: SourceLike, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema, then report flights, stays and visitors per destination using only the marts."""
    warehouse = warehouse or Warehouse(spark)
    rebuild_marts(warehouse, open_source(spark, source), RUN_TIME)
    return destinations.destination_report(read_marts(warehouse))


def default_settings(name: str) -> dict[str, object]:
    """Return a report's configurable settings, such as its reporting date, with their default values."""
    return ALL_REPORTS[name].__kwdefaults__ or {}


def publish_reports(
    warehouse: Warehouse,
    names: Sequence[str] = (),
    source: SourceLike | None = None,
    **settings: object,
) -> None:
    """Write the named reports (all by default) to the ``reports`` schema. The source defaults to the landing tables.

    Each of the ``settings`` is passed to the reports that accept it. Deduplicating bookings is the most
    expensive step of most reports, so the result is shared. ``MART_REPORTS`` read the marts without refreshing them.
    """
    names, source = names or list(ALL_REPORTS), source or warehouse.landed
    if unknown := set(names) - set(ALL_REPORTS):
        raise ValueError(
            f"there is no report named {min(unknown)}; choose from {', '.join(ALL_REPORTS)}"
        )
    if unknown := set(settings).difference(*map(default_settings, names)):
        raise ValueError(f"none of the reports has the setting {min(unknown)}")
    if len(REPORTS.keys() & names) > 1:
        source = SettledSource(warehouse.spark, source)

    def publish_report(name: str) -> None:
        report_settings = {
            setting: settings[setting]
            for setting in default_settings(name)
            if setting in settings
        }
        table = warehouse.report(name)
        inputs = (
            [read_marts(warehouse)]
            if name in MART_REPORTS
            else [warehouse.spark, source]
        )
        table.replace(ALL_REPORTS[name](*inputs, **report_settings))
        warehouse.publish(table)
        log.info("stored %s", table.path)

    in_parallel(warehouse.spark, publish_report, dict.fromkeys(names))
