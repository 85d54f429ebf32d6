"""Source-to-fact audits: reconciliation, deduplication losses, load volumes, late-arriving data and key coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    percentile,
    sequence,
    when,
)

from wayhouse.functions.money import safe_divide, sum_or_zero
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import month_start
from wayhouse.models.bookings import BOOKING_KINDS, FLIGHTS, read_current_bookings
from wayhouse.models.facts import FACTS
from wayhouse.operators.dedup import pre_aggregate_hot_keys
from wayhouse.operators.joins import null_safe_join_condition, union_all
from wayhouse.operators.merge import LOOKBACK_DAYS
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike, open_source, read_table
from wayhouse.sources.schemas import BOOKING_TABLES, LOADED_ON, id_column

BASELINE_DAYS = 28
SPIKE_FACTOR = 1.5


def source_to_fact_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile landed rows and amounts per table and load month: malformed, superseded or kept in the fact."""
    aggregates = []
    for kind in BOOKING_KINDS:
        raw_df = read_table(spark, source, kind.table)
        group_keys = [
            lit(kind.table).alias("source_table"),
            month_start(LOADED_ON).alias("load_month"),
        ]
        aggregates += [
            raw_df.groupBy(*group_keys).agg(
                count("*").alias("raw"),
                count_if(kind.is_malformed()).alias("malformed"),
                F.sum("price").alias("raw_amount"),
            ),
            read_current_bookings(spark, source, kind, "price", LOADED_ON)
            .groupBy(*group_keys)
            .agg(count("*").alias("kept"), F.sum("price").alias("kept_amount")),
        ]
    kept_count = coalesce(F.sum("kept"), lit(0))
    return (
        union_all(aggregates)
        .groupBy("source_table", "load_month")
        .agg(
            F.sum("raw").alias("raw_rows"),
            F.sum("malformed").alias("malformed_rows"),
            (F.sum("raw") - F.sum("malformed") - kept_count).alias("superseded_rows"),
            kept_count.alias("kept_rows"),
            sum_or_zero("raw_amount").alias("raw_amount"),
            sum_or_zero("kept_amount").alias("kept_amount"),
        )
    )


def dedup_lost_bookings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find departures with multiple customers or flight numbers, of which deduplication keeps only one."""
    raw_df = read_table(spark, source, FLIGHTS.table)
    key_collisions = (
        FLIGHTS.typed(raw_df)
        .groupBy(*FLIGHTS.key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("flight_number").alias("flight_numbers"),
        )
        .filter("customers > 1 OR flight_numbers > 1")
    )
    deduplicated_df = FLIGHTS.current(
        raw_df, [*FLIGHTS.key, "customer_id", "flight_number"]
    )
    return (
        key_collisions.alias("crowded")
        .join(
            deduplicated_df.alias("kept"),
            null_safe_join_condition("crowded", "kept", FLIGHTS.key),
        )
        .selectExpr(
            "crowded.*",
            "customer_id AS kept_customer_id",
            "flight_number AS kept_flight_number",
        )
    )


def load_volume_monitor(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare daily row counts with the trailing four-week median to detect failed or duplicate loads."""
    load_counts = []
    for table in BOOKING_TABLES:
        distinct_df = _count_distinct_rows(read_table(spark, source, table))
        load_counts.append(
            distinct_df.groupBy(
                lit(table).alias("source_table"), col(LOADED_ON).alias("load_day")
            ).agg(
                F.sum("copies").alias("row_count"),
                F.sum(col("copies") - 1).alias("copied_rows"),
            )
        )
    # Fill date gaps by expanding each load to one row per day until the next load.
    next_load_day = lead("load_day").over(
        Window.partitionBy("source_table").orderBy("load_day")
    )
    daily_df = (
        union_all(load_counts)
        .withColumn("last_day", coalesce(date_sub(next_load_day, 1), "load_day"))
        .withColumn(LOADED_ON, explode(sequence("load_day", "last_day")))
    )
    is_load_day = col(LOADED_ON) == col("load_day")
    counts = [
        when(is_load_day, col(name)).otherwise(0).alias(name)
        for name in ("row_count", "copied_rows")
    ]
    baseline_window = (
        Window.partitionBy("source_table")
        .orderBy(LOADED_ON)
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    is_spike = (col("baseline") > 0) & (
        col("row_count") > SPIKE_FACTOR * col("baseline")
    )
    return (
        daily_df.select("source_table", LOADED_ON, *counts)
        .withColumn("baseline", percentile("row_count", 0.5).over(baseline_window))
        .withColumn(
            "status",
            when(col("row_count") == 0, "missing")
            .when(is_spike, "spike")
            .otherwise("ok"),
        )
    )


def _count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``.

    Nearly all rows are unique, so they are aggregated after a shuffle into fixed-size partitions, not map-side.
    """

    def sum_counts(partial_df: DataFrame) -> DataFrame:
        return partial_df.groupBy(*df.columns).agg(F.sum("copies").alias("copies"))

    pre_aggregated_df, num_partitions = pre_aggregate_hot_keys(
        df.withColumn("copies", lit(1)), df.columns, sum_counts
    )
    return sum_counts(pre_aggregated_df.repartition(num_partitions, *df.columns))


def lookback_miss_report(
    spark: SparkSession, source: SourceLike, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report, per load, the rows a daily incremental run skips and the lookback needed to include them.

    The lookback is measured from the high-water mark, the latest travel date in earlier loads, so a single
    booking far in the future makes every later run skip nearly everything.
    """
    load_keys = ["source_table", LOADED_ON]
    daily_totals = union_all(
        [
            kind.typed(read_table(spark, source, kind.table))
            .groupBy(
                lit(kind.table).alias("source_table"),
                LOADED_ON,
                col(kind.travel_date).alias("day"),
            )
            .agg(count("*").alias("rows"), F.sum("price").alias("amount"))
            for kind in BOOKING_KINDS
        ]
    )
    daily_totals = materialize(daily_totals, "travel-days")
    prior_loads_window = (
        Window.partitionBy("source_table")
        .orderBy(LOADED_ON)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_travel_dates = daily_totals.groupBy(*load_keys).agg(
        F.max("day").alias("latest")
    )
    watermarks = max_travel_dates.select(
        *load_keys, F.max("latest").over(prior_loads_window).alias("mark")
    )
    is_missed = col("mark").isNotNull() & (
        col("day").isNull() | (col("day") < col("lookback_from"))
    )
    max_lag_days = F.max(datediff("mark", "day"))
    return (
        daily_totals.join(
            watermarks.withColumn("lookback_from", date_sub("mark", lookback_days)),
            load_keys,
        )
        .groupBy(*load_keys, "lookback_from")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_missed, col("rows")).otherwise(0)).alias("missed_rows"),
            sum_or_zero(when(is_missed, col("amount"))).alias("missed_amount"),
            when(max_lag_days < 0, 0).otherwise(max_lag_days).alias("needed_days"),
        )
    )


def arrival_delay_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile the delay in days between travel date and load date, to help size the lookback window.

    ``arrived_share`` is the cumulative share of a table's dated rows. Rows loaded before travel count as day 0.
    """
    delays = [
        kind.typed(read_table(spark, source, kind.table))
        .filter(all_not_null(kind.travel_date))
        .groupBy(
            lit(kind.table).alias("source_table"),
            greatest(datediff(LOADED_ON, kind.travel_date), lit(0)).alias("delay_days"),
        )
        .agg(count("*").alias("row_count"), sum_or_zero().alias("amount"))
        for kind in BOOKING_KINDS
    ]
    table_window = Window.partitionBy("source_table")
    row_sum = F.sum("row_count")
    cumulative_share = safe_divide(
        row_sum.over(table_window.orderBy("delay_days")), row_sum.over(table_window)
    )
    return union_all(delays).withColumn("arrived_share", cumulative_share)


def conflicting_booking_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count, per column, the duplicated bookings whose rows have conflicting values.

    These values depend on which row deduplication keeps. Null conflicts with any non-null value.
    """

    def has_conflict(column: str) -> Column:
        has_nulls = count(column) < count("*")
        return (count(column) > 0) & (has_nulls | (F.min(column) != F.max(column)))

    reports = []
    for kind in BOOKING_KINDS:
        df = kind.typed(read_table(spark, source, kind.table))
        value_columns = df.drop(*kind.key, LOADED_ON).columns
        reports.append(
            df.groupBy(*kind.key)
            .agg(
                count("*").alias("rows"),
                *(has_conflict(name).alias(name) for name in value_columns),
            )
            .filter("rows > 1")
            .agg(
                count("*").alias("redelivered"),
                *(count_if(name).alias(name) for name in value_columns),
            )
            .unpivot("redelivered", value_columns, "column_name", "conflicting")
            .select(
                lit(kind.table).alias("source_table"),
                "column_name",
                "redelivered",
                "conflicting",
            )
        )
    return union_all(reports)


def fact_key_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report foreign key coverage for a full build, splitting null keys into missing ids and unmatched ids.

    ``unkeyed_amount`` is the revenue that drops out of any report joining the fact to that dimension.
    """
    tables = open_source(spark, source)
    referenced_ids, master_ids = [], []
    for fact in FACTS:
        bookings = read_current_bookings(
            spark, source, fact.bookings, "price", *(role.column for role in fact.roles)
        )
        ids = bookings.select(
            "price",
            *(col(role.column).cast("string").alias(role.key) for role in fact.roles),
        )
        referenced_ids.append(
            ids.unpivot("price", None, "column_name", "id").withColumn(
                "model", lit(fact.name)
            )
        )
    for key, table in {
        role.key: role.dimension.table for fact in FACTS for role in fact.roles
    }.items():
        master_ids.append(
            tables(table)
            .select(lit(key), col(id_column(table)).cast("string"))
            .toDF("column_name", "id")
        )

    def count_bookings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("bookings")).otherwise(0))

    return (
        union_all(referenced_ids)
        .groupBy("model", "column_name", "id")
        .agg(count("*").alias("bookings"), F.sum("price").alias("price"))
        .join(
            union_all(master_ids).distinct().withColumn("found", lit(True)),
            ["column_name", "id"],
            "left",
        )
        .groupBy("model", "column_name")
        .agg(
            count_bookings_if(all_not_null("found")).alias("keyed"),
            count_bookings_if(~all_not_null("id")).alias("without_id"),
            count_bookings_if(all_not_null("id") & ~all_not_null("found")).alias(
                "unknown_id"
            ),
            sum_or_zero(when(~all_not_null("found"), col("price"))).alias(
                "unkeyed_amount"
            ),
        )
    )
