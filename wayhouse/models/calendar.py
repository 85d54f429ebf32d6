"""Date and time dimensions, which are generated rather than loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    expr,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from wayhouse.functions.temporal import day_or_night, is_weekend

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
MINUTES_PER_DAY = 1440


def calendar(
    spark: SparkSession, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    """Build ``dim_date`` with one row per day, keyed by ``yyyyMMdd``. Uses ISO weeks, with Monday as day 1."""
    day = date_add(lit(first), col("id").cast("int"))
    return spark.range(0, (last - first).days + 1, numPartitions=1).select(
        (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).alias("date_id"),
        day.alias("date_actual"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month_actual"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "MMM").alias("month_name_abbreviated"),
        quarter(day).alias("quarter_actual"),
        year(day).alias("year_actual"),
        is_weekend(day).alias("weekend_indr"),
    )


def clock(spark: SparkSession) -> DataFrame:
    """Build ``dim_time`` with one row per minute of the day, keyed by ``HHmm``."""
    hour = expr("id div 60").cast("int")
    minute = (col("id") % 60).cast("int")
    return spark.range(0, MINUTES_PER_DAY, numPartitions=1).select(
        (hour * 100 + minute).alias("time_id"),
        format_string("%02d:%02d:00", hour, minute).alias("time_actual"),
        hour.alias("hour"),
        minute.alias("minute"),
        day_or_night(hour).alias("day_night"),
    )


GENERATED_DIMENSIONS = {"dim_date": calendar, "dim_time": clock}
