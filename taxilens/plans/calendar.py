"""Demand by calendar keys: year and month, weekday and hour, growth on the
same month a year earlier, and the per-trip calendar labels the reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import hour_label, month_key, month_number, rounded_mean
from taxilens.plans import duck


def trips_per_year_month(trips: DataFrame) -> DataFrame:
    """Trips per (year, month) of the start; NULL starts form one NULL group."""
    return trips.groupBy(
        F.year("start_ts").alias("year"), F.month("start_ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))


TRIPS_PER_YEAR_MONTH_SQL = """
SELECT CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month, count(*) AS trips
FROM taxi_trips GROUP BY 1, 2
"""


def weekday_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean total per (weekday 0=Monday, wall-clock hour)."""
    return (
        trips.where(F.col("start_ts").isNotNull())
        .groupBy(F.weekday("start_ts").alias("weekday"), F.hour("start_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_mean("trip_total").cast("double").alias("avg_trip_total"),
        )
    )


WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
       count(*) AS trips, {duck.mean('trip_total')} AS avg_trip_total
FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def year_over_year_trip_growth(trips: DataFrame) -> DataFrame:
    """Monthly trips against the same month one year earlier.

    The year before is looked up by a window over the monthly aggregate, a few
    hundred rows however many trips there are, so the trips are read once.
    """
    monthly = trips_per_year_month(trips.where(F.col("start_ts").isNotNull()))
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    return monthly.withColumn("prior_trips", F.max("trips").over(year_before)).select(
        "year",
        "month",
        "trips",
        "prior_trips",
        F.try_divide(
            ((F.col("trips") - F.col("prior_trips")) * F.lit(100)).cast("double"),
            F.col("prior_trips").cast("double"),
        ).alias("growth_pct"),
    )


YEAR_OVER_YEAR_TRIP_GROWTH_SQL = """
WITH m AS (SELECT CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month, count(*) AS trips
           FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.month, a.trips, b.trips AS prior_trips,
       CAST((a.trips - b.trips) * 100 AS DOUBLE) / b.trips AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""


def trip_calendar_labels(trips: DataFrame) -> DataFrame:
    """Every trip with the calendar keys and labels of its wall-clock start."""
    ts = F.col("start_ts")
    return trips.select(
        "trip_id",
        "start_ts",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        month_number(ts).alias("month_number"),
        F.weekday(ts).alias("weekday"),
        hour_label(ts).alias("hour_label"),
        month_key(ts).alias("month_key"),
    )


TRIP_CALENDAR_LABELS_SQL = f"""
SELECT trip_id, start_ts, CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
       lpad(CAST(month(start_ts) AS VARCHAR), 2, '0') AS month_number,
       CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday,
       {duck.hour_label('hour(start_ts)')} AS hour_label,
       CAST(year(start_ts) AS VARCHAR) || ' ' || strftime(start_ts, '%b') AS month_key
FROM taxi_trips
"""
