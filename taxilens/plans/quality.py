"""Data-quality reports on the trip table: column profile, totals that do
not add up, implausible trips, withheld locations, exact repeated rows and
trip ids that carry conflicting versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions import present
from taxilens.plans import duck
from taxilens.schema import TRIP_COLUMNS, TRIP_FIELDS


def trip_column_profile(trips: DataFrame) -> DataFrame:
    """Rows, NULLs, empty strings and exact distinct non-NULL values of every
    trip column.

    One single-column aggregate per column, unioned: each reads only its own
    Parquet column, and its distinct count is a two-level hash aggregate.
    """
    types = dict(TRIP_FIELDS)
    parts = []
    for name in TRIP_COLUMNS:
        c = F.col(name)
        empty = (
            F.count(F.when(c == F.lit(""), F.lit(1)))
            if isinstance(types[name], T.StringType)
            else F.lit(0).cast("bigint")
        )
        parts.append(
            trips.select(name).agg(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(c.isNull(), F.lit(1))).alias("null_count"),
                empty.alias("empty_count"),
                F.count_distinct(c).alias("distinct_count"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {n} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {n} = '')" if isinstance(t, T.StringType) else "CAST(0 AS BIGINT)")
    + f" AS empty_count, count(DISTINCT {n}) AS distinct_count FROM taxi_trips"
    for n, t in TRIP_FIELDS
)


def fare_component_mismatch(trips: DataFrame) -> DataFrame:
    """Trips whose stored total differs from fare + tips + tolls + extras."""
    parts = ["fare", "tips", "tolls", "extras"]
    component_sum = F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras")
    all_known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in parts + ["trip_total"]])
    return (
        trips.where(all_known)
        .select("trip_id", "start_ts", "company", "trip_total", component_sum.alias("component_sum"))
        .where(F.col("trip_total") != F.col("component_sum"))
        .withColumn("difference", F.col("trip_total") - F.col("component_sum"))
    )


FARE_COMPONENT_MISMATCH_SQL = """
SELECT trip_id, start_ts, company, trip_total, fare + tips + tolls + extras AS component_sum,
       trip_total - (fare + tips + tolls + extras) AS difference
FROM taxi_trips
WHERE fare IS NOT NULL AND tips IS NOT NULL AND tolls IS NOT NULL AND extras IS NOT NULL AND trip_total IS NOT NULL
  AND trip_total <> fare + tips + tolls + extras
"""


def implausible_reasons(max_mph: int = 100, max_miles: int = 200) -> Column:
    """Every reason why a trip's times, duration or distance cannot be right,
    sorted. Speed is compared exactly as miles x 3600 > max_mph x seconds."""
    s, m = F.col("trip_seconds"), F.col("trip_miles")
    checks = [
        ("distance_without_time", (s == F.lit(0)) & (m > F.lit(0))),
        ("end_before_start", F.col("end_ts") < F.col("start_ts")),
        ("over_speed", (s > F.lit(0)) & (m * F.lit(3600) > F.lit(max_mph) * s)),
        ("too_far", m > F.lit(max_miles)),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks)]), lambda x: x.isNotNull()
    )


def implausible_trips(trips: DataFrame, max_mph: int = 100, max_miles: int = 200) -> DataFrame:
    """Trips with any reason to be implausible, and all their reasons."""
    return (
        trips.select("trip_id", "taxi_id", "start_ts", implausible_reasons(max_mph, max_miles).alias("reasons"))
        .where(F.size("reasons") > F.lit(0))
    )


IMPLAUSIBLE_TRIPS_SQL = """
WITH r AS (SELECT trip_id, taxi_id, start_ts,
  list_filter([CASE WHEN trip_seconds = 0 AND trip_miles > 0 THEN 'distance_without_time' END,
               CASE WHEN end_ts < start_ts THEN 'end_before_start' END,
               CASE WHEN trip_seconds > 0 AND trip_miles * 3600 > 100 * trip_seconds THEN 'over_speed' END,
               CASE WHEN trip_miles > 200 THEN 'too_far' END], lambda x: x IS NOT NULL) AS reasons
  FROM taxi_trips)
SELECT * FROM r WHERE len(reasons) > 0
"""


def withheld_location_rates(trips: DataFrame) -> DataFrame:
    """Per year of the start (NULL starts form a NULL year): trips withholding
    the pickup region, the dropoff region or both."""
    p_gone = ~present("pickup_region")
    d_gone = ~present("dropoff_region")
    return trips.groupBy(F.year("start_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(p_gone, F.lit(1))).alias("pickup_withheld"),
        F.count(F.when(d_gone, F.lit(1))).alias("dropoff_withheld"),
        F.count(F.when(p_gone & d_gone, F.lit(1))).alias("both_withheld"),
    )


WITHHELD_LOCATION_RATES_SQL = f"""
SELECT CAST(year(start_ts) AS INTEGER) AS year, count(*) AS trips,
       count(*) FILTER (WHERE NOT {duck.present('pickup_region')}) AS pickup_withheld,
       count(*) FILTER (WHERE NOT {duck.present('dropoff_region')}) AS dropoff_withheld,
       count(*) FILTER (WHERE NOT {duck.present('pickup_region')} AND NOT {duck.present('dropoff_region')}) AS both_withheld
FROM taxi_trips GROUP BY 1
"""


def trip_distinct_rows(trips: DataFrame) -> DataFrame:
    """One copy of each distinct 23-column row; NULLs compare equal."""
    return trips.select(*TRIP_COLUMNS).distinct()


TRIP_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM taxi_trips"


def conflicting_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids whose rows are not all identical: distinct versions and rows.

    Rows are first counted per distinct 23-column version; the second
    aggregate then sees one row per version, not per repeat.
    """
    versions = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("row_count"))
        .where(F.col("versions") >= F.lit(2))
    )


CONFLICTING_TRIP_IDS_SQL = f"""
WITH v AS (SELECT {', '.join(TRIP_COLUMNS)}, count(*) AS n FROM taxi_trips GROUP BY ALL)
SELECT trip_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS row_count FROM v GROUP BY trip_id HAVING count(*) >= 2
"""


def trip_total_histogram(trips: DataFrame, width: int = 5) -> DataFrame:
    """Trips per start year (NULL starts form a NULL year) and trip-total
    bucket [bucket_start, bucket_start + width); NULL totals form a NULL
    bucket. Shows how totals spread and where outliers sit."""
    bucket = (F.floor(F.col("trip_total") / F.lit(width)) * F.lit(width)).cast("decimal(18,2)")
    return trips.groupBy(F.year("start_ts").alias("year"), bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


TRIP_TOTAL_HISTOGRAM_SQL = """
SELECT CAST(year(start_ts) AS INTEGER) AS year, CAST(floor(trip_total / 5) * 5 AS DECIMAL(18,2)) AS bucket_start,
       count(*) AS trips
FROM taxi_trips GROUP BY 1, 2
"""
