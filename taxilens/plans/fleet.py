"""Taxi-level and trip-duration reports: daily activity, shifts, gaps between
starts, monthly revenue ranks, mean speed and exact duration percentiles.

Per-taxi windows run over (taxi, start) aggregates rather than raw trips, so
a taxi's window holds at most one row per distinct start time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import half_up_quotient
from taxilens.plans import duck


def _started(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("start_ts").isNotNull())


def taxi_daily_activity(trips: DataFrame) -> DataFrame:
    """Per taxi and calendar day of the start: trips, miles, revenue, first
    start and last non-NULL end."""
    return _started(trips).groupBy("taxi_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_total").alias("revenue"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
    )


TAXI_DAILY_ACTIVITY_SQL = """
SELECT taxi_id, CAST(start_ts AS DATE) AS day, count(*) AS trips, sum(trip_miles) AS miles,
       sum(trip_total) AS revenue, min(start_ts) AS first_start, max(end_ts) AS last_end
FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def _per_start(trips: DataFrame) -> DataFrame:
    return _started(trips).groupBy("taxi_id", "start_ts").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("revenue")
    )


def taxi_shift_sessions(trips: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Each taxi's trips split into shifts wherever `gap_hours` or more pass
    between consecutive distinct start times."""
    starts = _per_start(trips)
    w = Window.partitionBy("taxi_id").orderBy("start_ts")
    prev = F.lag("start_ts").over(w)
    new_shift = F.when(
        prev.isNull() | (F.col("start_ts") >= prev + F.make_dt_interval(hours=F.lit(gap_hours))), 1
    ).otherwise(0)
    numbered = starts.withColumn("_new", new_shift).withColumn(
        "_shift", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("taxi_id", "_shift").agg(
        F.min("start_ts").alias("shift_start"),
        F.max("start_ts").alias("shift_end"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    ).drop("_shift")


TAXI_SHIFT_SESSIONS_SQL = """
WITH s AS (SELECT taxi_id, start_ts, count(*) AS trips, sum(trip_total) AS revenue
           FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(start_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts) IS NULL
                       OR start_ts >= lag(start_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts) + INTERVAL 6 HOUR
                     THEN 1 ELSE 0 END AS new FROM s),
n AS (SELECT *, sum(new) OVER (PARTITION BY taxi_id ORDER BY start_ts ROWS UNBOUNDED PRECEDING) AS shift FROM f)
SELECT taxi_id, min(start_ts) AS shift_start, max(start_ts) AS shift_end, CAST(sum(trips) AS BIGINT) AS trips,
       sum(revenue) AS revenue
FROM n GROUP BY taxi_id, shift
"""


def taxi_trip_gaps(trips: DataFrame) -> DataFrame:
    """Per distinct (taxi, start): trips and whole minutes since the taxi's
    previous distinct start."""
    starts = _started(trips).groupBy("taxi_id", "start_ts").agg(F.count(F.lit(1)).alias("trips"))
    prev = F.lag("start_ts").over(Window.partitionBy("taxi_id").orderBy("start_ts"))
    return starts.withColumn("prev_start", prev).withColumn(
        "gap_minutes",
        F.timestamp_diff("MINUTE", F.col("prev_start"), F.col("start_ts")),
    )


TAXI_TRIP_GAPS_SQL = """
WITH s AS (SELECT taxi_id, start_ts, count(*) AS trips FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2)
SELECT taxi_id, start_ts, trips, lag(start_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts) AS prev_start,
       date_diff('minute', lag(start_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts), start_ts) AS gap_minutes
FROM s
"""


def revenue_per_taxi_month(trips: DataFrame) -> DataFrame:
    """Per taxi and calendar month: trips, revenue and the taxi's revenue
    rank that month; taxis without revenue get no rank."""
    g = _started(trips).groupBy(
        "taxi_id", F.year("start_ts").alias("year"), F.month("start_ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("revenue"))
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.col("revenue").desc_nulls_last()))
    return g.withColumn("rank", F.when(F.col("revenue").isNotNull(), rank).cast("int"))


REVENUE_PER_TAXI_MONTH_SQL = """
WITH g AS (SELECT taxi_id, CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
                  count(*) AS trips, sum(trip_total) AS revenue
           FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(CASE WHEN revenue IS NOT NULL THEN rank() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST) END AS INTEGER) AS rank
FROM g
"""


def average_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Miles per hour from summed miles and seconds, per wall-clock hour."""
    kept = trips.where(
        F.col("start_ts").isNotNull()
        & F.col("trip_miles").isNotNull()
        & F.col("trip_seconds").isNotNull()
        & (F.col("trip_seconds") > F.lit(0))
    )
    g = kept.groupBy(F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("_m"),
        F.sum("trip_seconds").alias("_s"),
    )
    return g.select(
        "hour", "trips", (F.col("_m").cast("double") * F.lit(3600.0) / F.col("_s").cast("double")).alias("mph")
    )


AVERAGE_SPEED_BY_HOUR_SQL = """
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS trips,
       CAST(sum(trip_miles) AS DOUBLE) * 3600.0 / CAST(sum(trip_seconds) AS DOUBLE) AS mph
FROM taxi_trips WHERE start_ts IS NOT NULL AND trip_miles IS NOT NULL AND trip_seconds IS NOT NULL AND trip_seconds > 0
GROUP BY 1
"""


def nearest_rank_percentiles(
    df: DataFrame, group_cols: list[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each q, the smallest
    value v with at least q of the group's values <= v.

    Values are first counted per (group, value), which combines map-side, so
    each group ships one row per distinct value rather than every row; a
    running count over the sorted distinct values then finds each rank.
    """
    hist = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy(value)
    running = hist.withColumns(
        {
            "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_c").over(Window.partitionBy(*group_cols)),
        }
    )
    aggs = [F.sum("_c").alias("trips")]
    for name, q in quantiles.items():
        target = F.ceil(F.col("_n") * F.lit(Decimal(str(q))))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return running.groupBy(*group_cols).agg(*aggs)


def trip_duration_percentiles_by_hour(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip seconds per wall-clock hour."""
    kept = trips.where(F.col("start_ts").isNotNull() & F.col("trip_seconds").isNotNull()).select(
        F.hour("start_ts").alias("hour"), "trip_seconds"
    )
    return nearest_rank_percentiles(
        kept, ["hour"], "trip_seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9}
    ).select("hour", F.col("trips").cast("bigint").alias("trips"), "p50_seconds", "p90_seconds")


TRIP_DURATION_PERCENTILES_BY_HOUR_SQL = """
WITH k AS (SELECT CAST(hour(start_ts) AS INTEGER) AS hour, trip_seconds,
                  row_number() OVER (PARTITION BY hour(start_ts) ORDER BY trip_seconds) AS rn,
                  count(*) OVER (PARTITION BY hour(start_ts)) AS n
           FROM taxi_trips WHERE start_ts IS NOT NULL AND trip_seconds IS NOT NULL)
SELECT hour, max(n) AS trips,
       min(trip_seconds) FILTER (WHERE rn >= ceil(n * 0.5)) AS p50_seconds,
       min(trip_seconds) FILTER (WHERE rn >= ceil(n * 0.9)) AS p90_seconds
FROM k GROUP BY hour
"""


def hourly_revenue_per_mile(trips: DataFrame) -> DataFrame:
    """Per wall-clock hour of the start: trips with a known total and
    distance, their exact revenue and miles, and revenue per mile rounded
    half up to cents; when in the day driving earns most per mile."""
    kept = trips.where(
        F.col("start_ts").isNotNull() & F.col("trip_total").isNotNull() & F.col("trip_miles").isNotNull()
    )
    g = kept.groupBy(F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_total").alias("revenue"),
        F.sum("trip_miles").alias("miles"),
    )
    return g.withColumn(
        "dollars_per_mile", half_up_quotient(F.col("revenue"), F.col("miles")).cast("double")
    )


HOURLY_REVENUE_PER_MILE_SQL = f"""
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS trips, sum(trip_total) AS revenue, sum(trip_miles) AS miles,
       {duck.ratio('sum(trip_total) * 100 * 100', 'sum(trip_miles) * 100')} AS dollars_per_mile
FROM taxi_trips WHERE start_ts IS NOT NULL AND trip_total IS NOT NULL AND trip_miles IS NOT NULL GROUP BY 1
"""


def double_booked_taxis(trips: DataFrame) -> DataFrame:
    """Trips during which the same taxi was on another trip, with the number of those trips.

    Two trips clash if each starts before the other ends. A taxi's trips are first cut
    into stretches that no trip reaches across, so a trip is only compared with those of
    its own stretch, and most trips, alone in theirs, with none. Repeated rows count once
    and versions of one trip never clash.
    """
    spans = trips.where(F.col("end_ts") >= F.col("start_ts")).select("taxi_id", "trip_id", "start_ts", "end_ts").distinct()
    in_order = Window.partitionBy("taxi_id").orderBy("start_ts", "end_ts", "trip_id")
    latest_end = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_ts") >= latest_end, F.lit(True)).cast("int")
    stretches = spans.withColumn("_opens", opens).withColumn("_stretch", F.sum("_opens").over(in_order))
    several = F.count(F.lit(1)).over(Window.partitionBy("taxi_id", "_stretch")) > 1
    busy = stretches.withColumn("_several", several).where("_several")
    a, b = busy.alias("a"), busy.alias("b")
    clash = (
        (F.col("a.taxi_id") == F.col("b.taxi_id"))
        & (F.col("a._stretch") == F.col("b._stretch"))
        & (F.col("a.trip_id") != F.col("b.trip_id"))
        & (F.col("a.start_ts") < F.col("b.end_ts"))
        & (F.col("b.start_ts") < F.col("a.end_ts"))
    )
    return (
        a.join(b, clash)
        .groupBy("a.taxi_id", "a.trip_id", "a.start_ts", "a.end_ts")
        .agg(F.count_distinct("b.trip_id").alias("clashes"))
    )


DOUBLE_BOOKED_TAXIS_SQL = """
WITH s AS (SELECT DISTINCT taxi_id, trip_id, start_ts, end_ts FROM taxi_trips WHERE end_ts >= start_ts)
SELECT a.taxi_id, a.trip_id, a.start_ts, a.end_ts, count(DISTINCT b.trip_id) AS clashes
FROM s a JOIN s b ON a.taxi_id = b.taxi_id AND a.trip_id <> b.trip_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY ALL
"""
