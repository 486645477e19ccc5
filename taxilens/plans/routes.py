"""Where trips go: busiest pickup regions and routes, the distinct route set,
community-area flows, company shares at each origin, the busiest weekly slots
of each region and the weighted route graph.

Shares that need a group total compute it with a window over the already
aggregated rows (one row per region or route), never over the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import present, rounded_mean
from taxilens.operators.ranking import top_k, top_k_per_group
from taxilens.operators.scalars import attach_scalar
from taxilens.plans import duck


def _routes(trips: DataFrame) -> DataFrame:
    return trips.where(present("pickup_region") & present("dropoff_region"))


def top_pickup_regions(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup regions with most trips and their share of all trips
    that name a pickup region."""
    counts = (
        trips.where(present("pickup_region"))
        .groupBy("pickup_region")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    total = counts.agg(F.sum("trips").alias("_all"))
    best = top_k(counts, [F.col("trips").desc(), F.col("pickup_region")], k)
    return attach_scalar(best, total).select(
        F.col("rank").cast("int").alias("rank"),
        "pickup_region",
        "trips",
        (F.col("trips") * F.lit(100) / F.col("_all")).alias("share"),
    )


TOP_PICKUP_REGIONS_SQL = f"""
WITH c AS (SELECT pickup_region, count(*) AS trips FROM taxi_trips WHERE {duck.present('pickup_region')} GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_region) AS rank,
             sum(trips) OVER () AS total FROM c)
SELECT CAST(rank AS INTEGER) AS rank, pickup_region, trips, trips * 100.0 / total AS share FROM r WHERE rank <= 10
"""


def top_routes_overall(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest directed routes over all time with mean miles and total."""
    g = _routes(trips).groupBy("pickup_region", "dropoff_region").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_mean("trip_miles").cast("double").alias("avg_trip_miles"),
        rounded_mean("trip_total").cast("double").alias("avg_trip_total"),
    )
    best = top_k(g, [F.col("trips").desc(), F.col("pickup_region"), F.col("dropoff_region")], k)
    return best.select(
        F.col("rank").cast("int").alias("rank"),
        "pickup_region", "dropoff_region", "trips", "avg_trip_miles", "avg_trip_total",
    )


TOP_ROUTES_OVERALL_SQL = f"""
WITH g AS (SELECT pickup_region, dropoff_region, count(*) AS trips,
                  {duck.mean('trip_miles')} AS avg_trip_miles, {duck.mean('trip_total')} AS avg_trip_total
           FROM taxi_trips WHERE {duck.present('pickup_region')} AND {duck.present('dropoff_region')} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_region, dropoff_region) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, pickup_region, dropoff_region, trips, avg_trip_miles, avg_trip_total
FROM r WHERE rank <= 20
"""


def distinct_routes(trips: DataFrame) -> DataFrame:
    """The distinct directed (pickup, dropoff) region pairs."""
    return _routes(trips).select("pickup_region", "dropoff_region").distinct()


DISTINCT_ROUTES_SQL = f"""
SELECT DISTINCT pickup_region, dropoff_region FROM taxi_trips
WHERE {duck.present('pickup_region')} AND {duck.present('dropoff_region')}
"""


def community_flow_matrix(trips: DataFrame) -> DataFrame:
    """Trips and mean total between pickup and dropoff community areas."""
    return (
        trips.where(F.col("pickup_community").isNotNull() & F.col("dropoff_community").isNotNull())
        .groupBy("pickup_community", "dropoff_community")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_mean("trip_total").cast("double").alias("avg_trip_total"),
        )
    )


COMMUNITY_FLOW_MATRIX_SQL = f"""
SELECT pickup_community, dropoff_community, count(*) AS trips, {duck.mean('trip_total')} AS avg_trip_total
FROM taxi_trips WHERE pickup_community IS NOT NULL AND dropoff_community IS NOT NULL GROUP BY 1, 2
"""


def company_share_at_pickup(trips: DataFrame) -> DataFrame:
    """Each company's share of the trips starting at each pickup region."""
    counts = (
        trips.where(present("pickup_region") & present("company"))
        .groupBy("pickup_region", "company")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    region_trips = F.sum("trips").over(Window.partitionBy("pickup_region"))
    return counts.withColumn("region_trips", region_trips).withColumn(
        "share", F.col("trips") * F.lit(100) / F.col("region_trips")
    )


COMPANY_SHARE_AT_PICKUP_SQL = f"""
WITH c AS (SELECT pickup_region, company, count(*) AS trips FROM taxi_trips
           WHERE {duck.present('pickup_region')} AND {duck.present('company')} GROUP BY 1, 2)
SELECT pickup_region, company, trips, CAST(sum(trips) OVER (PARTITION BY pickup_region) AS BIGINT) AS region_trips,
       trips * 100.0 / sum(trips) OVER (PARTITION BY pickup_region) AS share
FROM c
"""


def busiest_slots_per_region(trips: DataFrame, k: int = 3) -> DataFrame:
    """Per pickup region, the k (weekday, hour) slots with most trips."""
    g = (
        trips.where(F.col("start_ts").isNotNull() & present("pickup_region"))
        .groupBy("pickup_region", F.weekday("start_ts").alias("weekday"), F.hour("start_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_mean("trip_total").cast("double").alias("avg_trip_total"),
        )
    )
    best = top_k_per_group(
        g, ["pickup_region"], [F.col("trips").desc(), F.col("weekday"), F.col("hour")], k
    )
    return best.select(
        "pickup_region", F.col("rank").cast("int").alias("rank"), "weekday", "hour", "trips", "avg_trip_total"
    )


BUSIEST_SLOTS_PER_REGION_SQL = f"""
WITH g AS (SELECT pickup_region, CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
                  count(*) AS trips, {duck.mean('trip_total')} AS avg_trip_total
           FROM taxi_trips WHERE start_ts IS NOT NULL AND {duck.present('pickup_region')} GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_region ORDER BY trips DESC, weekday, hour) AS rank FROM g)
SELECT pickup_region, CAST(rank AS INTEGER) AS rank, weekday, hour, trips, avg_trip_total FROM r WHERE rank <= 3
"""


def route_edge_weights(trips: DataFrame) -> DataFrame:
    """The weighted directed route graph: one edge per (src, dst) region pair
    with its trip count, mean total and share of the trips leaving src."""
    g = _routes(trips).groupBy(
        F.col("pickup_region").alias("src"), F.col("dropoff_region").alias("dst")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_mean("trip_total").cast("double").alias("avg_trip_total"),
    )
    out_total = F.sum("trips").over(Window.partitionBy("src"))
    return g.withColumn("out_share", F.col("trips") * F.lit(100) / out_total)


ROUTE_EDGE_WEIGHTS_SQL = f"""
WITH g AS (SELECT pickup_region AS src, dropoff_region AS dst, count(*) AS trips, {duck.mean('trip_total')} AS avg_trip_total
           FROM taxi_trips WHERE {duck.present('pickup_region')} AND {duck.present('dropoff_region')} GROUP BY 1, 2)
SELECT src, dst, trips, avg_trip_total, trips * 100.0 / sum(trips) OVER (PARTITION BY src) AS out_share FROM g
"""
