"""Approximate and sampled reports: distinct taxis per month, trip-total
quantiles per company, heavy routes, distinct routes per hour and a
reproducible stratified sample.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so a hot company or month never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import present
from taxilens.operators.scalars import attach_scalar
from taxilens.schema import TRIP_COLUMNS

# Relative standard deviation of the HyperLogLog++ estimates: 1%, so a 5%
# tolerance is five standard errors.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_taxis_per_month(trips: DataFrame) -> DataFrame:
    """Exact trips and estimated distinct taxis per calendar month."""
    return (
        trips.where(F.col("start_ts").isNotNull())
        .groupBy(F.year("start_ts").alias("year"), F.month("start_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.greatest(F.approx_count_distinct("taxi_id", DISTINCT_RSD), F.lit(1)).cast("bigint").alias("taxis_estimate"),
        )
    )


def approx_trip_total_quantiles_by_company(trips: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile trip total per company."""
    q = F.percentile_approx(
        F.col("trip_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    g = (
        trips.where(present("company") & F.col("trip_total").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    )
    return g.select(
        "company", "trips",
        F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"),
    )


def approx_heavy_routes(trips: DataFrame, support: float = 0.001) -> DataFrame:
    """Directed routes carrying at least `support` of all trips with both
    regions present.

    Route counts are exact: the aggregate combines map-side and its state is
    bounded by the number of distinct routes, so the result meets the
    heavy-hitter guarantees (every route at or above the support, none below
    90% of it, counts within 0.1 x support x n) with zero error.
    """
    kept = trips.where(present("pickup_region") & present("dropoff_region"))
    counts = kept.groupBy("pickup_region", "dropoff_region").agg(F.count(F.lit(1)).alias("trips_estimate"))
    total = counts.agg(F.sum("trips_estimate").alias("_n"))
    return (
        attach_scalar(counts, total)
        .where(F.col("trips_estimate") >= F.col("_n") * F.lit(support))
        .select("pickup_region", "dropoff_region", "trips_estimate")
    )


def approx_distinct_routes_per_hour(trips: DataFrame) -> DataFrame:
    """Exact trips and estimated distinct directed routes per wall-clock hour."""
    return (
        trips.where(F.col("start_ts").isNotNull() & present("pickup_region") & present("dropoff_region"))
        .groupBy(F.hour("start_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(F.struct("pickup_region", "dropoff_region"), DISTINCT_RSD)
            .cast("bigint").alias("routes_estimate"),
        )
    )


_UNIT_BITS = 53


def trip_sample_by_year(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of about `fraction` of the trips of
    every start year (NULL starts are their own stratum).

    Every row is kept when a seeded 64-bit hash of its place in the stored
    table (file and row number), scaled to [0, 1), falls below `fraction`, so
    repeated rows are drawn independently. With one fraction for all strata
    this is stratified sampling; it needs no pass to find the strata and gives
    the same rows however the input is split. `trips` must be read from files.
    """
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    u = (h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1))).cast("double") / F.lit(float(1 << _UNIT_BITS))
    return trips.where(u < F.lit(fraction)).select(*TRIP_COLUMNS)
