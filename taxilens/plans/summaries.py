"""Stored sums of the trip table from which the ten reports are made.

Four tables hold trips, known distances and totals, and their exact sums by month and
hour, route and hour, departure, and company. Sums can be corrected: rows that leave
the trip table count -1 and new ones +1, so a feed changes the reports without another
pass over all trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions import half_up_quotient, present
from taxilens.operators.joins import bounded_broadcast
from taxilens.operators.reshape import unpivot_months
from taxilens.plans import reports

TABLES = ["by_month_hour", "by_route", "by_departure", "by_company"]
SUM_TYPE = "decimal(28,2)"
MEASURES = ["trips", "known_miles", "miles", "known_totals", "totals"]
#: The trip columns that the sums need, besides the weight.
SOURCE_COLUMNS = ["start_ts", "pickup_region", "dropoff_region", "company", "trip_miles", "trip_total"]
WEIGHT = "weight"


def _groupings() -> dict[str, tuple[Column, dict[str, Column]]]:
    """Per table, which trips count and what they are grouped by."""
    start, pickup = F.col("start_ts"), F.col("pickup_region")
    hour, dropoff = F.hour(start), F.col("dropoff_region")
    return {
        "by_month_hour": (F.lit(True), {"year": F.year(start), "month": F.month(start), "h": hour}),
        "by_route": (
            present("pickup_region") & present("dropoff_region"),
            {"h": hour, "pickup_region": pickup, "dropoff_region": dropoff},
        ),
        "by_departure": (present("pickup_region"), {"pickup_region": pickup, "start_ts": start}),
        "by_company": (
            present("pickup_region") & present("company"),
            {"pickup_region": pickup, "company": F.col("company")},
        ),
    }


def summarised(trips: DataFrame) -> dict[str, DataFrame]:
    """The four tables of these trips; a column ``weight`` says how often each row counts (once without it)."""
    weight = F.col(WEIGHT) if WEIGHT in trips.columns else F.lit(1)

    def known(column: str) -> list[Column]:
        return [
            F.sum(F.when(F.col(column).isNotNull(), weight).otherwise(0)),
            F.sum(F.coalesce(F.col(column) * weight, F.lit(0))).cast(SUM_TYPE),
        ]

    sums = [F.sum(weight), *known("trip_miles"), *known("trip_total")]
    return {
        name: trips.where(counted).groupBy(*(c.alias(k) for k, c in keys.items())).agg(
            *(c.alias(m) for m, c in zip(MEASURES, sums))
        )
        for name, (counted, keys) in _groupings().items()
    }


def corrected(stored: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """The stored tables after weighted trips joined or left them; groups without trips go."""
    result = {}
    for name, change in summarised(changes).items():
        keys = [c for c in change.columns if c not in MEASURES]
        sums = (F.sum(m).cast(change.schema[m].dataType).alias(m) for m in MEASURES)
        result[name] = stored[name].unionByName(change).groupBy(*keys).agg(*sums).where(F.col("trips") != 0)
    return result


def _mean(total: Column, n: Column) -> Column:
    return half_up_quotient(total.cast(SUM_TYPE), n)


def _means(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Trips, mean miles m and mean total t per key."""
    return rows.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        _mean(F.sum("miles"), F.sum("known_miles")).alias("m"),
        _mean(F.sum("totals"), F.sum("known_totals")).alias("t"),
    )


def _row_means(rows: DataFrame, *keys: str) -> DataFrame:
    """The same where ``keys`` are all that the rows were summed by, so that each has one row and nothing is shuffled."""
    miles, totals = (_mean(F.col(c), F.col(f"known_{c}")) for c in ("miles", "totals"))
    return rows.select(*keys, "trips", miles.alias("m"), totals.alias("t"))


def _fuel_cost_impact(months: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    priced = months.join(bounded_broadcast(unpivot_months(fuel_prices)), ["year", "month"])
    price_sum = F.sum(F.col("price") * F.col("trips")).cast("decimal(28,3)")
    ratios = reports.fuel_ratios(
        F.sum(F.when(F.col("known_miles") > 0, F.col("miles") * F.col("price"))),
        price_sum,
        F.sum("trips"),
        F.sum(F.when(F.col("known_totals") > 0, F.col("totals"))).cast(SUM_TYPE),
        F.sum(F.when(F.col("known_miles") > 0, F.col("miles"))).cast(SUM_TYPE),
    )
    return priced.groupBy("year").agg(*ratios).orderBy("year")


def reports_from(tables: dict[str, DataFrame], fuel_prices: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The ten reports with their default parameters, by name, from the four tables."""
    months, routes = tables["by_month_hour"], tables["by_route"]
    departures, companies = tables["by_departure"], tables["by_company"]
    cost = F.col("t").cast("double").alias("avg_total_trip_cost")

    def per_departure() -> DataFrame:
        return _row_means(departures, "pickup_region", "start_ts").select("pickup_region", "start_ts", cost)

    def per_slot() -> DataFrame:
        known = departures.where(F.col("start_ts").isNotNull())
        slots = _means(known, "pickup_region", F.weekday("start_ts").alias("wd"), F.hour("start_ts").alias("h"))
        return reports.labelled_slots(slots.select("pickup_region", "wd", "h", cost))

    return {
        "trips_per_year": lambda: months.groupBy("year").agg(F.sum("trips").alias("trips")),
        "hourly_profile": lambda: reports.labelled_hours(_means(months.where(F.col("h").isNotNull()), "h")),
        "top_routes_by_hour": lambda: reports.busiest_routes(_row_means(routes, "h", "pickup_region", "dropoff_region")),
        "fuel_cost_impact": lambda: _fuel_cost_impact(months, fuel_prices),
        "trips_per_month": lambda: months.groupBy("month")
        .agg(F.sum("trips").alias("total_trips"))
        .select(F.lpad(F.col("month").cast("string"), 2, "0").alias("month_number"), "total_trips"),
        "dropoffs_by_pickup": lambda: reports.destination_lists(
            routes.select("pickup_region", "dropoff_region").distinct()
        ),
        "cost_by_departure": lambda: reports.labelled_departures(per_departure(), with_weekday=True),
        "cost_by_departure_no_weekday": lambda: reports.labelled_departures(per_departure(), with_weekday=False),
        "top_companies_by_pickup": lambda: reports.leading_companies(
            companies.select(F.col("pickup_region").alias("pickupregionid"), "company", F.col("trips").alias("ntrips"))
        ),
        "expected_cost_by_slot": per_slot,
    }
