"""The ten trip reports: demand by year, month and hour, busy routes, the
destinations of each origin, expected trip cost, leading companies at busy
origins and fuel's share of revenue.

Each report groups on integer calendar keys and builds text labels only after
aggregating, so the hash aggregates stay in whole-stage codegen and the label
work runs once per group instead of once per trip.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import (
    half_up_quotient,
    hour_label,
    money_text,
    present,
    rounded_mean,
    two_digit_hour12,
    am_pm,
)
from taxilens.operators.joins import join_month_price
from taxilens.operators.ranking import top_k_per_group
from taxilens.operators.reshape import unpivot_months
from taxilens.plans import duck

DEFAULT_MPG = 26.3


def trips_per_year(trips: DataFrame) -> DataFrame:
    """Trips per calendar year of the start; a NULL start is a NULL year."""
    return trips.groupBy(F.year("start_ts").alias("year")).agg(F.count(F.lit(1)).alias("trips"))


TRIPS_PER_YEAR_SQL = """
SELECT CAST(year(start_ts) AS INTEGER) AS year, count(*) AS trips
FROM taxi_trips GROUP BY 1
"""


def trips_per_month(trips: DataFrame) -> DataFrame:
    """Trips per month of year, all years pooled, as '01'..'12'."""
    return (
        trips.groupBy(F.month("start_ts").alias("m"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .select(F.lpad(F.col("m").cast("string"), 2, "0").alias("month_number"), "total_trips")
    )


TRIPS_PER_MONTH_SQL = """
SELECT lpad(CAST(month(start_ts) AS VARCHAR), 2, '0') AS month_number, count(*) AS total_trips
FROM taxi_trips GROUP BY 1
"""


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per wall-clock hour: trips, mean miles and mean total as money text."""
    g = (
        trips.where(F.col("start_ts").isNotNull())
        .groupBy(F.hour("start_ts").alias("h"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_mean("trip_miles").alias("m"),
            rounded_mean("trip_total").alias("t"),
        )
    )
    return labelled_hours(g)


def labelled_hours(hours: DataFrame) -> DataFrame:
    """Report rows of one (h, trips, mean miles m, mean total t) row per hour."""
    return hours.select(
        hour_label(F.col("h"), from_hour=True).alias("time_slot"),
        "trips",
        money_text(F.col("m")).alias("avg_trip_miles"),
        money_text(F.col("t")).alias("avg_trip_total"),
    )


HOURLY_PROFILE_SQL = f"""
SELECT {duck.hour_label('h')} AS time_slot, trips,
       {duck.money_text('m')} AS avg_trip_miles, {duck.money_text('t')} AS avg_trip_total
FROM (SELECT hour(start_ts) AS h, count(*) AS trips,
             {duck.mean('trip_miles')} AS m, {duck.mean('trip_total')} AS t
      FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1)
"""


def top_routes_by_hour(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest directed routes of each wall-clock hour.

    Trips with a NULL start form one extra hour group without a label.
    Ties at the cut go to the smaller pickup, then dropoff.
    """
    g = (
        trips.where(present("pickup_region") & present("dropoff_region"))
        .groupBy(F.hour("start_ts").alias("h"), "pickup_region", "dropoff_region")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_mean("trip_miles").alias("m"),
            rounded_mean("trip_total").alias("t"),
        )
    )
    return busiest_routes(g, k)


def busiest_routes(routes: DataFrame, k: int = 5) -> DataFrame:
    """The k routes with the most trips of each hour, of one (h, regions, trips, m, t) row per hour and route."""
    top = top_k_per_group(
        routes, ["h"], [F.col("trips").desc(), F.col("pickup_region"), F.col("dropoff_region")], k
    )
    return top.select(
        F.concat_ws(
            " ", hour_label(F.col("h"), from_hour=True), "pickup_region", "dropoff_region"
        ).alias("pickup_location"),
        "trips",
        money_text(F.col("m")).alias("avg_trip_miles"),
        money_text(F.col("t")).alias("avg_trip_total"),
    )


TOP_ROUTES_BY_HOUR_SQL = f"""
WITH g AS (
  SELECT hour(start_ts) AS h, pickup_region AS p, dropoff_region AS d, count(*) AS trips,
         {duck.mean('trip_miles')} AS m, {duck.mean('trip_total')} AS t
  FROM taxi_trips WHERE {duck.present('pickup_region')} AND {duck.present('dropoff_region')}
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY trips DESC, p, d) AS rn FROM g)
SELECT concat_ws(' ', {duck.hour_label('h')}, p, d) AS pickup_location, trips,
       {duck.money_text('m')} AS avg_trip_miles, {duck.money_text('t')} AS avg_trip_total
FROM r WHERE rn <= 5
"""


def fuel_measures(joined: DataFrame, group_cols: list[str], mpg: float = DEFAULT_MPG) -> DataFrame:
    """Fuel's share of revenue, trip-weighted mean price and revenue per mile.

    gas_cost_pct_of_total = 100 x sum(miles x price / mpg) / sum(total), which
    equals 100 x sum(miles x price) / (mpg x sum(total)); the sums are exact
    decimals and each measure is rounded half up once.
    """
    miles_at_price = F.sum(F.col("trip_miles") * F.col("price"))
    return joined.groupBy(*group_cols).agg(
        *fuel_ratios(miles_at_price, F.sum("price"), F.count(F.lit(1)), F.sum("trip_total"), F.sum("trip_miles"), mpg)
    )


def fuel_ratios(
    miles_at_price: Column, prices: Column, n: Column, total: Column, miles: Column, mpg: float = DEFAULT_MPG
) -> list[Column]:
    """The three fuel measures from the sums they are made of."""
    mpg_dec = F.lit(Decimal(str(mpg)))
    return [
        half_up_quotient(miles_at_price * F.lit(100), total * mpg_dec).cast("double").alias("gas_cost_pct_of_total"),
        half_up_quotient(prices, n).cast("double").alias("avg_gas_price_per_gallon"),
        half_up_quotient(total, miles).cast("double").alias("dollars_per_mile"),
    ]


def fuel_cost_impact(trips: DataFrame, fuel_prices: DataFrame, mpg: float = DEFAULT_MPG) -> DataFrame:
    """Per year of the start: fuel cost share, mean fuel price, revenue per mile.

    Trips meet their start month's price through a broadcast join; trips with
    a NULL start or no price row drop out, a NULL price cell keeps the trip.
    """
    joined = join_month_price(
        trips.select("start_ts", "trip_miles", "trip_total"), unpivot_months(fuel_prices)
    )
    return fuel_measures(joined, ["year"], mpg).orderBy("year")


def _fuel_sql(group: str, select: str, where: str = "TRUE", order: str = "") -> str:
    return f"""
WITH p AS ({duck.MONTHLY_PRICES}),
j AS (SELECT t.*, p.year, p.month, p.price FROM taxi_trips t
      JOIN p ON p.year = year(t.start_ts) AND p.month = month(t.start_ts) WHERE {where})
SELECT {select},
  {duck.ratio('sum(trip_miles * price) * 100000 * 100', 'sum(trip_total) * 100 * 263')} AS gas_cost_pct_of_total,
  {duck.ratio('sum(price) * 1000', 'count(*) * 10')} AS avg_gas_price_per_gallon,
  {duck.ratio('sum(trip_total) * 100 * 100', 'sum(trip_miles) * 100')} AS dollars_per_mile
FROM j GROUP BY {group} {order}
"""


FUEL_COST_IMPACT_SQL = _fuel_sql("year", "year", order="ORDER BY year")


def dropoffs_by_pickup(trips: DataFrame) -> DataFrame:
    """Each pickup region with its sorted list of distinct dropoff regions.

    The pairs are deduplicated first with a hash aggregate that spreads even
    the busiest origin over all shuffle partitions; the per-origin collect
    then sees each distinct pair once, so its state is bounded by the number
    of regions, not by the trips of a hot origin.
    """
    pairs = (
        trips.where(present("pickup_region") & present("dropoff_region"))
        .select("pickup_region", "dropoff_region")
        .distinct()
    )
    return destination_lists(pairs)


def destination_lists(pairs: DataFrame) -> DataFrame:
    """Each pickup region's dropoff regions, of distinct (pickup_region, dropoff_region) pairs."""
    return pairs.groupBy(F.col("pickup_region").alias("pickup_region_ID")).agg(
        F.sort_array(F.collect_list("dropoff_region")).alias("list_of_dropoff_region_ID")
    )


DROPOFFS_BY_PICKUP_SQL = f"""
SELECT pickup_region AS pickup_region_ID, list_sort(list(DISTINCT dropoff_region)) AS list_of_dropoff_region_ID
FROM taxi_trips WHERE {duck.present('pickup_region')} AND {duck.present('dropoff_region')}
GROUP BY 1
"""


def _slot_label(region, ts, with_weekday: bool, sep: str = "_"):
    h = F.hour(ts)
    parts = [region, F.lit(sep)]
    if with_weekday:
        parts += [F.weekday(ts).cast("string"), F.lit("_")]
    parts += [two_digit_hour12(h), F.lit("_"), am_pm(h)]
    return F.concat(*parts)


def cost_by_departure(trips: DataFrame) -> DataFrame:
    """Mean total per pickup region and exact start time, labelled
    '<region>_<weekday>_<hh>_<AM|PM>'; labels repeat across dates."""
    g = (
        trips.where(present("pickup_region"))
        .groupBy("pickup_region", "start_ts")
        .agg(rounded_mean("trip_total").cast("double").alias("avg_total_trip_cost"))
    )
    return labelled_departures(g, with_weekday=True)


def labelled_departures(departures: DataFrame, with_weekday: bool, sep: str = "_") -> DataFrame:
    """Report rows of one (pickup_region, start_ts, avg_total_trip_cost) row per departure."""
    return departures.select(
        _slot_label(F.col("pickup_region"), F.col("start_ts"), with_weekday, sep).alias("pickup"),
        "avg_total_trip_cost",
    )


def _departure_sql(with_weekday: bool, sep: str = "_") -> str:
    wd = "CAST(isodow(start_ts) - 1 AS VARCHAR) || '_' || " if with_weekday else ""
    return f"""
SELECT pickup_region || '{sep}' || {wd}{duck.hour_label('hour(start_ts)', '_')} AS pickup,
       {duck.mean('trip_total')} AS avg_total_trip_cost
FROM taxi_trips WHERE {duck.present('pickup_region')}
GROUP BY pickup_region, start_ts
"""


COST_BY_DEPARTURE_SQL = _departure_sql(True)


def cost_by_departure_no_weekday(trips: DataFrame, sep: str = "_") -> DataFrame:
    """cost_by_departure's groups labelled '<region><sep><hh>_<AM|PM>'."""
    g = (
        trips.where(present("pickup_region"))
        .groupBy("pickup_region", "start_ts")
        .agg(rounded_mean("trip_total").cast("double").alias("avg_total_trip_cost"))
    )
    return labelled_departures(g, with_weekday=False, sep=sep)


COST_BY_DEPARTURE_NO_WEEKDAY_SQL = _departure_sql(False)


def expected_cost_by_slot(trips: DataFrame) -> DataFrame:
    """Mean total per pickup region, weekday and hour, from the trips
    themselves; one unique label '<region>_<weekday>_<hh>_<AM|PM>' per row."""
    g = (
        trips.where(present("pickup_region") & F.col("start_ts").isNotNull())
        .groupBy("pickup_region", F.weekday("start_ts").alias("wd"), F.hour("start_ts").alias("h"))
        .agg(rounded_mean("trip_total").cast("double").alias("avg_total_trip_cost"))
    )
    return labelled_slots(g)


def labelled_slots(slots: DataFrame) -> DataFrame:
    """Report rows of one (pickup_region, weekday wd, hour h, avg_total_trip_cost) row per slot."""
    label = F.concat(
        F.col("pickup_region"), F.lit("_"), F.col("wd").cast("string"), F.lit("_"),
        two_digit_hour12(F.col("h")), F.lit("_"), am_pm(F.col("h")),
    )
    return slots.select(label.alias("pickup"), "avg_total_trip_cost")


EXPECTED_COST_BY_SLOT_SQL = f"""
SELECT pickup_region || '_' || CAST(isodow(start_ts) - 1 AS VARCHAR) || '_' || {duck.hour_label('hour(start_ts)', '_')} AS pickup,
       {duck.mean('trip_total')} AS avg_total_trip_cost
FROM taxi_trips WHERE {duck.present('pickup_region')} AND start_ts IS NOT NULL
GROUP BY pickup_region, isodow(start_ts), hour(start_ts)
"""


def top_companies_by_pickup(trips: DataFrame, k: int = 3, min_trips: int = 5000) -> DataFrame:
    """The k leading companies at each pickup region whose trips with a
    company reach `min_trips`; ordered by the region's total descending,
    then region, then rank.

    The region total is computed and filtered before ranking so that the
    rank filter keeps its WindowGroupLimit form; both windows partition the
    already aggregated (region, company) rows, never the trips.
    """
    counts = (
        trips.where(present("pickup_region") & present("company"))
        .groupBy(F.col("pickup_region").alias("pickupregionid"), "company")
        .agg(F.count(F.lit(1)).alias("ntrips"))
    )
    return leading_companies(counts, k, min_trips)


def leading_companies(counts: DataFrame, k: int = 3, min_trips: int = 5000) -> DataFrame:
    """The report's rows of one (pickupregionid, company, ntrips) row per region and company."""
    busy = counts.withColumn(
        "region_total", F.sum("ntrips").over(Window.partitionBy("pickupregionid"))
    ).where(F.col("region_total") >= F.lit(min_trips))
    ranked = top_k_per_group(
        busy, ["pickupregionid"], [F.col("ntrips").desc(), F.col("company")], k, "r"
    )
    return ranked.orderBy(
        F.col("region_total").desc(), F.col("pickupregionid"), F.col("r")
    ).select("pickupregionid", "company", "ntrips")


def top_companies_by_pickup_sql(k: int = 3, min_trips: int = 5000) -> str:
    return f"""
WITH c AS (SELECT pickup_region AS r, company, count(*) AS n FROM taxi_trips
           WHERE {duck.present('pickup_region')} AND {duck.present('company')} GROUP BY 1, 2),
t AS (SELECT *, sum(n) OVER (PARTITION BY r) AS tot,
             row_number() OVER (PARTITION BY r ORDER BY n DESC, company) AS rk FROM c)
SELECT r AS pickupregionid, company, n AS ntrips FROM t
WHERE rk <= {k} AND tot >= {min_trips} ORDER BY tot DESC, r, rk
"""


TOP_COMPANIES_BY_PICKUP_SQL = top_companies_by_pickup_sql()
