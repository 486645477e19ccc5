"""Fuel-price reports: the long monthly price series, trips with their fuel
price and cost, months without a usable price, yearly price statistics,
spreads of other grades over regular, month-over-month changes, and fuel's
share of revenue by month and by company.

Price tables hold one row per year (or per sheet, year and month), so every
join to trips broadcasts the price side after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import half_up_quotient, present
from taxilens.operators.joins import bounded_broadcast, fuel_cost, join_month_price, with_month_keys
from taxilens.operators.reshape import unpivot_months
from taxilens.plans import duck
from taxilens.plans.reports import DEFAULT_MPG, _fuel_sql, fuel_measures
from taxilens.schema import PRICE
from taxilens.sources.price_sheets import INGEST_PRICE_SHEETS_SQL


def fuel_price_unpivot(fuel_prices: DataFrame) -> DataFrame:
    """(year, month 1-12, price decimal(9,3)); NULL cells stay as rows."""
    return unpivot_months(fuel_prices)


FUEL_PRICE_UNPIVOT_SQL = duck.MONTHLY_PRICES


def trips_with_fuel_price(trips: DataFrame, fuel_prices: DataFrame, mpg: float = DEFAULT_MPG) -> DataFrame:
    """Each trip with its start month's price and its fuel cost."""
    joined = join_month_price(
        trips.select("trip_id", "start_ts", "trip_miles", "trip_total"), unpivot_months(fuel_prices)
    )
    return joined.select(
        "trip_id", "start_ts", "trip_miles", "trip_total", "price",
        fuel_cost(F.col("trip_miles"), F.col("price"), mpg).alias("fuel_cost"),
    )


TRIPS_WITH_FUEL_PRICE_SQL = f"""
WITH p AS ({duck.MONTHLY_PRICES})
SELECT t.trip_id, t.start_ts, t.trip_miles, t.trip_total, p.price, CAST(t.trip_miles * p.price AS DOUBLE) / 26.3 AS fuel_cost
FROM taxi_trips t JOIN p ON p.year = year(t.start_ts) AND p.month = month(t.start_ts)
"""


def net_earnings_by_slot(trips: DataFrame, fuel_prices: DataFrame, mpg: float = DEFAULT_MPG) -> DataFrame:
    """Income after fuel, in all and per hour driven, by pickup region, weekday (0 = Monday) and hour.

    Trips count if their region, start, total, miles and month's price are known and they
    took any time. Sums are exact; only the final quotients are doubles.
    """
    known = trips.select("pickup_region", "start_ts", "trip_total", "trip_miles", "trip_seconds").where(
        present("pickup_region") & (F.col("trip_seconds") > 0)
    )
    priced = join_month_price(known.dropna(), unpivot_months(fuel_prices).dropna())
    sums = priced.groupBy("pickup_region", F.weekday("start_ts").alias("weekday"), F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_total").alias("_total"),
        F.sum(F.col("trip_miles") * F.col("price")).alias("_fuel"),
        F.sum("trip_seconds").cast("double").alias("_seconds"),
    )
    net = F.col("_total").cast("double") - F.col("_fuel").cast("double") / F.lit(float(mpg))
    return sums.withColumn("net_income", net).select(
        "pickup_region", "weekday", "hour", "trips", "net_income",
        (F.col("net_income") * 3600 / F.col("_seconds")).alias("net_per_hour"),
    )


NET_EARNINGS_BY_SLOT_SQL = f"""
WITH p AS ({duck.MONTHLY_PRICES}),
s AS (SELECT pickup_region, CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
             count(*) AS trips, CAST(sum(trip_total) AS DOUBLE) - CAST(sum(trip_miles * price) AS DOUBLE) / 26.3 AS net_income,
             CAST(sum(trip_seconds) AS DOUBLE) AS seconds
      FROM taxi_trips JOIN p ON p.year = year(start_ts) AND p.month = month(start_ts)
      WHERE {duck.present('pickup_region')} AND trip_total IS NOT NULL AND trip_miles IS NOT NULL
        AND price IS NOT NULL AND trip_seconds > 0
      GROUP BY 1, 2, 3)
SELECT pickup_region, weekday, hour, trips, net_income, net_income * 3600 / seconds AS net_per_hour FROM s
"""


def trip_months_without_price(trips: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    """Months with trips but no price row for their year ('no_row') or a NULL
    price cell ('null_price'), with their trip counts.

    Trips are counted per month before meeting the prices, so the join sees
    one row per calendar month.
    """
    monthly = (
        with_month_keys(trips.where(F.col("start_ts").isNotNull()).select("start_ts"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    prices = unpivot_months(fuel_prices).withColumn("_row", F.lit(True))
    joined = monthly.join(bounded_broadcast(prices), ["year", "month"], "left")
    reason = F.when(F.col("_row").isNull(), F.lit("no_row")).when(F.col("price").isNull(), F.lit("null_price"))
    return joined.select("year", "month", reason.alias("reason"), "trips").where(F.col("reason").isNotNull())


TRIP_MONTHS_WITHOUT_PRICE_SQL = f"""
WITH p AS ({duck.MONTHLY_PRICES}),
m AS (SELECT CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month, count(*) AS trips
      FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, CASE WHEN p.year IS NULL THEN 'no_row' ELSE 'null_price' END AS reason, m.trips
FROM m LEFT JOIN p ON p.year = m.year AND p.month = m.month
WHERE p.year IS NULL OR p.price IS NULL
"""


def fuel_price_yearly_stats(fuel_prices: DataFrame) -> DataFrame:
    """Per year: priced months and the lowest, highest and mean price."""
    return unpivot_months(fuel_prices).groupBy("year").agg(
        F.count("price").cast("int").alias("months_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        half_up_quotient(F.sum("price"), F.count("price"), 3).cast(PRICE).alias("avg_price"),
    )


FUEL_PRICE_YEARLY_STATS_SQL = f"""
WITH p AS ({duck.MONTHLY_PRICES})
SELECT year, CAST(count(price) AS INTEGER) AS months_priced, min(price) AS min_price, max(price) AS max_price,
       CAST(CAST(CASE WHEN count(price) > 0 THEN
         (2 * CAST(sum(price) * 1000 AS HUGEINT) + count(price)) // (2 * count(price)) END AS DECIMAL(18,0)) / 1000
         AS DECIMAL(9,3)) AS avg_price
FROM p GROUP BY year
"""


def price_spread_by_month(sheet_prices: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    """Each other grade's monthly price against regular: spread and ratio."""
    regular = unpivot_months(fuel_prices).select("year", "month", F.col("price").alias("_regular"))
    both = (
        sheet_prices.where(F.col("price").isNotNull())
        .join(bounded_broadcast(regular.where(F.col("_regular").isNotNull())), ["year", "month"])
    )
    return both.select(
        "sheet", "year", "month",
        (F.col("price") - F.col("_regular")).alias("spread"),
        (F.col("price").cast("double") / F.col("_regular").cast("double")).alias("ratio"),
    )


PRICE_SPREAD_BY_MONTH_SQL = f"""
WITH s AS ({INGEST_PRICE_SHEETS_SQL}),
p AS ({duck.MONTHLY_PRICES})
SELECT s.sheet, s.year, s.month, s.price - p.price AS spread, CAST(s.price AS DOUBLE) / CAST(p.price AS DOUBLE) AS ratio
FROM s JOIN p ON p.year = s.year AND p.month = s.month
WHERE s.price IS NOT NULL AND p.price IS NOT NULL
"""


def fuel_price_month_over_month(fuel_prices: DataFrame) -> DataFrame:
    """Month-over-month change of the regular price; the month before
    January is December of the prior year."""
    p = unpivot_months(fuel_prices).withColumn("_idx", F.col("year") * F.lit(12) + F.col("month") - F.lit(1))
    prev = p.select((F.col("_idx") + F.lit(1)).alias("_idx"), F.col("price").alias("prev_price"))
    change = F.col("price") - F.col("prev_price")
    return (
        p.where(F.col("price").isNotNull())
        .join(prev, "_idx", "left")
        .select(
            "year", "month", "price", "prev_price",
            change.alias("change"),
            F.try_divide(change.cast("double") * F.lit(100.0), F.col("prev_price").cast("double")).alias("pct_change"),
        )
    )


FUEL_PRICE_MONTH_OVER_MONTH_SQL = f"""
WITH p AS ({duck.MONTHLY_PRICES}),
q AS (SELECT *, year * 12 + month - 1 AS idx FROM p)
SELECT a.year, a.month, a.price, b.price AS prev_price, a.price - b.price AS change,
       CAST(a.price - b.price AS DOUBLE) * 100.0 / nullif(CAST(b.price AS DOUBLE), 0) AS pct_change
FROM q a LEFT JOIN q b ON b.idx = a.idx - 1 WHERE a.price IS NOT NULL
"""


def fuel_cost_impact_by_month(trips: DataFrame, fuel_prices: DataFrame, mpg: float = DEFAULT_MPG) -> DataFrame:
    """fuel_cost_impact's measures per calendar year and month."""
    joined = join_month_price(
        trips.select("start_ts", "trip_miles", "trip_total"), unpivot_months(fuel_prices)
    )
    return fuel_measures(joined, ["year", "month"], mpg).orderBy("year", "month")


FUEL_COST_IMPACT_BY_MONTH_SQL = _fuel_sql("year, month", "year, month", order="ORDER BY year, month")


def fuel_cost_impact_by_company(trips: DataFrame, fuel_prices: DataFrame, mpg: float = DEFAULT_MPG) -> DataFrame:
    """fuel_cost_impact's measures per company and year."""
    joined = join_month_price(
        trips.where(present("company")).select("company", "start_ts", "trip_miles", "trip_total"),
        unpivot_months(fuel_prices),
    )
    return fuel_measures(joined, ["company", "year"], mpg)


FUEL_COST_IMPACT_BY_COMPANY_SQL = _fuel_sql("company, year", "company, year", where=duck.present("t.company"))


def fuel_cost_impact_by_pickup_region(
    trips: DataFrame, fuel_prices: DataFrame, mpg: float = DEFAULT_MPG
) -> DataFrame:
    """fuel_cost_impact's measures per pickup region and year: where fuel
    eats the largest share of fares."""
    joined = join_month_price(
        trips.where(present("pickup_region")).select("pickup_region", "start_ts", "trip_miles", "trip_total"),
        unpivot_months(fuel_prices),
    )
    return fuel_measures(joined, ["pickup_region", "year"], mpg)


FUEL_COST_IMPACT_BY_PICKUP_REGION_SQL = _fuel_sql(
    "pickup_region, year", "pickup_region, year", where=duck.present("t.pickup_region")
)
