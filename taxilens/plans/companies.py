"""Company reports: payment mix, revenue by year, tipping by payment type,
active taxis per month, yearly market share and spelling variants of names.

Company names compare exactly as stored: 'X Cab' and 'X CAB' are different
companies everywhere except in `company_name_variants`, which exists to find
such spellings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import present
from taxilens.operators.ranking import competition_rank
from taxilens.plans import duck

MONEY_COLUMNS = ["fare", "tips", "tolls", "extras", "trip_total"]


def payment_mix_by_company(trips: DataFrame) -> DataFrame:
    """Each company's trips per payment type, as counts and percentages."""
    counts = (
        trips.where(present("company"))
        .groupBy("company", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    company_total = F.sum("trips").over(Window.partitionBy("company"))
    return counts.withColumn("share", F.col("trips") * F.lit(100) / company_total)


PAYMENT_MIX_BY_COMPANY_SQL = f"""
WITH c AS (SELECT company, payment_type, count(*) AS trips FROM taxi_trips WHERE {duck.present('company')} GROUP BY 1, 2)
SELECT company, payment_type, trips, trips * 100.0 / sum(trips) OVER (PARTITION BY company) AS share FROM c
"""


def revenue_by_company_year(trips: DataFrame) -> DataFrame:
    """Trips and exact sums of the money columns per company and year."""
    return (
        trips.where(present("company") & F.col("start_ts").isNotNull())
        .groupBy("company", F.year("start_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in MONEY_COLUMNS])
    )


REVENUE_BY_COMPANY_YEAR_SQL = f"""
SELECT company, CAST(year(start_ts) AS INTEGER) AS year, count(*) AS trips,
       sum(fare) AS fare, sum(tips) AS tips, sum(tolls) AS tolls, sum(extras) AS extras, sum(trip_total) AS trip_total
FROM taxi_trips WHERE {duck.present('company')} AND start_ts IS NOT NULL GROUP BY 1, 2
"""


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """How often riders tip and tips as a percentage of fares, per payment
    type as stored and year."""
    both = F.col("tips").isNotNull() & F.col("fare").isNotNull()
    g = (
        trips.where(F.col("start_ts").isNotNull())
        .groupBy("payment_type", F.year("start_ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("tips") > F.lit(0), F.lit(1))).alias("tipped_trips"),
            F.sum(F.when(both, F.col("tips"))).alias("_tips"),
            F.sum(F.when(both, F.col("fare"))).alias("_fare"),
        )
    )
    return g.select(
        "payment_type",
        "year",
        "trips",
        "tipped_trips",
        F.try_divide(F.col("_tips").cast("double") * F.lit(100.0), F.col("_fare").cast("double")).alias("tip_pct"),
    )


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, CAST(year(start_ts) AS INTEGER) AS year, count(*) AS trips,
       count(*) FILTER (WHERE tips > 0) AS tipped_trips,
       CAST(sum(tips) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL) AS DOUBLE) * 100.0
         / nullif(CAST(sum(fare) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL) AS DOUBLE), 0) AS tip_pct
FROM taxi_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def distinct_taxis_per_company_month(trips: DataFrame) -> DataFrame:
    """Exact distinct taxis and trips per company and calendar month."""
    return (
        trips.where(present("company") & F.col("start_ts").isNotNull())
        .groupBy("company", F.year("start_ts").alias("year"), F.month("start_ts").alias("month"))
        .agg(F.count_distinct("taxi_id").alias("taxis"), F.count(F.lit(1)).alias("trips"))
    )


DISTINCT_TAXIS_PER_COMPANY_MONTH_SQL = f"""
SELECT company, CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
       count(DISTINCT taxi_id) AS taxis, count(*) AS trips
FROM taxi_trips WHERE {duck.present('company')} AND start_ts IS NOT NULL GROUP BY 1, 2, 3
"""


def company_market_share_by_year(trips: DataFrame) -> DataFrame:
    """Each company's share of the year's trips and its competition rank."""
    counts = (
        trips.where(present("company") & F.col("start_ts").isNotNull())
        .groupBy(F.year("start_ts").alias("year"), "company")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    year_total = F.sum("trips").over(Window.partitionBy("year"))
    return counts.select(
        "year",
        "company",
        "trips",
        (F.col("trips") * F.lit(100) / year_total).alias("share"),
        competition_rank(["year"], F.col("trips")).cast("int").alias("rank"),
    )


COMPANY_MARKET_SHARE_BY_YEAR_SQL = f"""
WITH c AS (SELECT CAST(year(start_ts) AS INTEGER) AS year, company, count(*) AS trips FROM taxi_trips
           WHERE {duck.present('company')} AND start_ts IS NOT NULL GROUP BY 1, 2)
SELECT year, company, trips, trips * 100.0 / sum(trips) OVER (PARTITION BY year) AS share,
       CAST(rank() OVER (PARTITION BY year ORDER BY trips DESC) AS INTEGER) AS rank FROM c
"""


def normal_company_name(name: str | None) -> str | None:
    """NFC, outer white space removed, inner runs made one space, lower case."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def normal_names_udf():
    """The normal form as a pandas UDF. The function is nested and uses only
    the standard library, so it ships to Python workers by value and needs no
    installed copy of this package there."""

    def normal_names(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else " ".join(ud.normalize("NFC", s).split()).lower())

    return F.pandas_udf(normal_names, "string")


def company_name_variants(trips: DataFrame) -> DataFrame:
    """Groups of stored company spellings that differ only in case, white
    space or Unicode form, with the trips across all spellings.

    The names are aggregated to one row per stored spelling first, so the
    Unicode normalisation (which Spark has no built-in for) runs in an
    Arrow-batched pandas UDF over distinct spellings only, never per trip.
    """
    spellings = (
        trips.where(present("company"))
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("normal_name", normal_names_udf()(F.col("company")))
    )
    return (
        spellings.groupBy("normal_name")
        .agg(
            F.sort_array(F.collect_list("company")).alias("spellings"),
            F.sum("trips").alias("trips"),
        )
        .where(F.size("spellings") >= F.lit(2))
    )
