"""Readers for the stored tables.

Every reader takes the folder that holds the tables as an argument and returns
a lazy DataFrame over `<root>/<name>.parquet`; nothing is read until an action.
Parquet keeps column pruning and filter pushdown available to every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "taxi_trips"
FEED_LINES = "trip_feed_lines"
FUEL_PRICES = "fuel_prices"
PRICE_SHEET_LINES = "price_sheet_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def trips(spark: SparkSession, root: str) -> DataFrame:
    """The typed trip table: one row per trip record, 23 columns."""
    return read_table(spark, root, TRIPS)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered feed lines: feed_file, line_no, received_at, line."""
    return read_table(spark, root, FEED_LINES)


def fuel_prices(spark: SparkSession, root: str) -> DataFrame:
    """The wide regular fuel-price matrix: year, jan ... dec."""
    return read_table(spark, root, FUEL_PRICES)


def price_sheet_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the other fuel-grade price sheets: sheet, line_no, line."""
    return read_table(spark, root, PRICE_SHEET_LINES)
