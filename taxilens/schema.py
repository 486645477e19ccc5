"""Canonical schemas of the trip and fuel-price tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(9, 3)

# The 23 trip columns in delivered-file order, with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.StringType()),
    ("taxi_id", T.StringType()),
    ("start_ts", T.TimestampNTZType()),
    ("end_ts", T.TimestampNTZType()),
    ("trip_seconds", MONEY),
    ("trip_miles", MONEY),
    ("pickup_region", T.StringType()),
    ("dropoff_region", T.StringType()),
    ("pickup_community", T.DoubleType()),
    ("dropoff_community", T.DoubleType()),
    ("fare", MONEY),
    ("tips", MONEY),
    ("tolls", MONEY),
    ("extras", MONEY),
    ("trip_total", MONEY),
    ("payment_type", T.StringType()),
    ("company", T.StringType()),
    ("pickup_lat", T.DoubleType()),
    ("pickup_lon", T.DoubleType()),
    ("pickup_point", T.StringType()),
    ("dropoff_lat", T.DoubleType()),
    ("dropoff_lon", T.DoubleType()),
    ("dropoff_point", T.StringType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Lineage columns that a parsed feed row carries besides the 23 trip columns.
LINEAGE_COLUMNS: list[str] = ["feed_file", "line_no", "received_at"]

# Month columns of the wide fuel-price table, January to December.
MONTH_COLUMNS: list[str] = [
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
]

# English three-letter month names used in month keys such as '2019 Mar'.
MONTH_ABBREVIATIONS: list[str] = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

# Column headers of the delivered trip file, in column order; a line whose
# first field is the first of these is a header line.
FEED_HEADER_FIRST_FIELD = "Trip ID"
