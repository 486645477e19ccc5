"""Joins against small dimension tables.

A dimension is broadcast only after its row count has been checked against a
bound; a larger one falls back to a shuffle join, which adaptive execution can
still turn into a broadcast or split for skew at run time. Broadcasting the
month-price dimension matters because the fact side has only a few hundred
distinct (year, month) keys: shuffling trips on those keys would put a whole
busy month into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be broadcast to every executor.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """`dim` with a broadcast hint when it has at most `max_rows` rows.

    The check runs a count on the dimension only, never on the fact table.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def with_month_keys(trips: DataFrame, ts: str = "start_ts") -> DataFrame:
    """Adds integer `year` and `month` of the trip's start for month joins."""
    return trips.withColumns({"year": F.year(ts), "month": F.month(ts)})


def join_month_price(
    trips: DataFrame,
    monthly: DataFrame,
    ts: str = "start_ts",
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Joins each trip to the (year, month, price) row of its start month.

    With the default inner join, trips with a NULL start or no price row drop
    out, and a trip whose price cell is NULL stays with a NULL price.
    The price table must hold at most one row per (year, month).
    """
    keyed = with_month_keys(trips, ts)
    return keyed.join(bounded_broadcast(monthly, max_rows), ["year", "month"], how)


def fuel_cost(miles: Column, price: Column, mpg: float) -> Column:
    """Fuel cost of a trip as a double: miles x price / mpg."""
    return (miles * price).cast("double") / F.lit(float(mpg))
