"""Attaching whole-table totals to aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate (such as a grand total) to
    every row of `df`. The single row is broadcast; no row pairs are formed
    beyond one per row of `df`."""
    return df.crossJoin(one_row.hint("broadcast"))
