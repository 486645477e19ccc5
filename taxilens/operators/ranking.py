"""Top-k selection.

`top_k_per_group` filters on `row_number() <= k` with a literal k directly
over a window, the shape Spark recognises for its WindowGroupLimit
optimisation: each task keeps only its local top k per group before the
shuffle, so a hot group never ships all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most k rows per group, numbered 1..k in `order`; ties must be
    broken by `order` itself for a deterministic result."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered 1..k.

    `orderBy(...).limit(k)` plans as TakeOrderedAndProject: every task keeps
    its own k best rows and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def competition_rank(partition_cols: list[str], value: Column) -> Column:
    """1 + number of rows in the partition with a greater value (ties share)."""
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(value.desc()))
