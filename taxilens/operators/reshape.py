"""Reshaping of the wide monthly price matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.schema import MONTH_COLUMNS, PRICE


def unpivot_months(
    wide: DataFrame,
    id_col: str = "year",
    month_cols: list[str] | None = None,
    value_name: str = "price",
) -> DataFrame:
    """Wide (id, jan .. dec) to long (id, month 1-12, value).

    Every input row yields twelve rows; a NULL cell stays as a NULL value.
    Cells are cast to decimal(9,3) first, rounding half up, so that months the
    reader inferred with different numeric types unpivot to one type.
    Month names are matched case-insensitively against the input's columns.
    """
    month_cols = month_cols or MONTH_COLUMNS
    by_lower = {c.lower(): c for c in wide.columns}
    typed = wide.select(
        F.col(by_lower[id_col.lower()]).cast("int").alias(id_col),
        *[F.col(by_lower[m]).cast(PRICE).alias(str(i + 1)) for i, m in enumerate(month_cols)],
    )
    long = typed.unpivot(
        id_col, [str(i + 1) for i in range(len(month_cols))], "month", value_name
    )
    return long.select(id_col, F.col("month").cast("int").alias("month"), value_name)
