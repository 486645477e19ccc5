"""Builders for DuckDB reference SQL that mirrors the exact rounding rules.

The reference SQL constants next to each report use these so that DuckDB
states results with the same half-up rounding as the Spark expressions.
"""

from __future__ import annotations


def ratio(num: str, den: str) -> str:
    """DOUBLE of num/den rounded half up to an integer then divided by 100.

    `num` and `den` must be integer-valued SQL expressions already scaled so
    that num/den is the wanted value times 100.
    """
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) "
        f"* ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 END)"
    )


def mean(col: str) -> str:
    """Exact mean of a decimal(18,2) column rounded half up to 2 decimals, as DOUBLE."""
    return ratio(f"sum({col}) * 100", f"count({col})")


def money_text(expr: str) -> str:
    return f"format('{{:,.2f}}', {expr})"


def hour_label(hour: str, sep: str = " ") -> str:
    return (
        f"(lpad(CAST((({hour}) + 11) % 12 + 1 AS VARCHAR), 2, '0') || '{sep}' || "
        f"CASE WHEN ({hour}) < 12 THEN 'AM' ELSE 'PM' END)"
    )


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '')"


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# The wide fuel_prices table unpivoted to (year, month, price decimal(9,3)).
MONTHLY_PRICES = " UNION ALL ".join(
    f"SELECT CAST(year AS INTEGER) AS year, {i + 1} AS month, CAST({m} AS DECIMAL(9,3)) AS price FROM fuel_prices"
    for i, m in enumerate(MONTHS)
)
