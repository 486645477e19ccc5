"""Exact rounded measures.

Reports publish means and ratios rounded half up (away from zero) to a fixed
number of decimals. Spark's `avg` on decimals rounds once at scale 6 and the
report would then round a second time, which can move a value that lies just
below a half-cent tie onto it for very large groups. Here the quotient is
rounded once, exactly, with decimal integer arithmetic:

    q = floor((2 * |num| * 10^d + |den|) / (2 * |den|)),  result = sign * q / 10^d

All arithmetic stays in JVM decimal expressions, inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def half_up_quotient(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den rounded half up to `digits` decimals, as decimal(38, digits).

    NULL when either side is NULL or the divisor is zero.
    """
    scale = F.lit(10 ** digits).cast("decimal(20,0)")
    a = F.abs(num) * scale
    b = F.abs(den)
    two_b = b * F.lit(2)
    x = a * F.lit(2) + b
    whole = ((x - (x % two_b)) / two_b).cast("decimal(38,0)")
    unit = F.lit(Decimal(1).scaleb(-digits)) if digits > 0 else F.lit(Decimal(1))
    magnitude = (whole * unit).cast(f"decimal(38,{digits})")
    negative = (num < F.lit(0)) != (den < F.lit(0))
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(den.isNotNull() & (den != F.lit(0)) & num.isNotNull(), signed)


# Sums in units of 10^-digits below this bound take the long-integer path:
# 2 * units + count then stays far inside a signed 64-bit integer.
LONG_SAFE_UNITS = 10 ** 17


def rounded_mean(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half up.

    NULL when the group has no non-NULL value. When the sum is a whole
    number of 10^-digits units that fits a long with room to spare (always
    so for money and distances summed in cents), the rounding runs in long
    integer arithmetic with an integral `div`; otherwise it falls back to the
    exact decimal path of `half_up_quotient`. Both give the same value.
    """
    c = F.col(c) if isinstance(c, str) else c
    total, n = F.sum(c), F.count(c)
    units_dec = total * F.lit(10 ** digits)
    units = units_dec.try_cast("bigint")
    fits = units.isNotNull() & (F.abs(units) < F.lit(LONG_SAFE_UNITS)) & (units == units_dec)
    q = F.call_function("div", F.abs(units) * F.lit(2) + n, n * F.lit(2))
    unit = F.lit(Decimal(1).scaleb(-digits)) if digits > 0 else F.lit(Decimal(1))
    fast = (F.when(units < F.lit(0), -q).otherwise(q).cast("decimal(20,0)") * unit).cast(f"decimal(38,{digits})")
    return (
        F.when(n == F.lit(0), F.lit(None).cast(f"decimal(38,{digits})"))
        .when(fits, fast)
        .otherwise(half_up_quotient(total, n, digits))
    )


def money_text(c: Column) -> Column:
    """Two decimals with comma thousands separators, e.g. '1,345.98'."""
    return F.format_number(c, 2)
