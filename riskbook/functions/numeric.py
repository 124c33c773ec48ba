"""Rounding and safe-division helpers.

Reports round half away from zero on the *exact* value (decimal semantics); the export family
rounds half to even. Rates built from integer counts and sums are rounded exactly with integer
arithmetic so no binary-floating-point midpoint can flip a digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def half_up(col: Column, digits: int) -> Column:
    """Round a DOUBLE half away from zero to ``digits`` decimals (on its binary value)."""
    k = float(10**digits)
    return (F.signum(col) * F.floor(F.abs(col) * F.lit(k) + F.lit(0.5)) / F.lit(k)).cast("double")


def half_even(col: Column, digits: int) -> Column:
    """Round half to even exactly as NumPy / pandas ``round`` does: scale, ``rint``, unscale.

    (``F.bround`` would round the shortest decimal string of the double instead, so 1.255 would
    become 1.26 where NumPy gives 1.25.)
    """
    k = float(10**digits)
    return (F.rint(col.cast("double") * F.lit(k)) / F.lit(k)).cast("double")


def ratio_half_up_units(num: Column, den: Column, digits: int, times: int = 1) -> Column:
    """``round(times * num / den, digits) * 10**digits`` as an exact DECIMAL(38,0) integer."""
    n = num.cast(_WIDE)
    d = F.nullif(den.cast(_WIDE), F.lit(0).cast(_WIDE))
    a = F.abs(n) * F.lit(2 * times * 10**digits).cast(_WIDE) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_WIDE)
    q = ((a - F.pmod(a, b)) / b).cast(_WIDE)
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def ratio_half_up(num: Column, den: Column, digits: int, times: int = 1) -> Column:
    """``round(times * num / den, digits)`` half away from zero, exact for integral inputs.

    Null when ``den`` is 0 or null. Works on DECIMAL(38,0) so sums of money do not overflow:
    floor(a / b) is taken as (a - pmod(a, b)) / b, which is an exact integer quotient.
    """
    units = ratio_half_up_units(num, den, digits, times)
    return (units.cast("double") / F.lit(float(10**digits))).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, null when ``den`` is 0 or null (never raises under ANSI)."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


def cents(rate: Column) -> Column:
    """A DECIMAL(10,2) rate as an exact integer number of hundredths."""
    return (rate * F.lit(100)).cast("bigint")


# DuckDB twins of the helpers above, used by the SQL definition of each report.
def sql_ratio_half_up(num: str, den: str, digits: int, times: int = 1) -> str:
    k = 2 * times * 10**digits
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
        f"sign(CAST({num} AS HUGEINT)) * sign(CAST({den} AS HUGEINT)) * "
        f"((abs(CAST({num} AS HUGEINT)) * {k} + abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) END)"
        f"::DOUBLE / {float(10**digits)}"
    )


def sql_half_up(expr: str, digits: int) -> str:
    k = float(10**digits)
    return f"(sign({expr}) * floor(abs({expr}) * {k} + 0.5) / {k})::DOUBLE"
