"""Numeric column expressions: rounding, degree days, unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Half-to-even rounding of the double product ``x * 10^d``, divided back."""
    scale = 10.0 ** digits
    return F.rint(_col(c) * scale) / scale


def _split(a: Column) -> tuple[Column, Column]:
    """Veltkamp split of a double into two halves of 26 significant bits."""
    c = a * F.lit(134217729.0)
    high = c - (c - a)
    return high, a - high


def fixed_decimals(c: Column | str, digits: int) -> Column:
    """Text of ``c`` with exactly ``digits`` decimals, rounded to nearest from
    the exact binary value of the double (an exact tie goes to even); null
    stays null.

    ``x * 10^d`` is formed together with its exact rounding error (Dekker's
    product), so a product that lands on .5 only through rounding is resolved
    the way the stored value actually lies, e.g. 0.1235 (stored as
    0.12349999...) gives 0.123.  Whole and fractional part are split first, which
    is exact, so large values keep all their digits.
    """
    x = F.abs(_col(c))
    whole = F.floor(F.when(x < 2.0 ** 63, x))
    rest = F.coalesce(x - whole, F.lit(0.0))
    unit = 10 ** digits
    scale = F.lit(float(unit))
    p = rest * scale
    xh, xl = _split(rest)
    sh, sl = _split(scale)
    err = xl * sl - (((p - xh * sh) - xl * sh) - xh * sl)
    tie = (p - F.floor(p)) == 0.5
    n = (F.when(tie & (err > 0), F.ceil(p)).when(tie & (err < 0), F.floor(p))
         .otherwise(F.rint(p)).cast("long"))
    # Doubles from 2^63 on are whole numbers, written with the digits that identify them.
    whole_part = F.coalesce((whole + F.when(n == unit, 1).otherwise(0)).cast("string"),
                            F.format_string("%.0f", x))
    frac_part = F.lpad((n % unit).cast("string"), digits, "0")
    sign = F.when(_col(c) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, whole_part, F.lit("."), frac_part))


def truncate_tenths(c: Column | str) -> Column:
    """Null as 0, otherwise truncated toward zero at one decimal."""
    x = F.coalesce(_col(c), F.lit(0.0))
    return F.signum(x) * F.floor(F.abs(x) * 10) / 10


def heating_degrees(temp: Column | str, base: float) -> Column:
    """max(0, base - T); null temperature stays null."""
    t = _col(temp)
    return F.when(t.isNotNull(), F.greatest(F.lit(base) - t, F.lit(0.0)))


def cooling_degrees(temp: Column | str, base: float) -> Column:
    """max(0, T - base); null temperature stays null."""
    t = _col(temp)
    return F.when(t.isNotNull(), F.greatest(t - F.lit(base), F.lit(0.0)))


def fahrenheit_to_celsius(temp: Column | str) -> Column:
    return (_col(temp) - 32) * 5 / 9


def mmcf_to_bcf(c: Column | str) -> Column:
    return _col(c) / 1000.0


def bcf_to_whole_mmcf(c: Column | str) -> Column:
    """Bcf to whole MMcf, null as 0."""
    return F.rint(F.coalesce(_col(c), F.lit(0.0)) * 1000).cast("long")
