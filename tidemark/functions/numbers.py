"""Exact decimal arithmetic and safe statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INT = "decimal(38,0)"


def _unscaled(c: Column, scale: int) -> Column:
    """The value times 10**scale as an exact integer decimal (input has <= scale places)."""
    return (c.cast("decimal(30,8)") * F.lit(10**scale).cast(f"decimal({scale + 1},0)")).cast(_INT)


def _exact_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integer decimals, exactly (b > 0)."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def ratio_half_up(num: Column, den: Column, factor: int = 100, places: int = 2,
                  precision: int = 28, input_scale: int = 8) -> Column:
    """round(factor * num / den, places), half away from zero, in exact integers.

    Decimal division (and floating point) rounds before the final rounding step;
    scaling to integers first keeps e.g. 200 -> 202.01 at exactly 1.005 %, which
    rounds to 1.01.  NULL when ``den`` is 0 or either side is NULL.
    """
    n = _unscaled(num, input_scale)
    d = _unscaled(den, input_scale)
    abs_d = F.abs(d)
    top = (F.abs(n) * F.lit(2 * factor * 10**places).cast(_INT) + abs_d).cast(_INT)
    q = _exact_div(top, (abs_d * F.lit(2).cast(_INT)).cast(_INT))
    signed = (q * F.signum(n).cast(_INT) * F.signum(d).cast(_INT)).cast(_INT)
    value = (signed / F.lit(10**places).cast(_INT)).cast(f"decimal({precision},{places})")
    return F.when(d != 0, value)


def round_half_up(c: Column, places: int = 2, precision: int = 15) -> Column:
    """Round a decimal or double half away from zero and fix the result type."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over pairs where both are non-null; NULL when undefined.

    ``corr`` raises on a constant column under ANSI mode, so the ratio is built
    from the regression sums with a safe division instead.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def ls_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of y on x over complete pairs; NULL for < 2 points or constant x."""
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def ls_intercept(x: Column, y: Column) -> Column:
    """Intercept matching :func:`ls_slope`."""
    return F.regr_avgy(y, x) - ls_slope(x, y) * F.regr_avgx(y, x)
