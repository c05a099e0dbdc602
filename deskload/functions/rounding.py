"""Two-decimal rounding as column expressions.

The dense scorer's statistics are rounded to two decimals at several steps, and
two rounding rules are in play:

* ``round2_scaled`` -- scale by 100, round half to even in double precision,
  divide by 100.  This is how NumPy rounds, and it decides the mean, the squared
  deviations, their sum and the variance.
* ``round2_exact`` -- round the exact binary value of the double to two decimals,
  halves to even.  This is how Python's ``round(x, 2)`` behaves on plain floats,
  and it decides the standard deviation and the standard error.

They differ only when ``x * 100`` lands exactly on a half in double precision
while the exact product does not.  Spark's ``round``/``bround`` follow neither
rule, so neither is used here.

Each function takes Spark SQL expression text (a column name or a formula).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskload.functions.columns import bind_sql

# 2**27 + 1: Dekker's splitting constant for IEEE doubles.
_SPLITTER = "134217729D"


def round2_scaled_sql(x: str) -> str:
    return f"(rint(({x}) * 100D) / 100D)"


def round2_exact_sql(x: str) -> str:
    """Round the exact value of ``x`` to two decimals, halves to even.

    ``p = x * 100`` is rounded once by the multiplication.  Dekker's split gives
    the sign of the error ``e = x * 100 - p`` exactly; when ``p`` sits on a half
    the sign decides the direction, otherwise ``rint(p)`` is already right.
    """

    def exact(v: str) -> str:
        p = f"({v} * 100D)"
        c = f"({v} * {_SPLITTER})"
        hi = f"({c} - ({c} - {v}))"
        err = f"(({hi} * 100D - {p}) + ({v} - {hi}) * 100D)"
        low = f"CAST(floor({p}) AS DOUBLE)"
        half = f"({p} - {low} = 0.5D)"
        return (
            f"((CASE WHEN {half} AND {err} > 0D THEN {low} + 1D "
            f"WHEN {half} AND {err} < 0D THEN {low} ELSE rint({p}) END) / 100D)"
        )

    return bind_sql(exact, f"CAST({x} AS DOUBLE)")


def round2_scaled(x: str) -> Column:
    return F.expr(round2_scaled_sql(x))


def round2_exact(x: str) -> Column:
    return F.expr(round2_exact_sql(x))
