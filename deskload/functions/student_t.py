"""Student-t critical values for integer degrees of freedom.

Spark SQL has no t quantile.  A band needs at most one value per possible
degree of freedom (fewer than the number of intervals), so the values are
computed once on the driver from the closed-form distribution function
(Abramowitz and Stegun 26.7.3 and 26.7.4) and shipped to the plan as a literal
map keyed by degrees of freedom.
"""

from __future__ import annotations

import math
from functools import lru_cache

from deskload.functions.columns import double_sql


def _central_probability(t: float, df: int) -> float:
    """P(|T| <= t) for Student's t with ``df`` degrees of freedom, t >= 0."""
    theta = math.atan(t / math.sqrt(df))
    s, c = math.sin(theta), math.cos(theta)
    c2 = c * c
    if df % 2 == 1:
        if df == 1:
            return 2.0 * theta / math.pi
        term, total = 1.0, 1.0
        for k in range(1, (df - 3) // 2 + 1):
            term *= c2 * (2 * k) / (2 * k + 1)
            total += term
        return 2.0 / math.pi * (theta + s * c * total)
    term, total = 1.0, 1.0
    for k in range(1, (df - 2) // 2 + 1):
        term *= c2 * (2 * k - 1) / (2 * k)
        total += term
    return s * total


@lru_cache(maxsize=None)
def t_critical(alpha: float, df: int) -> float:
    """Upper ``1 - alpha/2`` quantile of Student's t with ``df`` degrees of freedom."""
    if not (0.0 < alpha < 1.0):
        raise ValueError(f"alpha must lie in (0, 1), got {alpha}")
    if df < 1:
        raise ValueError(f"degrees of freedom must be >= 1, got {df}")
    target = 1.0 - alpha
    lo, hi = 0.0, 1.0
    while _central_probability(hi, df) < target:
        lo, hi = hi, hi * 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if mid == lo or mid == hi:
            break
        if _central_probability(mid, df) < target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def t_critical_sql(alpha: float, df: str, max_df: int) -> str:
    """Critical value for a degrees-of-freedom expression; NULL outside 1..max_df."""
    if max_df < 1:
        return "CAST(NULL AS DOUBLE)"
    pairs = ", ".join(f"{k}, {double_sql(t_critical(alpha, k))}" for k in range(1, max_df + 1))
    return f"try_element_at(map({pairs}), CAST({df} AS INT))"
