"""Scoring settings and their validation.

A scoring run looks back ``period_days`` (D) from an anchor day ``as_of`` and cuts
that span into ``interval_days`` (I) long intervals; ``N = D div I`` of them take
part in the statistics.  The latest interval is the one being rated, the earlier
ones form the agent's own history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Statuses that mark a ticket as finished.  Matching is exact: case and
# surrounding spaces matter, so 'Closed' or ' solved' are not finished.
FINISHED_STATUSES = ("closed", "solved")

DEFAULT_PERIOD_DAYS = 63
DEFAULT_INTERVAL_DAYS = 7


@dataclass(frozen=True)
class ScoreSettings:
    """Parameters of one scoring run.

    ``robust`` puts the band around the median instead of the mean; ``alpha``
    (two-sided level, ``0 < alpha < 1``) swaps the standard-error band for a
    Student-t band.
    """

    as_of: dt.date
    period_days: int = DEFAULT_PERIOD_DAYS
    interval_days: int = DEFAULT_INTERVAL_DAYS
    robust: bool = False
    alpha: float | None = None

    @property
    def n_intervals(self) -> int:
        return self.period_days // self.interval_days

    def check(self, by_channel: bool = False) -> "ScoreSettings":
        """Raise ``ValueError`` naming the first broken rule; return self."""
        reason = settings_problem(
            self.as_of, self.period_days, self.interval_days, self.alpha, by_channel
        )
        if reason is not None:
            raise ValueError(f"invalid scoring settings ({reason}): {self}")
        return self

    def with_method(self, robust: bool, alpha: float | None) -> "ScoreSettings":
        return ScoreSettings(self.as_of, self.period_days, self.interval_days, robust, alpha)


def settings_problem(as_of, period_days, interval_days, alpha, by_channel) -> str | None:
    """First rule a settings row breaks, or None when it is valid.

    The same rules, in the same order, run as column expressions in
    :func:`deskload.operators.settings.validate_settings`.
    """
    if as_of is None:
        return "no anchor"
    if interval_days is None or interval_days < 1:
        return "interval"
    n = (period_days or 0) // interval_days
    if n < 2:
        return "too few intervals"
    if alpha is not None and not (0 < alpha < 1):
        return "alpha"
    if not by_channel and alpha is not None and n < 3:
        return "too few intervals for t"
    return None
