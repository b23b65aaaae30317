"""Run parameters of the retail models.

All clocks are explicit: nothing reads the wall clock, so a rerun with the
same parameters gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of the 1st of every month from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def default_runs() -> tuple[dt.datetime, ...]:
    """Monthly snapshot and merge runs, 2024-01 to 2026-01, then mid-January 2026."""
    runs = month_starts(dt.date(2024, 1, 1), dt.date(2026, 1, 1))
    return tuple(runs + [dt.datetime(2026, 1, 15)])


@dataclass(frozen=True)
class RetailConfig:
    # Orders dated before the cutoff are left out of staged orders.
    order_cutoff: dt.date = dt.date(2025, 1, 1)
    # The store dimension replaces every country with this constant.
    store_country: str = "FINLAND"
    # Build time stamped into created_at / updated_at of the dimensions.
    build_time: dt.datetime = dt.datetime(2026, 1, 15)
    # Clock of the freshness and recency checks.
    as_of: dt.datetime = dt.datetime(2026, 1, 15)
    # Calendar dimension: first day and number of days.
    calendar_start: dt.date = dt.date(2025, 1, 1)
    calendar_days: int = 365
    # History and incremental runs, in time order.
    runs: tuple[dt.datetime, ...] = field(default_factory=default_runs)
    # Freshness thresholds.
    stale_minutes: float = 600.0
    warn_hours: float = 45.0
    error_hours: float = 50.0
    recent_windows_hours: tuple[int, ...] = (50, 500)
    ready_within_hours: float = 1.0
    late_after_hours: float = 72.0
