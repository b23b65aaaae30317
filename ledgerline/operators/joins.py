"""Point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# End of an open validity interval in point-in-time joins.
OPEN_END = "9999-12-31 00:00:00"


def point_in_time_join(
    left: DataFrame,
    right: DataFrame,
    on: list[tuple[str, str]] | tuple[str, str],
    at: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "left",
) -> DataFrame:
    """Join each left row to the right version valid at ``at``.

    The condition is an equi-join on the key pairs plus the residual
    ``valid_from <= at < coalesce(valid_to, 9999-12-31)``, so Spark plans a
    hash or sort-merge join on the keys (never a nested loop) and checks the
    interval per candidate. With non-overlapping versions each left row
    matches at most once; a left join keeps rows without a valid version.
    """
    pairs = [on] if isinstance(on, tuple) else on
    cond = None
    for lk, rk in pairs:
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    end = F.coalesce(right[valid_to], F.lit(OPEN_END).cast("timestamp_ntz"))
    cond = cond & (right[valid_from] <= at) & (at < end)
    return left.join(right, cond, how)
