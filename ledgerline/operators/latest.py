"""Compacting an append log to the newest image of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.raw import SYNC_COL


def latest_per_key(
    df: DataFrame,
    keys: str | list[str],
    order: str = SYNC_COL,
    images_col: str | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Rows of a key that tie on ``order`` must be identical (exact repeats of
    one image), so which of them survives does not matter; the largest row
    is taken so the result is deterministic anyway.

    This is a grouped ``max`` of a struct led by the ordering column, not a
    window: the aggregate combines map-side before the shuffle, so a key
    holding a large share of the rows is reduced to one row per partition
    instead of landing whole in one task. ``images_col`` adds the number of
    rows of the key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    aggs = [F.max(F.struct(F.col(order).alias("__o"), *others)).alias("__latest")]
    if images_col:
        aggs.append(F.count(F.lit(1)).alias(images_col))
    out = src.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"__latest.{'__o' if c == order else c}").alias(c)
            for c in df.columns]
    if images_col:
        cols.append(F.col(images_col))
    return out.select(*cols)
