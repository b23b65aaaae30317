"""Type-2 history (slowly changing dimensions) over plain tables.

A history table holds one row per version of a key: the source columns plus
``valid_from`` and ``valid_to`` (NULL while the version is open). Two ways
to build it give the same table:

* ``scd2_merge`` applies one run to a stored history, the way a scheduled
  snapshot job does;
* ``scd2_backfill`` computes the history after a whole series of runs in a
  single pass over the append log, for rebuilding a lost history or for
  consumers that need it without replaying every run.

Semantics of a run at time ``t`` with a source of one row per key:
an unseen key opens a version at ``t``; if any checked column differs from
the open version (NULL equals NULL), that version closes at ``t`` and a new
one opens with all source values; changes in unchecked columns are ignored;
a key absent from the source stays open; closed versions never change.
NULL source keys are rejected (left out).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import null_safe_changed, ts_lit
from ledgerline.operators.latest import latest_per_key
from ledgerline.sources.raw import SYNC_COL

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


@dataclass(frozen=True)
class HistorySpec:
    """What a history keeps: its key, stored columns and checked columns."""

    key: str
    columns: tuple[str, ...]
    checked: tuple[str, ...]

    @property
    def output_columns(self) -> list[str]:
        return [*self.columns, VALID_FROM, VALID_TO]


def scd2_merge(history: DataFrame | None, source: DataFrame, spec: HistorySpec,
               run_time: dt.datetime) -> DataFrame:
    """Apply one run at ``run_time`` to ``history``.

    ``source`` holds one row per key (the state seen by this run). Only the
    open versions take part in the full outer join; closed versions pass
    through untouched. Each joined row yields one or two output rows through
    a single ``explode``, so the join result is read once.
    """
    t = ts_lit(run_time)
    src = source.where(F.col(spec.key).isNotNull()).select(*spec.columns)
    if history is None:
        # First run: every source key opens a version.
        return src.select(*spec.columns, t.alias(VALID_FROM),
                          F.lit(None).cast("timestamp_ntz").alias(VALID_TO))
    closed = history.where(F.col(VALID_TO).isNotNull()).select(*spec.output_columns)
    open_ = history.where(F.col(VALID_TO).isNull())

    o = open_.select(F.col(spec.key).alias("__k"),
                     F.struct(*spec.output_columns).alias("__o"))
    s = src.select(F.col(spec.key).alias("__k"), F.struct(*spec.columns).alias("__s"))
    j = o.join(s, "__k", "full")

    has_o, has_s = F.col("__o").isNotNull(), F.col("__s").isNotNull()
    changed = has_o & has_s & null_safe_changed(
        [F.col(f"__o.{c}") for c in spec.checked], [F.col(f"__s.{c}") for c in spec.checked])

    def version(prefix: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(*[F.col(f"{prefix}.{c}").alias(c) for c in spec.columns],
                        valid_from.alias(VALID_FROM), valid_to.alias(VALID_TO))

    null_ts = F.lit(None).cast("timestamp_ntz")
    kept = version("__o", F.col(f"__o.{VALID_FROM}"), null_ts)
    closing = version("__o", F.col(f"__o.{VALID_FROM}"), t)
    opened = version("__s", t, null_ts)
    rows = (F.when(~has_o, F.array(opened))
             .when(changed, F.array(closing, opened))
             .otherwise(F.array(kept)))
    merged = j.select(F.explode(rows).alias("__v")).select("__v.*")
    return closed.unionByName(merged)


def visible_images(images: DataFrame, spec: HistorySpec,
                   runs: list[dt.datetime] | tuple[dt.datetime, ...]) -> DataFrame:
    """Per key and run, the newest image synced before that run.

    Only runs at which a key's newest visible image changes get a row
    (``__run`` is that run's time); in between, the image stays the same.
    """
    run_times = F.array(*[ts_lit(t) for t in sorted(runs)])
    first_run = F.array_min(F.filter(run_times, lambda r: r > F.col(SYNC_COL)))
    seen = (images.where(F.col(spec.key).isNotNull())
                  .select(*spec.columns, SYNC_COL)
                  .withColumn("__run", first_run)
                  .where(F.col("__run").isNotNull()))
    return latest_per_key(seen, [spec.key, "__run"], order=SYNC_COL).drop(SYNC_COL)


def scd2_backfill(images: DataFrame, spec: HistorySpec,
                  runs: list[dt.datetime] | tuple[dt.datetime, ...]) -> DataFrame:
    """History after applying every run in ``runs`` to an empty history.

    ``images`` is the append log: the typed history columns and
    ``_synced_at``. A run's source is, per key, the newest image synced
    strictly before the run. Between two runs that see a new image the
    stored values cannot change, so a version starts exactly where the
    checked columns differ from the previous visible image; its end is the
    next version's start. Each key contributes at most one row per run, so
    the windows below never hold more than ``len(runs)`` rows of a key.
    """
    vis = visible_images(images, spec, runs)
    w = Window.partitionBy(spec.key).orderBy("__run")
    prev = [F.lag(F.col(c)).over(w) for c in spec.checked]
    first = F.lag(F.col("__run")).over(w).isNull()
    flagged = vis.withColumn(
        "__starts", first | null_safe_changed(prev, [F.col(c) for c in spec.checked]))
    starts = flagged.where("__starts")
    return starts.select(
        *spec.columns,
        F.col("__run").alias(VALID_FROM),
        F.lead(F.col("__run")).over(w).alias(VALID_TO),
    )


def version_as_of(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The version of each key valid at instant ``at``: valid_from <= at < valid_to."""
    t = at if isinstance(at, Column) else ts_lit(at)
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))))


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col(VALID_TO).isNull())
