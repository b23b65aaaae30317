"""Column helpers shared by every model.

Each returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed at both ends of text by ``trim_ws``: space and tab.
WHITESPACE = " \t"
# Text that a NULL becomes in ``null_handler``.
UNKNOWN = "UNKNOWN"
# Stand-in text hashed for a NULL part of a multi-column surrogate key
# (single-column keys hash the key text itself).
NULL_KEY_SENTINEL = "__null__"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs; inner text is kept."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def clean_text(c: str | Column) -> Column:
    """Trim, then upper-case (Unicode case mapping)."""
    return F.upper(trim_ws(c))


def lower_text(c: str | Column) -> Column:
    return F.lower(trim_ws(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with blank text turned into NULL (for typed columns)."""
    t = trim_ws(c)
    return F.when(t != "", t)


def null_handler(c: str | Column, default: str = UNKNOWN) -> Column:
    """NULL becomes ``default``; an empty string stays."""
    return F.coalesce(col(c), F.lit(default))


def to_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal text to ``decimal(p, s)``, rounding half away from zero.

    A strict cast: text that is not a number fails the query rather than
    silently becoming NULL.
    """
    return blank_to_null(c).cast(f"decimal({precision},{scale})")


def to_bigint(c: str | Column) -> Column:
    """Integer or decimal text to bigint, rounding half away from zero ('2.5' -> 3)."""
    return blank_to_null(c).cast("decimal(38,0)").cast("bigint")


def to_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date."""
    return blank_to_null(c).cast("date")


def amount_format(c: str | Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (``round``, not banker's ``bround``)."""
    return F.round(col(c), places)


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the key text.

    One column hashes its text as is; several are joined by ``-`` with a
    sentinel standing for NULL parts.
    """
    if len(cols) == 1:
        return F.md5(col(cols[0]).cast("string"))
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def greatest_strict(a: str | Column, b: str | Column) -> Column:
    """The larger of two values, NULL when either is NULL."""
    a, b = col(a), col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def audit_columns(df: DataFrame, build_time: dt.datetime) -> DataFrame:
    """Add created_at and updated_at, both the build time of the table."""
    ts = F.lit(build_time).cast("timestamp_ntz")
    return df.withColumns({"created_at": ts, "updated_at": ts})


def ts_lit(t: dt.datetime) -> Column:
    """A timestamp literal without time zone."""
    return F.lit(t).cast("timestamp_ntz")


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def null_safe_changed(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating NULL as equal to NULL."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out
