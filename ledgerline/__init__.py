"""ledgerline: retail warehouse modelling on PySpark.

Raw append-log tables are cleaned (staging), versioned (Type-2 history),
modelled into a star schema (dimensions and facts), summarised (marts and
analyses) and guarded (quality, freshness and reconciliation checks). Every
transformation is a lazy ``DataFrame -> DataFrame`` function; only the jobs
and sinks write.
"""

from ledgerline.config import RetailConfig

__all__ = ["RetailConfig"]
