"""Calendar helpers for period reports."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = {"day": "1 day", "week": "1 week", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def fill_periods(agg: DataFrame, period: str, zero_cols: Sequence[str], grain: str = "month") -> DataFrame:
    """Add a zero row for every missing period between the first and last.

    ``agg`` holds one row per period, so its size is bounded by the length of
    the calendar, not by the data volume.  Its rows are gathered into one row
    together with the first and last period, the calendar is generated there
    with ``sequence`` and each calendar period looks its figures up in a map;
    ``agg`` is therefore computed once, with no join back to itself.
    """
    others = [c for c in agg.columns if c != period]
    gathered = agg.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.struct(*others)))).alias("_rows"),
        F.min(period).alias("_lo"),
        F.max(period).alias("_hi"),
    ).where(F.col("_lo").isNotNull())
    calendar = gathered.select(
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {_STEPS[grain]}"))).alias(period), "_rows"
    )
    found = F.element_at("_rows", F.col(period))
    return calendar.select(
        period,
        *[
            (F.coalesce(found.getField(c), F.lit(0)).cast(agg.schema[c].dataType).alias(c) if c in zero_cols
             else found.getField(c).alias(c))
            for c in others
        ],
    )
