"""Intermediate tables of jobs that pass over a corpus several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import scratch_path

BROADCAST_BYTES = 32 << 20


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared scratch folder and read again, so that nothing behind them runs twice."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def beside_texts(rows: DataFrame, size: Column, most: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` to be joined to texts: sent to all tasks if their bytes add up to little, so that no text is moved.

    ``size`` gives the bytes of a row.  ``rows`` should be a stored table, for it is read once more.
    """
    small = (rows.agg(F.sum(size)).first()[0] or 0) <= most
    return F.broadcast(rows) if small else rows
