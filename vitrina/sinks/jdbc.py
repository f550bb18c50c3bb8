"""Appending rows to a database table through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10000, max_connections: int | None = None) -> None:
    """Append ``df`` to ``table``.

    Each task opens one connection and inserts its rows in batches of
    ``batch_size``; ``max_connections`` caps parallel connections by
    coalescing first.  Appends are at-least-once: rerunning a load appends
    its rows again, so callers that need exactly-once keep the Parquet table
    (written with partition overwrite) as the source of truth.
    Credentials belong in ``properties``, supplied by the caller.
    """
    out = df.coalesce(max_connections) if max_connections else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode="append", properties=props)
