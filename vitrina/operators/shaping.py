"""Small reshaping operators shared by the reports."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.money import ratio


def project_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple]) -> DataFrame:
    """Select, rename and order columns: ``{output: input}`` or ``[(output, input)]``.

    The same input may feed several outputs (a copy).
    """
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(out) for out, src in pairs])


def filter_category(df: DataFrame, value: str, column: str = "level1") -> DataFrame:
    """Rows whose category equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def share_of_total(value: str, partition_by: Sequence[str] = ()) -> Column:
    """``value`` divided by its total (per ``partition_by`` group) as a double.

    Meant for aggregated rows: without ``partition_by`` the total is a window
    over the whole input, evaluated in one task.
    """
    total = F.sum(value).over(Window.partitionBy(*partition_by))
    return ratio(F.col(value), total)


def order_by_measure(df: DataFrame, value: str, keys: Sequence[str], ascending: bool = False,
                     position: str = "position") -> DataFrame:
    """Add a 1-based ``position`` by ``value`` (nulls last) with ``keys`` as
    tie-breakers.  Row order is not kept by Spark, so reports expose it as a
    column; use on aggregated rows (one task sorts them)."""
    v = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    w = Window.orderBy(v, *[F.asc(k) for k in keys])
    return df.select("*", F.row_number().over(w).cast("int").alias(position))


def union_extracts(*frames: DataFrame) -> DataFrame:
    """Stack extracts by column name, keeping repeats; a column missing from
    an extract is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position; a different width is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def require_fields(df: DataFrame, fields: Sequence[str], reasons: str = "missing") -> DataFrame:
    """Add ``reasons``: the names of ``fields`` that are null, in the given
    order (an empty string counts as present)."""
    return df.select("*", F.array_compact(F.array(*[
        F.when(F.col(f).isNull(), F.lit(f)) for f in fields
    ])).alias(reasons))
