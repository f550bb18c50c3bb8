"""Running shares and ABC classification.

Items are ordered by a measure, descending, with key columns as tie-breakers.
The running share of an item is the running sum of the measure, current row
included, divided by the total.  An item is ``A`` while that share is at most
80 %, ``B`` while at most 95 %, and ``C`` otherwise; the cut-offs are
parameters.  Shares are compared exactly in decimal arithmetic
(``running * 100 <= total * 80``) so no rounding moves an item across a cut.
A zero total makes every item ``C``.

Two plans compute the running sum:

* :func:`running_total_single` uses one window over the whole input.  Spark
  runs an unpartitioned window in a single task, which is right for inputs
  bounded by the catalogue, such as subcategories.
* :func:`running_total_ranged` handles inputs that grow with the data, such as
  products or cards.  Rows are range-partitioned on the full sort key (so
  heavy ties are split by the key columns), the partition index becomes a
  bucket (adjacent small ranges are merged by adaptive execution), and the
  bucketing is made durable with ``checkpoint()`` in the cluster's
  checkpoint folder.  Each bucket computes its own running sum, and
  a broadcast table of per-bucket offsets (one row per bucket, so bounded by
  the bucket count) turns local sums into global ones.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root

A_PERCENT = 80
B_PERCENT = 95


def abc_class(running: Column, total: Column, a_percent=A_PERCENT, b_percent=B_PERCENT) -> Column:
    """``A``/``B``/``C`` from a running sum and the total, compared exactly.

    For a negative total the inequalities flip, as dividing by it would.
    """
    r100 = running * F.lit(100)

    def within(pct):
        limit = total * F.lit(pct)
        return F.when(total > 0, r100 <= limit).when(total < 0, r100 >= limit).otherwise(F.lit(False))

    return F.when(within(a_percent), F.lit("A")).when(within(b_percent), F.lit("B")).otherwise(F.lit("C"))


def _order(value: str, keys: Sequence[str]):
    return [F.desc(value)] + [F.asc(k) for k in keys]


def running_total_single(df: DataFrame, value: str, keys: Sequence[str],
                         cum: str = "cum", total: str = "total", position: str = "position") -> DataFrame:
    """Running sum, total and 1-based position with one global window.

    Use only for inputs whose row count is bounded independently of the data
    volume (e.g. subcategories of a fixed catalogue).
    """
    w = Window.orderBy(*_order(value, keys))
    return df.select(
        "*",
        F.row_number().over(w).alias(position),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(cum),
        F.sum(value).over(Window.partitionBy()).alias(total),
    )


def running_total_ranged(df: DataFrame, value: str, keys: Sequence[str],
                         cum: str = "cum", total: str = "total", position: str = "position",
                         buckets: int | None = None, order=None) -> DataFrame:
    """Running sum, total and position for inputs of any size.

    The default order is ``value`` descending then ``keys`` ascending;
    ``order`` (a list of sort columns) replaces it.  The order must be total
    (end with a unique key) so that every row has a well-defined place.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort = list(order) if order is not None else _order(value, keys)
    # Without an explicit count the range exchange may be coalesced by
    # adaptive execution, which merges only adjacent ranges, so bucket
    # numbers still follow the sort order and their count follows the data.
    ranged = df.repartitionByRange(*sort) if buckets is None else df.repartitionByRange(buckets, *sort)
    bucketed = ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    per_bucket = bucketed.groupBy("_bucket").agg(
        F.sum(value).alias("_bucket_sum"), F.count("*").alias("_bucket_rows")
    )
    zero = F.lit(0).cast(per_bucket.schema["_bucket_sum"].dataType)
    # One row per bucket: a global window here is over `buckets` rows only.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_sum").over(before), zero).alias("_offset_sum"),
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset_rows"),
        F.sum("_bucket_sum").over(Window.partitionBy()).alias(total),
    )
    w = Window.partitionBy("_bucket").orderBy(*sort)
    local = bucketed.select(
        "*",
        F.row_number().over(w).alias("_local_pos"),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_cum"),
    )
    out = local.join(F.broadcast(offsets), "_bucket")
    return out.select(
        *df.columns,
        (F.col("_offset_rows") + F.col("_local_pos")).alias(position),
        (F.col("_offset_sum") + F.col("_local_cum")).alias(cum),
        F.col(total),
    )


def abc_classify(df: DataFrame, value: str, keys: Sequence[str], out: str = "abc",
                 a_percent=A_PERCENT, b_percent=B_PERCENT, ranged: bool = False) -> DataFrame:
    """Add an ABC class column for ``value`` (keeps the input columns)."""
    plan = running_total_ranged if ranged else running_total_single
    ranked = plan(df, value, keys, cum="_cum", total="_total", position="_pos")
    return ranked.select(
        *df.columns, abc_class(F.col("_cum"), F.col("_total"), a_percent, b_percent).alias(out)
    )


def abc_matrix(base: DataFrame, a_percent=A_PERCENT, b_percent=B_PERCENT) -> DataFrame:
    """Two-axis ABC matrix of subcategories from :func:`retail.abc_base`.

    Each axis is classified over all subcategories together; ``abc_total``
    joins the quantity and revenue classes with one space and ``position``
    ranks by revenue.  Both classes come from windows over the same rows, so
    no self-join is needed.
    """
    keys = ["level1", "level2"]
    by_qty = running_total_single(base, "quantity", keys, cum="_cq", total="_tq", position="_pq")
    both = running_total_single(by_qty, "revenue", keys, cum="_cr", total="_tr", position="_pr")
    q = abc_class(F.col("_cq"), F.col("_tq"), a_percent, b_percent)
    r = abc_class(F.col("_cr"), F.col("_tr"), a_percent, b_percent)
    return both.select(
        "level1", "level2", "quantity", "revenue",
        q.alias("abc_quantity"),
        r.alias("abc_revenue"),
        F.concat_ws(" ", q, r).alias("abc_total"),
        F.col("_pr").cast("int").alias("position"),
    )


def revenue_pareto_curve(base: DataFrame, a_percent=A_PERCENT, b_percent=B_PERCENT) -> DataFrame:
    """Cumulative revenue share of subcategories, largest first, with class."""
    keys = ["level1", "level2"]
    ranked = running_total_single(base, "revenue", keys, cum="cum_revenue", total="_total", position="position")
    return ranked.select(
        "level1", "level2", "revenue",
        F.col("position").cast("int").alias("position"),
        F.col("cum_revenue").cast("decimal(38,2)").alias("cum_revenue"),
        F.try_divide(F.col("cum_revenue").cast("double"), F.col("_total").cast("double")).alias("cum_share"),
        abc_class(F.col("cum_revenue"), F.col("_total"), a_percent, b_percent).alias("abc"),
    )


def product_abc(product_revenue: DataFrame, a_percent=A_PERCENT, b_percent=B_PERCENT,
                buckets: int | None = None) -> DataFrame:
    """ABC class of every product by revenue across the whole assortment.

    ``product_revenue`` has one row per ``product_id`` with ``revenue``.  The
    product count grows with the data, so the distributed running sum is used.
    """
    ranked = running_total_ranged(
        product_revenue, "revenue", ["product_id"], cum="cum_revenue", total="_total",
        position="position", buckets=buckets,
    )
    return ranked.select(
        "product_id", "revenue",
        F.col("position").cast("bigint").alias("position"),
        F.col("cum_revenue").cast("decimal(38,2)").alias("cum_revenue"),
        F.try_divide(F.col("cum_revenue").cast("double"), F.col("_total").cast("double")).alias("cum_share"),
        abc_class(F.col("cum_revenue"), F.col("_total"), a_percent, b_percent).alias("abc"),
    )
