"""Retail receipt-line analysis.

Every report starts from :func:`enrich_order_lines`: each receipt line joined
to each catalogue row of its product (a product listed twice counts its lines
twice), with uncategorised lines dropped.  The reports are plain aggregations
over that table; Spark plans each as a partial (map-side) aggregation followed
by one shuffle on the grouping keys, and the small catalogue side of the join
is broadcast by the planner when its size estimate is below the broadcast
threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import day_range
from vitrina.functions.money import line_margin, line_revenue, money_sum, percent, promo_flag, ratio
from vitrina.operators.shaping import filter_category, share_of_total

LINE_COLUMNS = (
    "order_id", "accepted_at", "product_id", "quantity", "regular_price", "price",
    "cost_price", "store_id", "payment_type", "card_id",
)


def categorised_products(products: DataFrame) -> DataFrame:
    """Catalogue rows with both levels present (repeats kept)."""
    return products.select("product_id", "level1", "level2").where(
        F.col("level1").isNotNull() & F.col("level2").isNotNull()
    )


def drop_uncategorised(df: DataFrame) -> DataFrame:
    """Rows with both ``level1`` and ``level2`` present."""
    return df.where(F.col("level1").isNotNull() & F.col("level2").isNotNull())


def enrich_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Receipt lines with level1/level2, revenue, margin and the promo flag.

    An inner join to the categorised catalogue equals the left join followed
    by dropping lines whose product or levels are missing; written this way
    the null filters reach the catalogue scan.
    """
    joined = lines.select(*LINE_COLUMNS).join(categorised_products(products), "product_id", "inner")
    return joined.select(
        *LINE_COLUMNS,
        "level1",
        "level2",
        line_revenue().alias("revenue"),
        line_margin().alias("margin"),
        promo_flag().alias("is_promo"),
    )


def promo_subcategory_totals(enriched: DataFrame) -> DataFrame:
    """Summed units, revenue and margin per subcategory and promo flag.

    The category, promo and ABC reports only add these up, so they give the
    same from this small table as from the enriched lines.
    """
    return enriched.groupBy("level1", "level2", "is_promo").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("revenue").alias("revenue"),
        money_sum("margin").alias("margin"),
    )


def _position(order_cols, name: str = "position", as_long: bool = False):
    # Only used on small, already aggregated tables (categories,
    # subcategories); row order there is bounded by the catalogue size.
    pos = F.row_number().over(Window.orderBy(*order_cols))
    return (pos if as_long else pos.cast("int")).alias(name)


def sales_by_category(enriched: DataFrame) -> DataFrame:
    """Units per level1, with a best-seller position (ties by level1)."""
    agg = enriched.groupBy("level1").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return agg.select(
        "level1", "total_quantity",
        _position([F.desc("total_quantity"), F.asc("level1")]),
    )


def sales_by_subcategory(enriched: DataFrame) -> DataFrame:
    """Units per (level1, level2), positioned by level1 then best seller."""
    agg = enriched.groupBy("level1", "level2").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    return agg.select(
        "level1", "level2", "total_quantity",
        _position([F.asc("level1"), F.desc("total_quantity"), F.asc("level2")]),
    )


def receipt_totals(enriched: DataFrame) -> DataFrame:
    """Revenue of every receipt over its categorised lines."""
    return enriched.groupBy("order_id").agg(money_sum("revenue").alias("order_sum"))


def filter_day(df: DataFrame, day, ts: str = "accepted_at") -> DataFrame:
    """Rows whose timestamp falls on ``day``, as a half-open range that the
    Parquet scan can use for row-group skipping."""
    return df.where(day_range(ts, day, day))


def average_receipt(lines: DataFrame, products: DataFrame, day) -> DataFrame:
    """Mean receipt value on one day: one row with receipts, revenue and mean.

    The day filter is applied to the receipt lines before the catalogue join,
    so it is pushed into the Parquet scan.
    """
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    enriched = enrich_order_lines(filter_day(lines, day), products)
    totals = receipt_totals(enriched)
    return totals.agg(
        F.count("*").alias("receipts"),
        money_sum("order_sum").alias("revenue"),
    ).select(
        F.lit(day).alias("day"),
        "receipts",
        "revenue",
        ratio("revenue", "receipts").alias("average_receipt"),
    )


def promo_share(enriched: DataFrame, category: str) -> DataFrame:
    """Units and unit share per promo flag inside one level1 (exact match)."""
    agg = filter_category(enriched, category).groupBy("is_promo").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )
    # At most two rows: the window over them is trivial.
    return agg.select("is_promo", "quantity", share_of_total("quantity").alias("share"))


def promo_share_by_category(enriched: DataFrame) -> DataFrame:
    """Units and unit share per (level1, is_promo); shares sum to 1 per level1."""
    agg = enriched.groupBy("level1", "is_promo").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    return agg.select("level1", "is_promo", "quantity", share_of_total("quantity", ["level1"]).alias("share"))


def margin_by_category(enriched: DataFrame) -> DataFrame:
    """Revenue, margin and margin percent (a ratio of sums) per level1."""
    agg = enriched.groupBy("level1").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("margin", zero_when_empty=True).alias("margin_rub"),
    )
    return agg.select("level1", "revenue", "margin_rub", percent("margin_rub", "revenue").alias("margin_pct"))


def abc_base(enriched: DataFrame) -> DataFrame:
    """Units and revenue per (level1, level2): the input of the ABC matrix."""
    return enriched.groupBy("level1", "level2").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("revenue").alias("revenue"),
    )


def loss_making_lines(enriched: DataFrame) -> DataFrame:
    """Lines sold below cost, per category and calendar month: how many, the
    units and revenue involved, and the margin lost (a positive amount)."""
    losses = enriched.where(F.col("margin") < 0)
    return losses.groupBy("level1", F.trunc(F.to_date("accepted_at"), "month").alias("period_start")).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("revenue").alias("revenue"),
        (-F.sum("margin")).cast("decimal(38,2)").alias("margin_lost"),
    )
