"""Store, period, payment, price-band, liquidity and profitability views.

These are the dashboard analyses of the retail chain.  Only their names come
from the dashboard description; the formulas are this library's own and are
stated in each docstring.  All of them read raw receipt lines (repeats kept)
and aggregate with Spark's partial/final aggregation; windows only run over
already aggregated rows whose count is bounded by stores, months or the
catalogue.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import as_date, day_range
from vitrina.functions.money import line_margin, line_revenue, money_sum, percent, ratio
from vitrina.operators.pareto import abc_class, running_total_single
from vitrina.operators.periods import fill_periods
from vitrina.operators.shaping import share_of_total



def on_or_before(df: DataFrame, as_of, ts: str = "accepted_at") -> DataFrame:
    """Rows whose date is on or before ``as_of``, as a pushable range."""
    return df.where(day_range(ts, None, as_date(as_of)))


def kpi_overview(lines: DataFrame) -> DataFrame:
    """Revenue, margin, margin % and distinct receipts per store plus a chain row.

    A ``rollup`` computes both levels in one pass; the chain row counts
    receipts distinct over the chain.  Spark rewrites the distinct count into
    an aggregation keyed by (store, level, receipt) that combines map-side,
    so one very large store is spread over its receipts.
    """
    base = lines.select(
        "store_id", "order_id", line_revenue().alias("revenue"), line_margin().alias("margin")
    )
    agg = base.rollup("store_id").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("margin", zero_when_empty=True).alias("margin_rub"),
        F.count_distinct("order_id").alias("receipts"),
        F.grouping_id().alias("_gid"),
    )
    return agg.select(
        "store_id",
        (F.col("_gid") == 1).alias("is_total"),
        "revenue",
        "margin_rub",
        percent("margin_rub", "revenue").alias("margin_pct"),
        "receipts",
    )


def sales_trend(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and receipts per calendar period, gaps as zero, change on the
    previous period (null for the first period or a zero previous revenue)."""
    per = lines.select(
        F.trunc(F.to_date("accepted_at"), grain).alias("period_start") if grain != "day"
        else F.to_date("accepted_at").alias("period_start"),
        "order_id",
        line_revenue().alias("revenue"),
    )
    agg = per.groupBy("period_start").agg(
        money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("receipts")
    )
    filled = fill_periods(agg, "period_start", ["revenue", "receipts"], grain)
    # One row per period: bounded by the calendar length.
    prev = F.lag("revenue").over(Window.orderBy("period_start"))
    out = filled.select("period_start", "revenue", "receipts", prev.alias("prev_revenue"))
    return out.select(
        "*",
        (ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")) * 100.0).alias("change_pct"),
    )


def store_ranking(lines: DataFrame, k: int = 10) -> DataFrame:
    """Stores by revenue; ``rank`` = 1 + stores with strictly higher revenue.

    Rows with rank <= k are kept, so boundary ties can return more than k.
    """
    agg = lines.groupBy("store_id").agg(
        money_sum(line_revenue()).alias("revenue"), F.count_distinct("order_id").alias("receipts")
    )
    ranked = agg.select("*", F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def normalise_payment_type(c="payment_type"):
    """Lower-case a payment type without the white space around it; null stays null."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s++|\s++$", ""))


def payment_mix(lines: DataFrame) -> DataFrame:
    """Receipts, revenue and revenue share per normalised payment type."""
    agg = lines.groupBy(normalise_payment_type().alias("payment_type")).agg(
        F.count_distinct("order_id").alias("receipts"),
        money_sum(line_revenue()).alias("revenue"),
    )
    return agg.select("payment_type", "receipts", "revenue", share_of_total("revenue").alias("revenue_share"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Units and revenue per product over all lines (no catalogue join)."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), money_sum(line_revenue()).alias("revenue")
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per product over all lines, the input of product ABC."""
    return lines.groupBy("product_id").agg(money_sum(line_revenue()).alias("revenue"))


def price_segments(lines: DataFrame, edges: Sequence = (0, 100, 300, 1000, 3000)) -> DataFrame:
    """Products, units and revenue per half-open band of mean unit price.

    A product's mean price is revenue / units; it is compared with the edges
    exactly as ``revenue >= edge * units``, so no division rounds a product
    into the wrong band.  Products below the first edge are not counted.
    """
    edges = sorted(edges)
    per = product_totals(lines)
    band = F.lit(None).cast("decimal(12,2)")
    for e in edges:  # ascending: later (higher) edges override
        band = F.when(
            (F.col("units") > 0) & (F.col("revenue") >= F.lit(e).cast("decimal(12,2)") * F.col("units")),
            F.lit(e).cast("decimal(12,2)"),
        ).otherwise(band)
    banded = per.select(band.alias("band_low"), "units", "revenue").where(F.col("band_low").isNotNull())
    return banded.groupBy("band_low").agg(
        F.count("*").alias("products"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("revenue").alias("revenue"),
    )


def product_liquidity(lines: DataFrame, as_of) -> DataFrame:
    """Sales velocity per product up to ``as_of`` (a proxy: no stock data).

    ``days_listed`` counts both ends, so it is at least 1.
    """
    as_of = as_date(as_of)
    d = F.to_date("accepted_at")
    agg = on_or_before(lines, as_of).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.min(d).alias("first_sale"),
        F.max(d).alias("last_sale"),
        F.count_distinct(d).alias("selling_days"),
    )
    listed = (F.datediff(F.lit(as_of), F.col("first_sale")) + 1).cast("int")
    return agg.select(
        "product_id", "units", "first_sale", "last_sale", "selling_days",
        listed.alias("days_listed"),
        ratio(F.col("units"), listed).alias("units_per_day"),
        F.datediff(F.lit(as_of), F.col("last_sale")).cast("int").alias("days_since_last"),
    )


def product_profitability(enriched: DataFrame) -> DataFrame:
    """Margin, margin % and dense margin rank of each product in its category."""
    agg = enriched.groupBy("level1", "product_id").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("margin", zero_when_empty=True).alias("margin_rub"),
    )
    rank = F.dense_rank().over(Window.partitionBy("level1").orderBy(F.desc("margin_rub")))
    return agg.select(
        "level1", "product_id", "revenue", "margin_rub",
        percent("margin_rub", "revenue").alias("margin_pct"),
        rank.cast("int").alias("margin_rank"),
    )


def assortment_review(enriched: DataFrame, a_percent=80, b_percent=95) -> DataFrame:
    """Revenue-class C subcategories whose margin % is below the overall one."""
    agg = enriched.groupBy("level1", "level2").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("margin", zero_when_empty=True).alias("margin"),
    )
    ranked = running_total_single(agg, "revenue", ["level1", "level2"], cum="_cum", total="_total", position="_pos")
    with_totals = ranked.select(
        "*",
        F.sum("margin").over(Window.partitionBy()).alias("_total_margin"),
    )
    out = with_totals.select(
        "level1", "level2", "revenue",
        percent("margin", "revenue").alias("margin_pct"),
        percent("_total_margin", "_total").alias("overall_margin_pct"),
        abc_class(F.col("_cum"), F.col("_total"), a_percent, b_percent).alias("_abc"),
    )
    return out.where((F.col("_abc") == "C") & (F.col("margin_pct") < F.col("overall_margin_pct"))).drop("_abc")


def store_daily_sales(lines: DataFrame) -> DataFrame:
    """Daily fact per store: receipts, member receipts, units, revenue, margin.

    Lines are first combined per (store, day, receipt) -- a partial
    aggregation that also decides membership -- and then per (store, day), so
    distinct receipt counts need no expansion of the input rows.
    """
    per_receipt = lines.groupBy(
        "store_id", F.to_date("accepted_at").alias("sale_date"), "order_id"
    ).agg(
        F.max(F.col("card_id").isNotNull()).alias("_member"),
        F.sum("quantity").alias("_units"),
        F.sum(line_revenue()).alias("_revenue"),
        F.sum(line_margin()).alias("_margin"),
    )
    return per_receipt.groupBy("store_id", "sale_date").agg(
        F.count("*").alias("receipts"),
        F.count_if("_member").alias("member_receipts"),
        F.sum("_units").cast("bigint").alias("units"),
        money_sum("_revenue").alias("revenue"),
        money_sum("_margin", zero_when_empty=True).alias("margin_rub"),
    )


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Receipts, units and revenue per ISO weekday (1 = Monday) and hour of
    the day, over all receipt lines; a receipt counts in the hour of its
    first line."""
    per_receipt = lines.groupBy("order_id").agg(
        F.min("accepted_at").alias("_at"),
        F.sum("quantity").alias("_units"),
        F.sum(line_revenue()).alias("_revenue"),
    )
    weekday = ((F.dayofweek("_at") + 5) % 7 + 1).alias("weekday")
    return per_receipt.groupBy(weekday, F.hour("_at").alias("hour")).agg(
        F.count("*").alias("receipts"),
        F.sum("_units").cast("bigint").alias("units"),
        money_sum("_revenue").alias("revenue"),
    )
