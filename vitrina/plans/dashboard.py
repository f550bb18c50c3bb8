"""Dashboard jobs over ``order_lines`` (and ``products`` where categories matter)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.dates import as_date, day_range
from vitrina.operators import dashboard, pareto, retail
from vitrina.session import read_table
from vitrina.sinks.tables import write_date_partitions

DEFAULT_AS_OF = _dt.date(2025, 12, 31)
DEFAULT_EDGES = (0, 100, 300, 1000, 3000)


def _lines(spark, folder):
    return read_table(spark, folder, "order_lines")


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin % and receipts per store and for the chain."""
    return dashboard.kpi_overview(_lines(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and receipts with change on the previous month."""
    return dashboard.sales_trend(_lines(spark, folder))


def store_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k stores by revenue, ties sharing a rank."""
    return dashboard.store_ranking(_lines(spark, folder), k)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, revenue and revenue share per payment type."""
    return dashboard.payment_mix(_lines(spark, folder))


def product_abc(spark: SparkSession, folder: str) -> DataFrame:
    """ABC class of every product by revenue across the assortment."""
    return pareto.product_abc(dashboard.product_revenue(_lines(spark, folder)))


def price_segments(spark: SparkSession, folder: str, edges=DEFAULT_EDGES) -> DataFrame:
    """Products, units and revenue per band of mean selling price."""
    return dashboard.price_segments(_lines(spark, folder), edges)


def product_liquidity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units per day, selling days and days since last sale per product."""
    return dashboard.product_liquidity(_lines(spark, folder), as_of)


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, margin % and margin rank within the category per product."""
    enriched = retail.enrich_order_lines(_lines(spark, folder), read_table(spark, folder, "products"))
    return dashboard.product_profitability(enriched)


def assortment_review(spark: SparkSession, folder: str) -> DataFrame:
    """Class-C subcategories with a below-average margin percent."""
    enriched = retail.enrich_order_lines(_lines(spark, folder), read_table(spark, folder, "products"))
    return dashboard.assortment_review(enriched)


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-store fact table of receipts, units, revenue and margin."""
    return dashboard.store_daily_sales(_lines(spark, folder))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, units and revenue per weekday and hour."""
    return dashboard.hourly_sales_profile(_lines(spark, folder))


def write_store_daily_sales(spark: SparkSession, folder: str, target: str,
                            start=None, end=None) -> DataFrame:
    """Write the daily store fact partitioned by ``sale_date``.

    With ``start``/``end`` only that date range is recomputed (the range is
    pushed into the receipt-line scan) and only those ``sale_date``
    partitions are replaced; other dates stay as they are.
    """
    lines = _lines(spark, folder).where(
        day_range("accepted_at", as_date(start), as_date(end))
    )
    fact = dashboard.store_daily_sales(lines)
    write_date_partitions(fact, target, "sale_date")
    return spark.read.parquet(target)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

KPI_OVERVIEW_SQL = """
WITH l AS (SELECT store_id, order_id, price * quantity AS revenue,
                  (price - cost_price) * quantity AS margin FROM order_lines),
g AS (
  SELECT store_id, false AS is_total, sum(revenue) AS revenue, coalesce(sum(margin), 0) AS margin,
         count(DISTINCT order_id) AS receipts FROM l GROUP BY store_id
  UNION ALL
  SELECT NULL, true, sum(revenue), coalesce(sum(margin), 0), count(DISTINCT order_id) FROM l)
SELECT CAST(store_id AS BIGINT) AS store_id, is_total, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(margin AS DECIMAL(38,2)) AS margin_rub,
       CAST(margin AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct,
       CAST(receipts AS BIGINT) AS receipts
FROM g
"""

SALES_TREND_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', accepted_at) AS DATE) AS period_start,
         sum(price * quantity) AS revenue, count(DISTINCT order_id) AS receipts
  FROM order_lines GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH)) AS DATE) AS period_start
  FROM m),
f AS (
  SELECT c.period_start, CAST(coalesce(m.revenue, 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(m.receipts, 0) AS BIGINT) AS receipts
  FROM cal c LEFT JOIN m USING (period_start)),
p AS (SELECT *, lag(revenue) OVER (ORDER BY period_start) AS prev_revenue FROM f)
SELECT period_start, revenue, receipts, prev_revenue,
       (CAST(revenue AS DOUBLE) - CAST(prev_revenue AS DOUBLE)) / NULLIF(CAST(prev_revenue AS DOUBLE), 0) * 100 AS change_pct
FROM p
"""

STORE_RANKING_SQL = """
WITH s AS (SELECT store_id, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue,
                  CAST(count(DISTINCT order_id) AS BIGINT) AS receipts FROM order_lines GROUP BY store_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM s)
SELECT store_id, revenue, receipts, rank FROM r WHERE rank <= 10
"""

PAYMENT_MIX_SQL = """
WITH p AS (SELECT lower(trim(payment_type)) AS payment_type, CAST(count(DISTINCT order_id) AS BIGINT) AS receipts,
                  CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue FROM order_lines GROUP BY 1)
SELECT payment_type, receipts, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM p
"""

PRODUCT_ABC_SQL = """
WITH p AS (SELECT product_id, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue FROM order_lines GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS position,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total FROM p)
SELECT product_id, revenue, CAST(position AS BIGINT) AS position, CAST(cum AS DECIMAL(38,2)) AS cum_revenue,
       CAST(cum AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cum_share,
       CASE WHEN total > 0 AND cum * 100 <= total * 80 THEN 'A'
            WHEN total > 0 AND cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc
FROM r
"""

PRICE_SEGMENTS_SQL = """
WITH p AS (SELECT product_id, sum(quantity) AS units, sum(price * quantity) AS revenue FROM order_lines GROUP BY 1),
b AS (SELECT units, revenue,
        CASE WHEN units <= 0 THEN NULL
             WHEN revenue >= 3000 * units THEN 3000
             WHEN revenue >= 1000 * units THEN 1000
             WHEN revenue >= 300 * units THEN 300
             WHEN revenue >= 100 * units THEN 100
             WHEN revenue >= 0 * units THEN 0 END AS band_low FROM p)
SELECT CAST(band_low AS DECIMAL(12,2)) AS band_low, CAST(count(*) AS BIGINT) AS products,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM b WHERE band_low IS NOT NULL GROUP BY band_low
"""

PRODUCT_LIQUIDITY_SQL = """
WITH p AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
         min(CAST(accepted_at AS DATE)) AS first_sale, max(CAST(accepted_at AS DATE)) AS last_sale,
         CAST(count(DISTINCT CAST(accepted_at AS DATE)) AS BIGINT) AS selling_days
  FROM order_lines WHERE CAST(accepted_at AS DATE) <= DATE '2025-12-31' GROUP BY 1)
SELECT product_id, units, first_sale, last_sale, selling_days,
       CAST(DATE '2025-12-31' - first_sale + 1 AS INTEGER) AS days_listed,
       CAST(units AS DOUBLE) / (DATE '2025-12-31' - first_sale + 1) AS units_per_day,
       CAST(DATE '2025-12-31' - last_sale AS INTEGER) AS days_since_last
FROM p
"""

_ENRICHED = """
WITH enriched AS (
  SELECT l.*, p.level1, p.level2, l.price * l.quantity AS revenue,
         (l.price - l.cost_price) * l.quantity AS margin
  FROM order_lines l JOIN products p ON l.product_id = p.product_id
  WHERE p.level1 IS NOT NULL AND p.level2 IS NOT NULL)
"""

PRODUCT_PROFITABILITY_SQL = _ENRICHED + """
, a AS (SELECT level1, product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
               CAST(coalesce(sum(margin), 0) AS DECIMAL(38,2)) AS margin_rub FROM enriched GROUP BY 1, 2)
SELECT level1, product_id, revenue, margin_rub,
       CAST(margin_rub AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct,
       CAST(dense_rank() OVER (PARTITION BY level1 ORDER BY margin_rub DESC) AS INTEGER) AS margin_rank
FROM a
"""

ASSORTMENT_REVIEW_SQL = _ENRICHED + """
, a AS (SELECT level1, level2, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
               coalesce(sum(margin), 0) AS margin FROM enriched GROUP BY 1, 2),
r AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, level1, level2
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total, sum(margin) OVER () AS total_margin FROM a),
c AS (SELECT level1, level2, revenue,
             CAST(margin AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct,
             CAST(total_margin AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 AS overall_margin_pct,
             CASE WHEN total > 0 AND cum * 100 <= total * 80 THEN 'A'
                  WHEN total > 0 AND cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc FROM r)
SELECT level1, level2, revenue, margin_pct, overall_margin_pct FROM c
WHERE abc = 'C' AND margin_pct < overall_margin_pct
"""

STORE_DAILY_SALES_SQL = """
SELECT store_id, CAST(accepted_at AS DATE) AS sale_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS receipts,
       CAST(count(DISTINCT CASE WHEN card_id IS NOT NULL THEN order_id END) AS BIGINT) AS member_receipts,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum((price - cost_price) * quantity), 0) AS DECIMAL(38,2)) AS margin_rub
FROM order_lines GROUP BY 1, 2
"""

HOURLY_SALES_PROFILE_SQL = """
WITH r AS (SELECT order_id, min(accepted_at) AS first_at, sum(quantity) AS units, sum(price * quantity) AS revenue
           FROM order_lines GROUP BY order_id)
SELECT CAST(isodow(first_at) AS INTEGER) AS weekday, CAST(hour(first_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM r GROUP BY 1, 2
"""
