"""Retail analysis jobs over ``order_lines`` and ``products``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from vitrina.operators import pareto, retail
from vitrina.session import checkpoint_root, read_table, scratch_path
from vitrina.sources.workbooks import scan_workbooks

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("accepted_at", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("regular_price", T.DecimalType(12, 2)),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("cost_price", T.DecimalType(12, 2)),
    T.StructField("store_id", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("card_id", T.LongType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("level1", T.StringType()),
    T.StructField("level2", T.StringType()),
])

DEFAULT_DAY = _dt.date(2025, 3, 14)
DEFAULT_CATEGORY = "Гигиена"


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return retail.enrich_order_lines(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products"))


def enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines with category, revenue, margin and promo flag."""
    return _enriched(spark, folder)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per category, ranked from best to worst seller."""
    return retail.sales_by_category(_enriched(spark, folder))


def sales_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category and subcategory, best seller first within a category."""
    return retail.sales_by_subcategory(_enriched(spark, folder))


def receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each receipt over its categorised lines."""
    return retail.receipt_totals(_enriched(spark, folder))


def average_receipt(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Mean receipt value on ``day``."""
    return retail.average_receipt(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products"), day)


def promo_share(spark: SparkSession, folder: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Promo versus shelf-price unit share within ``category``."""
    return retail.promo_share(_enriched(spark, folder), category)


def promo_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Promo unit share for every category."""
    return retail.promo_share_by_category(_enriched(spark, folder))


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin and margin percent per category."""
    return retail.margin_by_category(_enriched(spark, folder))


def abc_base(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per subcategory."""
    return retail.abc_base(_enriched(spark, folder))


def abc_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Two-axis ABC matrix of subcategories by units and revenue."""
    return pareto.abc_matrix(retail.abc_base(_enriched(spark, folder)))


def revenue_pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue share of subcategories with their ABC class."""
    return pareto.revenue_pareto_curve(retail.abc_base(_enriched(spark, folder)))


def loss_making_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sold below cost per category and month, with the margin lost."""
    return retail.loss_making_lines(_enriched(spark, folder))


def read_retail_workbooks(spark: SparkSession, lines_path: str, products_path: str):
    """Receipt-line and catalogue tables from two folders of workbooks
    (first sheet each, bound by header name, one task per file)."""
    return (
        scan_workbooks(spark, lines_path, ORDER_LINES_SCHEMA),
        scan_workbooks(spark, products_path, PRODUCTS_SCHEMA),
    )


def retail_analysis_run(spark: SparkSession, folder: str, day=DEFAULT_DAY, category: str = DEFAULT_CATEGORY,
                        target: str | None = None) -> DataFrame:
    """The retail analysis end to end: category and subcategory sales, one
    day's average receipt, promo share in one category, category margin and
    the ABC matrix, each written as a Parquet table under ``target``.

    The lines are added up once per subcategory and promo flag; all reports but
    the average receipt follow from that small table.  Returns a manifest of
    (report, path, rows).
    """
    target = (target or scratch_path(spark, "retail-analysis")).rstrip("/")
    lines = read_table(spark, folder, "order_lines")
    products = read_table(spark, folder, "products")
    checkpoint_root(spark)
    totals = retail.promo_subcategory_totals(retail.enrich_order_lines(lines, products)).checkpoint()
    reports = {
        "sales_by_category": retail.sales_by_category(totals),
        "sales_by_subcategory": retail.sales_by_subcategory(totals),
        "average_receipt": retail.average_receipt(lines, products, day),
        "promo_share": retail.promo_share(totals, category),
        "margin_by_category": retail.margin_by_category(totals),
        "abc_matrix": pareto.abc_matrix(retail.abc_base(totals)),
    }
    rows = []
    for name, df in reports.items():
        path = f"{target}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows long")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views.

ENRICHED_LINES_SQL = """
SELECT l.order_id, l.accepted_at, l.product_id, l.quantity, l.regular_price, l.price,
       l.cost_price, l.store_id, l.payment_type, l.card_id, p.level1, p.level2,
       l.price * l.quantity AS revenue,
       (l.price - l.cost_price) * l.quantity AS margin,
       coalesce(l.price <> l.regular_price, true) AS is_promo
FROM order_lines l
JOIN products p ON l.product_id = p.product_id
WHERE p.level1 IS NOT NULL AND p.level2 IS NOT NULL
"""

_WITH_ENRICHED = "WITH enriched AS (" + ENRICHED_LINES_SQL + ")\n"

SALES_BY_CATEGORY_SQL = _WITH_ENRICHED + """
SELECT level1, total_quantity,
       CAST(row_number() OVER (ORDER BY total_quantity DESC, level1) AS INTEGER) AS position
FROM (SELECT level1, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM enriched GROUP BY level1)
"""

SALES_BY_SUBCATEGORY_SQL = _WITH_ENRICHED + """
SELECT level1, level2, total_quantity,
       CAST(row_number() OVER (ORDER BY level1, total_quantity DESC, level2) AS INTEGER) AS position
FROM (SELECT level1, level2, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM enriched GROUP BY level1, level2)
"""

RECEIPT_TOTALS_SQL = _WITH_ENRICHED + """
SELECT order_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS order_sum FROM enriched GROUP BY order_id
"""

AVERAGE_RECEIPT_SQL = _WITH_ENRICHED + """
, totals AS (
  SELECT order_id, sum(revenue) AS order_sum FROM enriched
  WHERE accepted_at >= TIMESTAMP '2025-03-14' AND accepted_at < TIMESTAMP '2025-03-15'
  GROUP BY order_id)
SELECT DATE '2025-03-14' AS day, CAST(count(*) AS BIGINT) AS receipts,
       CAST(sum(order_sum) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(order_sum) AS DOUBLE) / NULLIF(count(*), 0) AS average_receipt
FROM totals
"""

PROMO_SHARE_SQL = _WITH_ENRICHED + """
, agg AS (SELECT is_promo, CAST(sum(quantity) AS BIGINT) AS quantity FROM enriched
          WHERE level1 = 'Гигиена' GROUP BY is_promo)
SELECT is_promo, quantity, CAST(quantity AS DOUBLE) / NULLIF(sum(quantity) OVER (), 0) AS share FROM agg
"""

PROMO_SHARE_BY_CATEGORY_SQL = _WITH_ENRICHED + """
, agg AS (SELECT level1, is_promo, CAST(sum(quantity) AS BIGINT) AS quantity FROM enriched
          GROUP BY level1, is_promo)
SELECT level1, is_promo, quantity,
       CAST(quantity AS DOUBLE) / NULLIF(sum(quantity) OVER (PARTITION BY level1), 0) AS share
FROM agg
"""

MARGIN_BY_CATEGORY_SQL = _WITH_ENRICHED + """
, agg AS (SELECT level1, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
                 CAST(coalesce(sum(margin), 0) AS DECIMAL(38,2)) AS margin_rub
          FROM enriched GROUP BY level1)
SELECT level1, revenue, margin_rub,
       CAST(margin_rub AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct
FROM agg
"""

ABC_BASE_SQL = _WITH_ENRICHED + """
SELECT level1, level2, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM enriched GROUP BY level1, level2
"""

_ABC_RANKED = "WITH base AS (" + _WITH_ENRICHED + ABC_BASE_SQL[len(_WITH_ENRICHED):] + """),
ranked AS (
  SELECT *,
    sum(quantity) OVER (ORDER BY quantity DESC, level1, level2
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq,
    sum(quantity) OVER () AS tq,
    sum(revenue) OVER (ORDER BY revenue DESC, level1, level2
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cr,
    sum(revenue) OVER () AS tr,
    row_number() OVER (ORDER BY revenue DESC, level1, level2) AS pr
  FROM base)
"""

ABC_MATRIX_SQL = _ABC_RANKED + """
, classed AS (
  SELECT level1, level2, quantity, revenue, pr,
    CASE WHEN tq > 0 AND cq * 100 <= tq * 80 THEN 'A'
         WHEN tq > 0 AND cq * 100 <= tq * 95 THEN 'B' ELSE 'C' END AS abc_quantity,
    CASE WHEN tr > 0 AND cr * 100 <= tr * 80 THEN 'A'
         WHEN tr > 0 AND cr * 100 <= tr * 95 THEN 'B' ELSE 'C' END AS abc_revenue
  FROM ranked)
SELECT level1, level2, quantity, revenue, abc_quantity, abc_revenue,
       abc_quantity || ' ' || abc_revenue AS abc_total, CAST(pr AS INTEGER) AS position
FROM classed
"""

REVENUE_PARETO_CURVE_SQL = _ABC_RANKED + """
SELECT level1, level2, revenue, CAST(pr AS INTEGER) AS position,
       CAST(cr AS DECIMAL(38,2)) AS cum_revenue,
       CAST(cr AS DOUBLE) / NULLIF(CAST(tr AS DOUBLE), 0) AS cum_share,
       CASE WHEN tr > 0 AND cr * 100 <= tr * 80 THEN 'A'
            WHEN tr > 0 AND cr * 100 <= tr * 95 THEN 'B' ELSE 'C' END AS abc
FROM ranked
"""

LOSS_MAKING_LINES_SQL = _WITH_ENRICHED + """
SELECT level1, CAST(date_trunc('month', accepted_at) AS DATE) AS period_start, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(-sum(margin) AS DECIMAL(38,2)) AS margin_lost
FROM enriched WHERE margin < 0 GROUP BY 1, 2
"""
