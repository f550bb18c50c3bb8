"""Loyalty jobs over ``order_lines``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import loyalty, offers
from vitrina.session import read_table

DEFAULT_AS_OF = _dt.date(2025, 12, 31)


def _lines(spark, folder):
    return read_table(spark, folder, "order_lines")


def loyalty_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus ledger: points earned and spent per member receipt."""
    return loyalty.loyalty_ledger(_lines(spark, folder))


def bonus_accrual_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned per month with a running total."""
    return loyalty.bonus_accrual_trend(loyalty.loyalty_ledger(_lines(spark, folder)))


def bonus_redemption_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Points spent per month, spent-to-earned ratio and outstanding balance."""
    return loyalty.bonus_redemption_trend(loyalty.loyalty_ledger(_lines(spark, folder)))


def card_bonus_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned, spent and remaining per card."""
    return loyalty.card_bonus_balances(loyalty.loyalty_ledger(_lines(spark, folder)))


def cardholder_activity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Receipts, spend, first/last purchase and activity flag per card."""
    return loyalty.cardholder_activity(_lines(spark, folder), as_of, days)


def customer_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM tercile scores per card with exact cut points."""
    return loyalty.customer_segments(_lines(spark, folder), as_of)


def approx_customer_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM tercile scores per card with sketch-based cut points."""
    return loyalty.customer_segments(_lines(spark, folder), as_of, approximate=True)


def member_receipt_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt count, mean value and mean units for members and others."""
    return loyalty.member_receipt_comparison(_lines(spark, folder))


def membership_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of membership with receipt value."""
    return loyalty.membership_correlation(_lines(spark, folder))


def card_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active cards, receipts and revenue of each monthly cohort of cards."""
    return loyalty.card_retention(_lines(spark, folder))


def cardholder_kmeans_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """k-means segments of cards on standardised recency, frequency and spend."""
    return loyalty.cardholder_kmeans_segments(_lines(spark, folder), as_of, k)


def personal_offers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Products to offer each card, by what sells together with its purchases."""
    return offers.personal_offers(_lines(spark, folder), k)


def product_demand_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, weeks: int = 4) -> DataFrame:
    """Expected units per store, product and coming week."""
    return offers.forecast_demand(_lines(spark, folder), as_of, weeks)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LOYALTY_LEDGER_SQL = """
WITH e AS (SELECT card_id, order_id, min(accepted_at) AS ts, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS value
           FROM order_lines WHERE card_id IS NOT NULL GROUP BY 1, 2)
SELECT card_id, order_id, ts, value,
       CAST(round(value * 0.05, 2) AS DECIMAL(38,2)) AS earned,
       CAST(CASE WHEN order_id % 4 = 0 THEN round(value * 0.10, 2) ELSE 0 END AS DECIMAL(38,2)) AS spent
FROM e
"""

_LEDGER = "WITH ledger AS (" + LOYALTY_LEDGER_SQL + ")"

_MONTHLY = _LEDGER + """
, m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS period_start, count(*) AS entries,
               sum(earned) AS earned, sum(spent) AS spent FROM ledger GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH)) AS DATE) AS period_start FROM m),
f AS (SELECT c.period_start, CAST(coalesce(entries, 0) AS BIGINT) AS entries,
             CAST(coalesce(earned, 0) AS DECIMAL(38,2)) AS earned, CAST(coalesce(spent, 0) AS DECIMAL(38,2)) AS spent
      FROM cal c LEFT JOIN m USING (period_start))
"""

BONUS_ACCRUAL_TREND_SQL = _MONTHLY + """
SELECT period_start, entries, earned,
       CAST(sum(earned) OVER (ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_earned
FROM f
"""

BONUS_REDEMPTION_TREND_SQL = _MONTHLY + """
SELECT period_start, spent, earned,
       CAST(spent AS DOUBLE) / NULLIF(CAST(earned AS DOUBLE), 0) AS spent_to_earned,
       CAST(sum(earned - spent) OVER (ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS outstanding
FROM f
"""

CARD_BONUS_BALANCES_SQL = _LEDGER + """
SELECT card_id, CAST(count(*) AS BIGINT) AS entries, CAST(sum(earned) AS DECIMAL(38,2)) AS earned,
       CAST(sum(spent) AS DECIMAL(38,2)) AS spent, CAST(sum(earned) - sum(spent) AS DECIMAL(38,2)) AS balance,
       max(ts) AS last_activity
FROM ledger GROUP BY card_id
"""

CARDHOLDER_ACTIVITY_SQL = """
WITH c AS (
  SELECT card_id, CAST(count(DISTINCT order_id) AS BIGINT) AS receipts,
         CAST(sum(price * quantity) AS DECIMAL(38,2)) AS spend,
         min(CAST(accepted_at AS DATE)) AS first_purchase, max(CAST(accepted_at AS DATE)) AS last_purchase
  FROM order_lines WHERE card_id IS NOT NULL AND CAST(accepted_at AS DATE) <= DATE '2025-12-31' GROUP BY 1)
SELECT card_id, receipts, spend, first_purchase, last_purchase,
       CAST(DATE '2025-12-31' - last_purchase AS INTEGER) AS days_since_last,
       last_purchase >= DATE '2025-12-31' - INTERVAL 90 DAY AS is_active
FROM c
"""

# Exact terciles with linear interpolation, written with explicit ranks so
# the interpolation position (n - 1) * q is computed exactly.
CUSTOMER_SEGMENTS_SQL = """
WITH rfm AS (
  SELECT card_id, CAST(DATE '2025-12-31' - max(CAST(accepted_at AS DATE)) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(price * quantity) AS DECIMAL(38,2)) AS monetary
  FROM order_lines WHERE card_id IS NOT NULL AND CAST(accepted_at AS DATE) <= DATE '2025-12-31' GROUP BY 1),
n AS (SELECT count(*) AS n FROM rfm),
pos AS (SELECT q, (n - 1) * q // 3 AS lo, ((n - 1) * q) % 3 AS rem FROM n, (VALUES (1), (2)) t(q)),
vals AS (
  SELECT 'r' AS m, CAST(recency_days AS DOUBLE) AS v, row_number() OVER (ORDER BY recency_days) - 1 AS i FROM rfm
  UNION ALL SELECT 'f', CAST(frequency AS DOUBLE), row_number() OVER (ORDER BY frequency) - 1 FROM rfm
  UNION ALL SELECT 'm', CAST(monetary AS DOUBLE), row_number() OVER (ORDER BY monetary) - 1 FROM rfm),
cuts AS (
  SELECT m, q, max(CASE WHEN i = lo THEN v END)
               + (rem / 3.0) * (max(CASE WHEN i = lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END THEN v END)
                                - max(CASE WHEN i = lo THEN v END)) AS c
  FROM vals, pos GROUP BY m, q, lo, rem),
c AS (SELECT m, max(CASE WHEN q = 1 THEN c END) AS c1, max(CASE WHEN q = 2 THEN c END) AS c2 FROM cuts GROUP BY m),
s AS (
  SELECT rfm.*,
    CASE WHEN recency_days <= r.c1 THEN 3 WHEN recency_days <= r.c2 THEN 2 ELSE 1 END AS recency_score,
    CASE WHEN frequency <= f.c1 THEN 1 WHEN frequency <= f.c2 THEN 2 ELSE 3 END AS frequency_score,
    CASE WHEN CAST(monetary AS DOUBLE) <= mm.c1 THEN 1 WHEN CAST(monetary AS DOUBLE) <= mm.c2 THEN 2 ELSE 3 END AS monetary_score
  FROM rfm, (SELECT * FROM c WHERE m = 'r') r, (SELECT * FROM c WHERE m = 'f') f, (SELECT * FROM c WHERE m = 'm') mm)
SELECT card_id, recency_days, frequency, monetary,
       CAST(recency_score AS INTEGER) AS recency_score, CAST(frequency_score AS INTEGER) AS frequency_score,
       CAST(monetary_score AS INTEGER) AS monetary_score,
       CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS segment
FROM s
"""

MEMBER_RECEIPT_COMPARISON_SQL = """
WITH r AS (SELECT order_id, sum(price * quantity) AS value, sum(quantity) AS units,
                  bool_or(card_id IS NOT NULL) AS is_member FROM order_lines GROUP BY 1)
SELECT is_member, CAST(count(*) AS BIGINT) AS receipts, avg(CAST(value AS DOUBLE)) AS avg_value,
       avg(CAST(units AS DOUBLE)) AS avg_units
FROM r GROUP BY is_member
"""

MEMBERSHIP_CORRELATION_SQL = """
WITH r AS (SELECT order_id, CAST(sum(price * quantity) AS DOUBLE) AS y,
                  CASE WHEN bool_or(card_id IS NOT NULL) THEN 1.0 ELSE 0.0 END AS x FROM order_lines GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS receipts,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM r
"""

CARD_RETENTION_SQL = """
WITH bought AS (SELECT card_id, order_id, CAST(date_trunc('month', accepted_at) AS DATE) AS month, price * quantity AS revenue
                FROM order_lines WHERE card_id IS NOT NULL),
first AS (SELECT card_id, min(month) AS cohort_month FROM bought GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS cards FROM first GROUP BY 1),
months AS (SELECT cohort_month, cards, CAST(unnest(generate_series(
             cohort_month, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month FROM cohorts),
active AS (SELECT cohort_month, month, count(DISTINCT card_id) AS active_cards, count(DISTINCT order_id) AS receipts,
                  sum(revenue) AS revenue FROM bought JOIN first USING (card_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cards,
       coalesce(active_cards, 0) AS active_cards, CAST(coalesce(active_cards, 0) AS DOUBLE) / cards AS retention,
       coalesce(receipts, 0) AS receipts, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / receipts AS average_receipt
FROM months LEFT JOIN active USING (cohort_month, month)
"""

PERSONAL_OFFERS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
together AS (SELECT a.product_id, b.product_id AS partner, count(*) AS receipts
             FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
bought AS (SELECT DISTINCT card_id, product_id FROM order_lines WHERE card_id IS NOT NULL),
scores AS (SELECT card_id, partner AS product_id, CAST(sum(receipts) AS BIGINT) AS score
           FROM bought JOIN together USING (product_id) GROUP BY 1, 2),
ranked AS (SELECT card_id, CAST(row_number() OVER (PARTITION BY card_id ORDER BY score DESC, product_id) AS INTEGER) AS offer_rank,
                  product_id, score
           FROM scores ANTI JOIN bought USING (card_id, product_id))
SELECT * FROM ranked WHERE offer_rank <= 5
"""
