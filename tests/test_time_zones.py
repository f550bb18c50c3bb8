"""Results do not depend on the session time zone."""

import datetime as dt
import os
import uuid

import pytest

from tests.compare import assert_same_rows
from vitrina.plans import attempts, dashboard, loyalty, retail

CASES = [
    (retail.average_receipt, retail.AVERAGE_RECEIPT_SQL),
    (dashboard.product_liquidity, dashboard.PRODUCT_LIQUIDITY_SQL),
    (dashboard.sales_trend, dashboard.SALES_TREND_SQL),
    (dashboard.store_daily_sales, dashboard.STORE_DAILY_SALES_SQL),
    (loyalty.cardholder_activity, loyalty.CARDHOLDER_ACTIVITY_SQL),
    (loyalty.customer_segments, loyalty.CUSTOMER_SEGMENTS_SQL),
    (attempts.daily_attempt_report, attempts.DAILY_ATTEMPT_REPORT_SQL),
    (attempts.attempt_load_audit, attempts.ATTEMPT_LOAD_AUDIT_SQL),
]


@pytest.fixture
def tokyo(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_in_another_zone(tokyo, sf01, job, sql):
    assert_same_rows(job(tokyo, sf01), sql, sf01)
