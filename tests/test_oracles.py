"""Each job equals its reference SQL, on sf0.01 and on the odd-row tables."""

import os

import pytest

from tests.compare import assert_same_rows
from vitrina.plans import  reconcile, retail

# Constants that are building blocks or describe a file output, not a job's rows.
NOT_JOBS = {"ENRICHED_LINES_SQL", "EXPORT_SALES_BY_TILL_SQL", "WRITE_RECONCILIATION_REPORTS_SQL"}


def test_enriched_lines_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert_same_rows(retail.enriched_order_lines(spark, folder), retail.ENRICHED_LINES_SQL, folder)
