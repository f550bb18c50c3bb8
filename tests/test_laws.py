"""Laws the jobs must keep, checked on the sf0.01 and odd-row tables."""

import os

import pytest
from pyspark.sql import functions as F
from vitrina.plans import reconcile, retail

SCALES = ["sf0.01", "odd"]


def _folder(data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    return folder


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_keeps_every_delivery_line(spark, data_root, scale):
    folder = _folder(data_root, scale)
    deliveries = spark.read.parquet(f"{folder}/deliveries.parquet")
    rec = reconcile.reconcile_invoices(spark, folder)
    assert rec.count() == deliveries.count()
    assert rec.select("source_file", "line_no").exceptAll(deliveries.select("source_file", "line_no")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_shares_sum_to_one(spark, data_root, scale):
    folder = _folder(data_root, scale)
    for row in retail.promo_share_by_category(spark, folder).groupBy("level1").agg(F.sum("share").alias("s")).collect():
        assert abs(row.s - 1.0) < 1e-9
    total = retail.promo_share(spark, folder).agg(F.sum("share")).collect()[0][0]
    assert abs(total - 1.0) < 1e-9
    pareto = retail.revenue_pareto_curve(spark, folder).orderBy(F.desc("position")).first()
    assert abs(pareto.cum_share - 1.0) < 1e-9
