"""Queries without reference SQL, checked against brute force or bounds."""

import ast
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from vitrina.functions.passback import PASSBACK_FIELDS
from vitrina.plans import attempts, loyalty, retail


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_passback_matches_python_literal_parser(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = attempts.flatten_passback(spark, folder).collect()
    texts = {r.passback_params for r in spark.read.parquet(f"{folder}/attempts_raw.parquet").select("passback_params").distinct().collect()}
    assert {r.passback_params for r in got} == texts
    for r in got:
        try:
            value = ast.literal_eval(r.passback_params) if r.passback_params else {}
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            value = {}
        if not isinstance(value, dict):
            value = {}
        expected = tuple(value.get(k) if isinstance(value.get(k), str) else None for k in PASSBACK_FIELDS)
        assert tuple(r[k] for k in PASSBACK_FIELDS) == expected, r.passback_params


def test_load_attempts_plus_rejects_equal_distinct_records(spark, data_root):
    folder = os.path.join(data_root, "odd")
    loaded = attempts.load_attempts(spark, folder).count()
    rejected = attempts.validate_attempts(spark, folder).count()
    _, rows = duckdb_rows(
        "SELECT count(*) FROM (SELECT DISTINCT lti_user_id, passback_params, is_correct, attempt_type, created_at FROM attempts_raw)",
        folder, ["attempts_raw"])
    assert loaded + rejected == rows[0][0]


def test_approx_daily_unique_users_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.date: r for r in attempts.daily_attempt_report(spark, folder).collect()}
    approx = attempts.approx_daily_unique_users(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.date]
        assert (r.total_attempts, r.successful_attempts) == (e.total_attempts, e.successful_attempts)
        assert abs(r.unique_users_approx - e.unique_users) <= math.ceil(0.05 * e.unique_users)


def test_approx_customer_segments_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.card_id: r for r in loyalty.customer_segments(spark, folder).collect()}
    approx = loyalty.approx_customer_segments(spark, folder).collect()
    assert {r.card_id for r in approx} == set(exact)
    differ = 0
    for r in approx:
        e = exact[r.card_id]
        assert (r.recency_days, r.frequency, r.monetary) == (e.recency_days, e.frequency, e.monetary)
        assert 1 <= r.frequency_score <= 3 and 1 <= r.recency_score <= 3 and 1 <= r.monetary_score <= 3
        differ += r.segment != e.segment
    assert differ <= 0.05 * len(approx) + 3


def test_kmeans_assigns_nearest_centre(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = loyalty.cardholder_kmeans_segments(spark, folder, k=4).collect()
    x = np.array([[r.recency_days, r.frequency, float(r.monetary)] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    seg = np.array([r.segment for r in rows])
    assert set(seg) <= {0, 1, 2, 3}
    centres = np.array([z[seg == k].mean(axis=0) for k in sorted(set(seg))])
    labels = sorted(set(seg))
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = np.array(labels)[d.argmin(axis=1)]
    # Lloyd's algorithm has converged when each card sits with its nearest centroid.
    assert (nearest == seg).mean() > 0.98


def test_retail_run_writes_what_each_report_returns(spark, sf01):
    manifest = {r.report: r for r in retail.retail_analysis_run(spark, sf01).collect()}
    assert set(manifest) == {"sales_by_category", "sales_by_subcategory", "average_receipt", "promo_share",
                             "margin_by_category", "abc_matrix"}
    for name, entry in manifest.items():
        written, direct = spark.read.parquet(entry.path), getattr(retail, name)(spark, sf01)
        assert written.columns == direct.columns
        assert sorted(map(repr, written.collect())) == sorted(map(repr, direct.collect())), name
        assert entry.rows == written.count()
