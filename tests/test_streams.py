"""Streams on small arrivals, with a stop and restart between deliveries."""

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

from vitrina.plans.attempts import (
    read_audit, read_loaded, read_quarantine, read_report, run_attempt_load)
from vitrina.sinks.senders import publish_json_rows
from vitrina.streaming.store_sales import stream_store_daily_sales

HEADER = "doc_id,item,category,amount,price,discount,sale_date"


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_a_corrected_slice_replaces_all_it_had(spark, scratch):
    root = os.path.join(scratch, f"slice-{uuid.uuid4().hex[:8]}")
    # Made-up grader records.
    targets = [f"{root}/{name}" for name in ("attempts", "rejects", "report", "audit")]
    fetched = dt.datetime(2025, 1, 3)
    load = lambda slice_id, *rows: run_attempt_load(spark, spark.createDataFrame(list(rows), RAW), slice_id, *targets)
    load(1, ("u1", None, "1", "run", "2025-01-01 10:00:00", fetched), (None, None, "1", "run", "2025-01-01", fetched))
    load(2, ("u2", None, "1", "run", "2025-01-02 10:00:00", fetched))
    load(1, ("u1", None, "1", "run", "2025-01-02 11:00:00", fetched))
    assert sorted(r.user_id for r in read_loaded(spark, targets[0]).collect()) == ["u1", "u2"]
    assert read_quarantine(spark, targets[1]).count() == 0
    assert [(str(r.date), r.total_attempts) for r in read_report(spark, targets[2]).collect()] == [("2025-01-02", 2)]
    assert {(r.slice_id, r.received) for r in read_audit(spark, targets[3]).collect()} == {(1, 1), (2, 1)}


RAW = "lti_user_id string, passback_params string, is_correct string, attempt_type string, created_at string, fetched_at timestamp_ntz"


def test_slices_in_any_order_give_one_result(spark, scratch):
    # Made-up grader records: two slices share one, and a later version of a slice lacks it.
    shared = ("u1", None, "1", "run", "2025-01-01 10:00:00")
    slices = {1: [(*shared, dt.datetime(2025, 1, 2)), (*shared, dt.datetime(2025, 1, 2)), (None, None, "1", "run", "", dt.datetime(2025, 1, 2))],
              2: [(*shared, dt.datetime(2025, 1, 3)), ("u2", None, "0", "run", "2025-01-01 11:00:00", dt.datetime(2025, 1, 3)),
                  (None, None, "1", "run", "", dt.datetime(2025, 1, 3))]}
    found = []
    for order in ((1, 2), (2, 1), (2, 1, 2)):
        root = os.path.join(scratch, f"order-{uuid.uuid4().hex[:8]}")
        targets = [f"{root}/{name}" for name in ("attempts", "rejects", "report", "audit")]
        for slice_id in order:
            run_attempt_load(spark, spark.createDataFrame(slices[slice_id], RAW), slice_id, *targets)
        audit = {(r.slice_id, r.received, r.repeats, r.rejected, r.loaded) for r in read_audit(spark, targets[3]).collect()}
        found.append((sorted(r.user_id for r in read_loaded(spark, targets[0]).collect()), read_quarantine(spark, targets[1]).count(),
                      [r.total_attempts for r in read_report(spark, targets[2]).collect()], audit))
    assert found == 3 * [(["u1", "u2"], 1, [2], {(1, 3, 1, 1, 1), (2, 3, 2, 0, 1)})]
    run_attempt_load(spark, spark.createDataFrame([], RAW), 1, *targets)
    assert sorted(r.user_id for r in read_loaded(spark, targets[0]).collect()) == ["u1", "u2"]
    run_attempt_load(spark, spark.createDataFrame([], RAW), 2, *targets)
    assert read_loaded(spark, targets[0]).count() == read_quarantine(spark, targets[1]).count() == read_audit(spark, targets[3]).count() == 0


def fetch(url, params):
    """A made-up endpoint: the log keeps each request, and a slice's file, if any, holds its records."""
    with open(f"{url}/log", "a") as log:
        log.write(params["start"][:10] + "\n")
    path = f"{url}/{params['start'][:10]}"
    return json.load(open(path)) if os.path.exists(path) else []


def _raw_batch(spark, rows, path):
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(path)


def test_store_daily_sales_receipt_split_across_batches(spark, scratch):
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    schema = ("order_id long, accepted_at timestamp_ntz, product_id long, quantity int, regular_price decimal(12,2), "
              "price decimal(12,2), cost_price decimal(12,2), store_id long, payment_type string, card_id long")
    t = dt.datetime(2025, 5, 1, 12)
    first = [(1, t, 10, 1, Decimal(5), Decimal(5), Decimal(4), 7, "cash", None)]
    second = [(1, t, 11, 2, Decimal(3), Decimal(3), None, 7, "cash", 99), (2, t, 10, 1, Decimal(5), Decimal(5), Decimal(4), 7, "card", None)]
    src = f"{root}/src"
    args = (src, f"{root}/partials", f"{root}/fact", f"{root}/ckpt")
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    _run(stream_store_daily_sales(spark, *args))
    spark.createDataFrame(second, schema).write.mode("append").parquet(src)
    _run(stream_store_daily_sales(spark, *args))
    _run(stream_store_daily_sales(spark, *args))
    r = spark.read.parquet(f"{root}/fact").collect()
    assert len(r) == 1
    r = r[0]
    assert (r.receipts, r.member_receipts, r.units, r.revenue, r.margin_rub) == (2, 1, 4, Decimal("16.00"), Decimal("2.00"))


class FailOn:
    """Sender that fails on payloads containing a marker (made up for the test)."""

    def __init__(self, marker):
        self.marker = marker

    def __call__(self, payload):
        if self.marker in payload:
            raise ConnectionError("endpoint refused")


def test_sender_stops_at_first_failure(spark):
    df = spark.createDataFrame([(f"2025-01-0{i}", f'{{"n": {i}}}') for i in range(1, 6)], "date string, payload string")
    status = {r.key: (r.sent, r.error) for r in publish_json_rows(df, FailOn('"n": 3'), key="date").collect()}
    assert [status[f"2025-01-0{i}"][0] for i in range(1, 6)] == [True, True, False, False, False]
    assert "endpoint refused" in status["2025-01-03"][1]


class Log(FailOn):
    """Sender that keeps what it takes (made up for the test)."""

    def __init__(self, marker, path):
        self.marker, self.path = marker, path

    def __call__(self, payload):
        super().__call__(payload)
        with open(self.path, "a") as log:
            log.write(payload + "\n")


def test_payloads_taken_before_a_failure_are_not_sent_again(spark, scratch):
    root = os.path.join(scratch, f"outbox-{uuid.uuid4().hex[:8]}")
    os.makedirs(root)
    # Made-up reports; the second day is corrected after all were sent.
    rows = lambda second: spark.createDataFrame([("d1", "{1}"), ("d2", second), ("d3", "{3}")], "date string, payload string")
    for marker, second in (("{2}", "{2}"), ("none", "{2}"), ("none", "{2}"), ("none", "{2, corrected}")):
        status = publish_json_rows(rows(second), Log(marker, f"{root}/log"), key="date", outbox=f"{root}/outbox").collect()
    assert all(r.sent for r in status)
    assert open(f"{root}/log").read().split("\n") == ["{1}", "{2}", "{3}", "{2, corrected}", ""]
