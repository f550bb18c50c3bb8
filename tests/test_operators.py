"""Operators on small hand-written tables with repeated keys and nulls."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.operators import lms, loyalty, pareto, reconcile, retail


def _abc(spark, values, ranged=False):
    df = spark.createDataFrame([(f"k{i}", Decimal(v)) for i, v in enumerate(values)], "key string, v decimal(10,2)")
    out = pareto.abc_classify(df, "v", ["key"], ranged=ranged)
    return [r["abc"] for r in out.orderBy("key").collect()]


def test_abc_cuts_are_inclusive(spark):
    assert _abc(spark, [80, 15, 5]) == ["A", "B", "C"]
    assert _abc(spark, [90, 10]) == ["B", "C"]
    assert _abc(spark, [100]) == ["C"]
    assert _abc(spark, [0, 0]) == ["C", "C"]
    assert _abc(spark, [20, 20, 20, 20, 20]) == ["A", "A", "A", "A", "C"]


def test_abc_ranged_plan_matches_single_window(spark):
    assert _abc(spark, [80, 15, 5], ranged=True) == ["A", "B", "C"]
    assert _abc(spark, [20, 20, 20, 20, 20], ranged=True) == ["A", "A", "A", "A", "C"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, (
        "order_id long, accepted_at timestamp_ntz, product_id long, quantity int, regular_price decimal(12,2), "
        "price decimal(12,2), cost_price decimal(12,2), store_id long, payment_type string, card_id long"))


def test_average_receipt_and_duplicated_product(spark):
    t = dt.datetime(2025, 3, 14, 10)
    lines = _lines(spark, [
        (1, t, 10, 1, Decimal("10"), Decimal("10"), None, 1, "card", None),
        (1, t, 11, 1, Decimal("20"), Decimal("20"), None, 1, "card", None),
        (2, t, 10, 6, Decimal("10"), Decimal("10"), None, 1, "card", None),
        (3, t + dt.timedelta(days=1), 10, 1, Decimal("10"), Decimal("10"), None, 1, "card", None),
    ])
    products = spark.createDataFrame([(10, "p", "A", "x"), (11, "q", "A", "y")],
                                     "product_id long, product_name string, level1 string, level2 string")
    r = retail.average_receipt(lines, products, dt.date(2025, 3, 14)).collect()[0]
    assert (r.receipts, r.revenue, r.average_receipt) == (2, Decimal("90.00"), 45.0)
    # A product listed twice multiplies its lines.
    twice = products.unionByName(spark.createDataFrame([(10, "p", "A", "x")], products.schema))
    enriched = retail.enrich_order_lines(lines, twice)
    assert enriched.where(F.col("product_id") == 10).count() == 6


def test_margin_pct_null_on_zero_revenue(spark):
    t = dt.datetime(2025, 1, 1)
    lines = _lines(spark, [(1, t, 10, 1, Decimal("0"), Decimal("0"), Decimal("5"), 1, "cash", None)])
    products = spark.createDataFrame([(10, "p", "Z", "z")], "product_id long, product_name string, level1 string, level2 string")
    r = retail.margin_by_category(retail.enrich_order_lines(lines, products)).collect()[0]
    assert r.margin_pct is None and r.margin_rub == Decimal("-5.00")


def test_membership_correlation_constant_is_null(spark):
    t = dt.datetime(2025, 1, 1)
    lines = _lines(spark, [
        (1, t, 10, 1, Decimal("5"), Decimal("5"), None, 1, "card", 7),
        (2, t, 10, 2, Decimal("5"), Decimal("5"), None, 1, "card", 8),
    ])
    r = loyalty.membership_correlation(lines).collect()[0]
    assert r.receipts == 2 and r.correlation is None


def test_register_filter_before_first_row(spark):
    # Made-up register rows: an excluded type before a kept one with the same number.
    reg = spark.createDataFrame([
        ("a.csv", 1, "01.01.2025", "100", "100", "Акт", "x"),
        ("a.csv", 2, "02.01.2025", "100", "1 234,50", "СчФктр", "y"),
        ("b.csv", 1, "03.01.2025", "100", "7", "СчФктр", "z"),
    ], "source_file string, row_no int, doc_date string, doc_number string, doc_amount string, doc_type string, counterparty string")
    r = reconcile.clean_register(reg).collect()
    assert len(r) == 1 and r[0].row_no == 2 and r[0].doc_amount == Decimal("1234.50")
    dup = reconcile.register_duplicate_numbers(reg).collect()[0]
    assert (dup.rows, dup.counterparties, dup.kept_file, dup.kept_row_no) == (2, 2, "a.csv", 2)


def _till(spark, files):
    rows = []
    for (delivery, name), lines in files.items():
        rows += [(delivery, name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery string, file_name string, line_no int, line string")


def test_grade_answers(spark):
    answers = spark.createDataFrame([
        (1, 10, 100, None, 1000), (2, 10, 100, None, 1001), (3, 10, 101, " Да", None),
        (4, 10, 101, "Да", None), (5, 11, 101, None, None), (6, 11, 102, "x", None), (7, 11, 100, None, 9999),
    ], "id long, user_id long, question_id long, answer_text string, answer_option_id long")
    options = spark.createDataFrame([(1000, 100, True), (1001, 555, True)], "id long, question_id long, is_correct boolean")
    questions = spark.createDataFrame([(100, 1, None), (101, 1, "Да"), (102, None, None)],
                                      "id long, test_id long, correct_answer_text string")
    got = {r.id: (r.graded_by, r.is_correct) for r in lms.grade_answers(answers, options, questions).collect()}
    assert got == {1: ("option", True), 2: ("option", None), 3: ("text", False), 4: ("text", True),
                   5: ("text", None), 6: (None, None), 7: ("option", None)}


def test_card_cohorts_by_hand(spark):
    day = dt.datetime
    lines = spark.createDataFrame([
        (1, day(2025, 1, 31, 23, 59), 1, Decimal("10.00"), 7), (1, day(2025, 1, 31, 23, 59), 2, Decimal("5.00"), 7),
        (2, day(2025, 1, 1), 1, Decimal("4.00"), 8), (3, day(2025, 3, 1), 1, Decimal("6.00"), 8),
        (4, day(2025, 3, 2), 3, Decimal("1.00"), 9), (5, day(2025, 4, 2), 3, Decimal("1.00"), None),
    ], "order_id long, accepted_at timestamp_ntz, quantity int, price decimal(12,2), card_id long")
    rows = loyalty.card_retention(lines).orderBy("cohort_month", "months_since").collect()
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert [tuple(r) for r in rows] == [
        (january, 0, 2, 2, 1.0, 2, Decimal("24.00"), 12.0), (january, 1, 2, 0, 0.0, 0, Decimal("0.00"), None),
        (january, 2, 2, 1, 0.5, 1, Decimal("6.00"), 6.0), (march, 0, 1, 1, 1.0, 1, Decimal("3.00"), 3.0)]


def test_worklist_suggests_the_likely_counterpart(spark):
    delivered = [("Альфа", "1"), ("Альфа", "1"), (" альфа ", "2/15"), ("Бета", "3"), (None, "4"), ("Альфа", None), ("Бета", "9")]
    deliveries = spark.createDataFrame(
        [("f.csv", s, n) for s, n in delivered], "source_file string, supplier string, waybill_number string")
    entries = [("1/15", "АЛЬФА"), ("2", "Альфа"), ("4/15", None), ("3/15", "Гамма"), ("9", "Бета")]
    register = spark.createDataFrame(
        [("r.csv", i, n, "СчФктр", None, None, p) for i, (n, p) in enumerate(entries)],
        "source_file string, row_no int, doc_number string, doc_type string, doc_date string, doc_amount string, "
        "counterparty string")
    rows = {tuple(r) for r in reconcile.reconciliation_worklist(deliveries, register).collect()}
    assert rows == {
        ("waybill", "Альфа", "1", 2, 1, "1/15"), ("waybill", " альфа ", "2/15", 1, 1, "2"),
        ("waybill", "Бета", "3", 1, 0, None), ("waybill", None, "4", 1, 0, None), ("waybill", "Альфа", None, 1, 0, None),
        ("invoice", "АЛЬФА", "1/15", 0, 1, "1"), ("invoice", "Альфа", "2", 0, 1, "2/15"),
        ("invoice", None, "4/15", 0, 0, None), ("invoice", "Гамма", "3/15", 0, 0, None)}
