"""Invoice reconciliation jobs over ``deliveries`` and ``doc_register``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import reconcile
from vitrina.session import read_table, scratch_path
from vitrina.sinks.workbooks import write_reports_by_key
from vitrina.sources.mixed_csv import bind_by_header, decode_records, read_by_position, scan_raw_records

DEFAULT_TOLERANCE = "0.01"


def _reconciled(spark, folder):
    return reconcile.reconcile_invoices(read_table(spark, folder, "deliveries"), read_table(spark, folder, "doc_register"))


def clean_register(spark: SparkSession, folder: str) -> DataFrame:
    """One typed register entry per document number."""
    return reconcile.clean_register(read_table(spark, folder, "doc_register"))


def register_duplicate_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated document numbers among kept types."""
    return reconcile.register_duplicate_numbers(read_table(spark, folder, "doc_register"))


def reconcile_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery line matched to its invoice, with a date check."""
    return _reconciled(spark, folder)


def reconcile_amounts(spark: SparkSession, folder: str, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Per matched invoice: summed gross value against the invoice amount."""
    return reconcile.reconcile_amounts(_reconciled(spark, folder), tolerance)


def unmatched_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Waybills with no matching register invoice."""
    return reconcile.unmatched_waybills(_reconciled(spark, folder))


def invoice_date_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Waybill-to-invoice date lag per supplier."""
    return reconcile.invoice_date_lag(read_table(spark, folder, "deliveries"), read_table(spark, folder, "doc_register"))


def reconciliation_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Waybills without invoice and invoices without goods, with likely counterparts."""
    return reconcile.reconciliation_worklist(
        read_table(spark, folder, "deliveries"), read_table(spark, folder, "doc_register"))


def supplier_mismatch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation outcome per supplier."""
    return reconcile.supplier_mismatch_summary(_reconciled(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DAY_FIRST = "CASE WHEN regexp_matches({0}, '^[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}$') " \
             "THEN CAST(try_strptime({0}, '%d.%m.%Y') AS DATE) END"
_AMOUNT = "CASE WHEN regexp_matches(replace(regexp_replace({0}, '\\s', '', 'g'), ',', '.'), " \
          "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') " \
          "THEN TRY_CAST(replace(regexp_replace({0}, '\\s', '', 'g'), ',', '.') AS DECIMAL({1})) END"

_CLEAN = """
WITH kept AS (
  SELECT * FROM doc_register WHERE doc_type IN ('СчФктр', 'УпдДоп', 'УпдСчфДоп', 'ЭДОНакл')),
first AS (
  SELECT *, row_number() OVER (PARTITION BY doc_number ORDER BY source_file, row_no) AS rn FROM kept),
clean AS (
  SELECT doc_number, """ + _DAY_FIRST.format("doc_date") + """ AS doc_date,
         """ + _AMOUNT.format("doc_amount", "14,2") + """ AS doc_amount,
         doc_type, counterparty, source_file, row_no
  FROM first WHERE rn = 1)
"""

CLEAN_REGISTER_SQL = _CLEAN + "SELECT * FROM clean"

REGISTER_DUPLICATE_NUMBERS_SQL = _CLEAN + """
SELECT k.doc_number, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT k.counterparty) AS BIGINT) AS counterparties,
       any_value(c.source_file) AS kept_file, any_value(c.row_no) AS kept_row_no
FROM kept k JOIN clean c USING (doc_number) GROUP BY k.doc_number HAVING count(*) >= 2
"""

_RECONCILED = _CLEAN + """
, keyed AS (
  SELECT *, CASE WHEN supplier = 'ЕАПТЕКА' THEN waybill_number || '/15' ELSE waybill_number END AS lookup_key
  FROM deliveries),
reconciled AS (
  SELECT d.source_file, d.line_no, d.batch_barcode, d.product_name, d.supplier, d.receipt_date,
         d.receipt_number, d.waybill_date, d.waybill_number, c.doc_number AS invoice_number,
         c.doc_amount AS invoice_amount, d.quantity, d.net_amount, d.vat_rate, d.vat_amount, d.gross_amount,
         strftime(c.doc_date, '%d.%m.%Y') AS invoice_date,
         CASE WHEN c.doc_date IS NOT NULL AND (""" + _DAY_FIRST.format("d.waybill_date") + """) IS DISTINCT FROM c.doc_date
              THEN 'Не совпадает!' ELSE '' END AS date_check,
         d.lookup_key
  FROM keyed d LEFT JOIN clean c ON d.lookup_key = c.doc_number)
"""

RECONCILE_INVOICES_SQL = _RECONCILED + """
SELECT source_file, line_no, batch_barcode, product_name, supplier, receipt_date, receipt_number,
       waybill_date, waybill_number, invoice_number, invoice_amount, quantity, net_amount, vat_rate,
       vat_amount, gross_amount, invoice_date, date_check
FROM reconciled
"""

RECONCILE_AMOUNTS_SQL = _RECONCILED + """
, a AS (
  SELECT invoice_number, count(*) AS lines,
         CAST(sum(""" + _AMOUNT.format("gross_amount", "18,2") + """) AS DECIMAL(38,2)) AS gross_total,
         max(invoice_amount) AS invoice_amount
  FROM reconciled WHERE invoice_number IS NOT NULL GROUP BY 1)
SELECT invoice_number, CAST(lines AS BIGINT) AS lines, gross_total, invoice_amount,
       CAST(invoice_amount - gross_total AS DECIMAL(38,2)) AS difference,
       CASE WHEN invoice_amount IS NULL OR gross_total IS NULL THEN 'no_amount'
            WHEN abs(invoice_amount - gross_total) <= 0.01 THEN 'ok' ELSE 'mismatch' END AS status
FROM a
"""

INVOICE_DATE_LAG_SQL = _CLEAN + """
, w AS (SELECT DISTINCT supplier, waybill_number,
               CASE WHEN supplier = 'ЕАПТЕКА' THEN waybill_number || '/15' ELSE waybill_number END AS lookup_key,
               """ + _DAY_FIRST.format("waybill_date") + """ AS waybill_day
        FROM deliveries),
m AS (SELECT w.supplier, c.doc_date - w.waybill_day AS lag
      FROM w JOIN clean c ON w.lookup_key = c.doc_number
      WHERE w.waybill_day IS NOT NULL AND c.doc_date IS NOT NULL)
SELECT supplier, CAST(count(*) AS BIGINT) AS waybills, avg(CAST(abs(lag) AS DOUBLE)) AS mean_abs_lag_days,
       CAST(max(abs(lag)) AS INTEGER) AS max_abs_lag_days, CAST(count(*) FILTER (WHERE lag > 0) AS BIGINT) AS invoiced_later
FROM m GROUP BY supplier
"""

UNMATCHED_WAYBILLS_SQL = _RECONCILED + """
SELECT source_file, supplier, waybill_number, any_value(lookup_key) AS lookup_key,
       CAST(count(*) AS BIGINT) AS lines, min(TRY_CAST(line_no AS INTEGER)) AS first_line_no
FROM reconciled WHERE invoice_number IS NULL GROUP BY 1, 2, 3
"""

RECONCILIATION_WORKLIST_SQL = _RECONCILED + """
, items AS (
  SELECT 'waybill' AS side, supplier AS party, waybill_number AS number, count(*) AS lines
  FROM reconciled WHERE invoice_number IS NULL GROUP BY supplier, waybill_number
  UNION ALL
  SELECT 'invoice', counterparty, doc_number, 0 FROM clean
  WHERE doc_number NOT IN (SELECT invoice_number FROM reconciled WHERE invoice_number IS NOT NULL)),
keyed_items AS (
  SELECT *, lower(regexp_replace(party, '^\\s+|\\s+$', '', 'g')) AS p, regexp_replace(number, '/15$', '') AS n FROM items)
SELECT i.side, i.party, i.number, i.lines, count(o.side) AS candidates,
       CASE WHEN count(DISTINCT o.number) = 1 THEN min(o.number) END AS suggested_number
FROM keyed_items i LEFT JOIN keyed_items o ON o.side <> i.side AND o.p = i.p AND o.n = i.n
GROUP BY i.side, i.party, i.number, i.lines
"""

SUPPLIER_MISMATCH_SUMMARY_SQL = _RECONCILED + """
SELECT supplier, CAST(count(*) AS BIGINT) AS lines, CAST(count(invoice_number) AS BIGINT) AS matched,
       CAST(count(*) - count(invoice_number) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE date_check <> '') AS BIGINT) AS date_mismatches,
       CAST(count(DISTINCT waybill_number) AS BIGINT) AS waybills,
       CAST(count(*) FILTER (WHERE date_check <> '') AS DOUBLE) / NULLIF(count(invoice_number), 0) AS mismatch_rate
FROM reconciled GROUP BY supplier
"""


# ---------------------------------------------------------------------------
# Report files.

REPORT_SUFFIX = "_результат.xlsx"


def report_name(source_file: str, run_date) -> str:
    """``<run date>/<file name without its last extension>_результат.xlsx``."""
    stem = source_file.rsplit(".", 1)[0] if "." in source_file else source_file
    return f"{run_date.isoformat()}/{stem}{REPORT_SUFFIX}"


def write_reconciliation_reports(spark: SparkSession, folder: str, run_date=None,
                                 target: str | None = None) -> DataFrame:
    """One workbook per pharmacy file with its reconciled lines in line
    order under the original Russian headers; returns the manifest.

    Reports are written in parallel by file.  Without ``target`` a fresh
    folder under the checkpoint root is used; ``run_date`` defaults to today
    in UTC.
    """
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    target = target or scratch_path(spark, "reconciliation-reports")
    rec = _reconciled(spark, folder)
    return write_reports_by_key(
        rec, "source_file", target, lambda f: report_name(f, run_date), reconcile.REPORT_HEADERS,
        order_by=[F.col("line_no").try_cast("int"), F.col("line_no")],
    )


# ---------------------------------------------------------------------------
# Folders of exported files.

def read_register_files(spark: SparkSession, path: str) -> DataFrame:
    """Register CSV exports (``;``-separated, cp1251 or UTF-8 per file),
    stacked and bound to the 30 register columns by position, with
    ``source_file``, detected ``file_encoding`` and 1-based ``row_no``.  Line
    breaks inside quoted fields are kept."""
    return read_by_position(spark, path, reconcile.REGISTER_COLUMNS)


def read_pharmacy_files(spark: SparkSession, path: str) -> DataFrame:
    """Pharmacy goods-receipt CSV files bound to the delivery columns by
    their Russian headers, whatever the order of columns and each file's encoding.
    Line breaks inside quoted fields are kept."""
    rows = bind_by_header(decode_records(scan_raw_records(spark, path)), reconcile.DELIVERY_HEADERS)
    return rows.select(*reconcile.DELIVERY_COLUMNS)


def reconcile_folders(spark: SparkSession, register_path: str, pharmacy_path: str, target: str,
                      run_date=None) -> DataFrame:
    """The whole reconciliation from file folders: read both folders, match
    every delivery line, write one report per pharmacy file under
    ``target/<run date>/`` and return the manifest."""
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    rec = reconcile.reconcile_invoices(read_pharmacy_files(spark, pharmacy_path), read_register_files(spark, register_path))
    return write_reports_by_key(
        rec, "source_file", target, lambda f: report_name(f, run_date), reconcile.REPORT_HEADERS,
        order_by=[F.col("line_no").try_cast("int"), F.col("line_no")],
    )

WRITE_RECONCILIATION_REPORTS_SQL = """
SELECT source_file,
       strftime(current_date, '%Y-%m-%d') || '/' ||
       CASE WHEN contains(source_file, '.') THEN regexp_replace(source_file, '[.][^.]*$', '') ELSE source_file END
       || '_результат.xlsx' AS report_name,
       CAST(count(*) AS BIGINT) AS rows
FROM deliveries GROUP BY source_file
"""
