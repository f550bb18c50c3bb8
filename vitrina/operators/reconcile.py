"""Pharmacy goods receipts reconciled against the e-document register.

The register is reduced to one entry per document number among the invoice
and waybill types -- the type filter comes *before* the de-duplication, so an
earlier row of another type never hides a later kept one -- and every
delivery line is left-joined to it on the waybill's lookup key.  Document
numbers stay text on both sides, so leading zeros and prefixes survive.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import format_date, parse_day_first
from vitrina.functions.money import money_sum, parse_amount_text
from vitrina.functions.text import SUPPLIER_SUFFIX, date_mismatch_flag, invoice_lookup_key
from vitrina.operators.joins import balanced_join

# Register document types that are invoices or waybills: invoice, two kinds
# of universal transfer document, and an electronic waybill.
KEPT_DOC_TYPES = ("СчФктр", "УпдДоп", "УпдСчфДоп", "ЭДОНакл")

DELIVERY_COLUMNS = (
    "source_file", "line_no", "batch_barcode", "product_name", "supplier", "receipt_date",
    "receipt_number", "waybill_date", "waybill_number", "quantity", "net_amount", "vat_rate",
    "vat_amount", "gross_amount",
)

# The 30 register columns in file order; files are bound by position.
REGISTER_COLUMNS = (
    "doc_date", "doc_number", "doc_amount", "status", "note", "comment", "counterparty",
    "counterparty_tax_ids", "organisation", "organisation_tax_ids", "doc_type", "attachment_name",
    "second_date", "second_number", "second_amount", "vat_amount", "owner", "department", "code",
    "third_date", "time_of_day", "package_type", "package_id", "started", "received", "completed",
    "amount_increase", "increase_vat", "amount_decrease", "decrease_vat",
)

# Report layout: output columns in order, with the original Russian headers.
REPORT_HEADERS = (
    ("line_no", "№ п/п"),
    ("batch_barcode", "Штрих-код партии"),
    ("product_name", "Наименование товара"),
    ("supplier", "Поставщик"),
    ("receipt_date", "Дата приходного документа"),
    ("receipt_number", "Номер приходного документа"),
    ("waybill_date", "Дата накладной"),
    ("waybill_number", "Номер накладной"),
    ("invoice_number", "Номер_счет_фактуры"),
    ("invoice_amount", "Сумма_счет_фактуры"),
    ("quantity", "Кол-во"),
    ("net_amount", "Сумма в закупочных ценах без НДС"),
    ("vat_rate", "Ставка НДС поставщика"),
    ("vat_amount", "Сумма НДС"),
    ("gross_amount", "Сумма в закупочных ценах с НДС"),
    ("invoice_date", "Дата_счет_фактуры"),
    ("date_check", "Сравнение_дат"),
)


# Pharmacy file headers of the 13 input columns, bound by name.
DELIVERY_HEADERS = tuple(
    (header, col) for col, header in REPORT_HEADERS
    if col not in ("invoice_number", "invoice_amount", "invoice_date", "date_check")
)


def kept_register_rows(register: DataFrame, kept_types: Sequence[str] = KEPT_DOC_TYPES) -> DataFrame:
    """Register rows of the invoice and waybill types."""
    return register.where(F.col("doc_type").isin(*kept_types))


def clean_register(register: DataFrame, kept_types: Sequence[str] = KEPT_DOC_TYPES) -> DataFrame:
    """One typed entry per document number: the first kept row by
    ``(source_file, row_no)``.

    ``min`` over a struct led by ``(source_file, row_no)`` picks that row with
    a partial aggregation, so a number repeated on very many rows is reduced
    map-side instead of in one window partition.
    """
    first = kept_register_rows(register, kept_types).groupBy("doc_number").agg(
        F.min(F.struct("source_file", "row_no", "doc_date", "doc_amount", "doc_type", "counterparty")).alias("r")
    )
    return first.select(
        "doc_number",
        parse_day_first(F.col("r.doc_date")).alias("doc_date"),
        parse_amount_text(F.col("r.doc_amount"), "decimal(14,2)").alias("doc_amount"),
        F.col("r.doc_type").alias("doc_type"),
        F.col("r.counterparty").alias("counterparty"),
        F.col("r.source_file").alias("source_file"),
        F.col("r.row_no").alias("row_no"),
    )


def register_duplicate_numbers(register: DataFrame, kept_types: Sequence[str] = KEPT_DOC_TYPES) -> DataFrame:
    """Numbers on two or more kept rows, with the entry reconciliation uses."""
    agg = kept_register_rows(register, kept_types).groupBy("doc_number").agg(
        F.count("*").alias("rows"),
        F.count_distinct("counterparty").alias("counterparties"),
        F.min(F.struct("source_file", "row_no")).alias("k"),
    )
    return agg.where(F.col("rows") >= 2).select(
        "doc_number", "rows", "counterparties",
        F.col("k.source_file").alias("kept_file"), F.col("k.row_no").alias("kept_row_no"),
    )


def reconcile_invoices(deliveries: DataFrame, register: DataFrame,
                       kept_types: Sequence[str] = KEPT_DOC_TYPES) -> DataFrame:
    """Every delivery line with its invoice number, amount, date and a
    date-mismatch flag; unmatched lines keep null invoice columns."""
    reg = clean_register(register, kept_types).select(
        F.col("doc_number").alias("_doc_number"), "doc_date", "doc_amount"
    )
    keyed = deliveries.select(*DELIVERY_COLUMNS, invoice_lookup_key().alias("_key"))
    # One register entry per number; a waybill can carry a large share of
    # all delivery lines, so the join is broadcast when the register is
    # measured small and salted otherwise.
    joined = balanced_join(keyed, reg, ["_key"], ["_doc_number"], "left")
    return joined.select(
        "source_file", "line_no", "batch_barcode", "product_name", "supplier", "receipt_date",
        "receipt_number", "waybill_date", "waybill_number",
        F.col("_doc_number").alias("invoice_number"),
        F.col("doc_amount").alias("invoice_amount"),
        "quantity", "net_amount", "vat_rate", "vat_amount", "gross_amount",
        format_date(F.col("doc_date"), "dd.MM.yyyy").alias("invoice_date"),
        date_mismatch_flag(parse_day_first(F.col("waybill_date")), F.col("doc_date")).alias("date_check"),
    )


def reconcile_amounts(reconciled: DataFrame, tolerance="0.01") -> DataFrame:
    """Per matched invoice: summed line value with VAT against the invoice amount."""
    agg = reconciled.where(F.col("invoice_number").isNotNull()).groupBy("invoice_number").agg(
        F.count("*").alias("lines"),
        money_sum(parse_amount_text(F.col("gross_amount"), "decimal(18,2)")).alias("gross_total"),
        F.max("invoice_amount").alias("invoice_amount"),
    )
    diff = (F.col("invoice_amount") - F.col("gross_total")).cast("decimal(38,2)")
    tol = F.lit(Decimal(str(tolerance)))
    status = (
        F.when(F.col("invoice_amount").isNull() | F.col("gross_total").isNull(), F.lit("no_amount"))
        .when(F.abs(diff) <= tol, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return agg.select("invoice_number", "lines", "gross_total", "invoice_amount",
                      diff.alias("difference"), status.alias("status"))


def unmatched_waybills(reconciled: DataFrame) -> DataFrame:
    """Waybills with no register invoice, one row per file, supplier and number."""
    return reconciled.where(F.col("invoice_number").isNull()).groupBy(
        "source_file", "supplier", "waybill_number"
    ).agg(
        F.count("*").alias("lines"),
        F.min(F.col("line_no").try_cast("int")).alias("first_line_no"),
    ).select(
        "source_file", "supplier", "waybill_number",
        invoice_lookup_key().alias("lookup_key"), "lines", "first_line_no",
    )


def supplier_mismatch_summary(reconciled: DataFrame) -> DataFrame:
    """Matched, unmatched and date-mismatched lines per supplier text."""
    agg = reconciled.groupBy("supplier").agg(
        F.count("*").alias("lines"),
        F.count("invoice_number").alias("matched"),
        F.count_if(F.col("date_check") != "").alias("date_mismatches"),
        F.count_distinct("waybill_number").alias("waybills"),
    )
    return agg.select(
        "supplier", "lines", "matched",
        (F.col("lines") - F.col("matched")).alias("unmatched"),
        "date_mismatches", "waybills",
        F.try_divide(F.col("date_mismatches").cast("double"), F.col("matched").cast("double")).alias("mismatch_rate"),
    )


def invoice_date_lag(deliveries: DataFrame, register: DataFrame,
                     kept_types: Sequence[str] = KEPT_DOC_TYPES) -> DataFrame:
    """Days from waybill date to invoice date per supplier, over matched
    waybills where both dates parse: waybills counted, mean and largest
    absolute lag, and how many invoices are dated after the waybill."""
    reg = clean_register(register, kept_types).select(F.col("doc_number").alias("_doc_number"), "doc_date")
    waybills = deliveries.select(
        "supplier", "waybill_number", invoice_lookup_key().alias("_key"),
        parse_day_first(F.col("waybill_date")).alias("_waybill_date"),
    ).distinct()
    matched = balanced_join(waybills, reg, ["_key"], ["_doc_number"], "inner").where(
        F.col("_waybill_date").isNotNull() & F.col("doc_date").isNotNull()
    )
    lag = F.datediff("doc_date", "_waybill_date")
    return matched.groupBy("supplier").agg(
        F.count("*").alias("waybills"),
        F.avg(F.abs(lag).cast("double")).alias("mean_abs_lag_days"),
        F.max(F.abs(lag)).alias("max_abs_lag_days"),
        F.count_if(lag > 0).alias("invoiced_later"),
    )


def reconciliation_worklist(deliveries: DataFrame, register: DataFrame,
                            kept_types: Sequence[str] = KEPT_DOC_TYPES) -> DataFrame:
    """What the reconciliation leaves open: waybills without an invoice and
    invoices without goods, each with its likely counterparts.

    A counterpart is an open item of the other side with the same party,
    whatever its case and surrounding white space, and the same number, with
    or without the supplier suffix.  One is suggested when all have the same
    number.  An item without a party or number has none.
    """
    waybills = deliveries.groupBy("supplier", "waybill_number").agg(F.count("*").alias("lines")).select(
        "*", invoice_lookup_key().alias("key"))
    invoices = clean_register(register, kept_types).select("doc_number", "counterparty")
    both = waybills.join(invoices, F.col("key") == F.col("doc_number"), "full_outer")
    is_waybill = F.col("lines").isNotNull()
    items = both.where(F.col("lines").isNull() | F.col("doc_number").isNull()).select(
        F.when(is_waybill, "waybill").otherwise("invoice").alias("side"),
        F.when(is_waybill, F.col("supplier")).otherwise(F.col("counterparty")).alias("party"),
        F.when(is_waybill, F.col("waybill_number")).otherwise(F.col("doc_number")).alias("number"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
    )
    party = F.lower(F.regexp_replace("party", r"(?U)^\s++|\s++$", ""))
    number = F.when(F.endswith("number", F.lit(SUPPLIER_SUFFIX)),
                    F.left("number", F.length("number") - len(SUPPLIER_SUFFIX))).otherwise(F.col("number"))
    # Items alike differ only in spelling, so groups are small; those that
    # can't have a counterpart are spread by their own values.
    alone = F.when(party.isNull() | number.isNull(), F.xxhash64("side", "party", "number"))
    alike = Window.partitionBy(party, number, alone)

    def across(aggregate) -> Column:
        waybill, invoice = (aggregate(F.when(F.col("side") == side, F.col("number"))).over(alike)
                            for side in ("waybill", "invoice"))
        return F.when(F.col("side") == "waybill", invoice).otherwise(waybill)

    first, last = across(F.min), across(F.max)
    candidates = F.when(party.isNull() | number.isNull(), F.lit(0)).otherwise(across(F.count))
    return items.select("side", "party", "number", "lines", candidates.cast("long").alias("candidates"),
                        F.when((candidates > 0) & (first == last), first).alias("suggested_number"))
