"""Text expressions for reconciliation and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label written when an invoice date does not match the waybill date
# ("does not match!").
DATE_MISMATCH_LABEL = "Не совпадает!"

# Supplier whose invoice numbers carry a suffix in the register, and the suffix.
SUFFIXED_SUPPLIER = "ЕАПТЕКА"
SUPPLIER_SUFFIX = "/15"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_lookup_key(number="waybill_number", supplier="supplier",
                       suffixed_supplier: str = SUFFIXED_SUPPLIER,
                       suffix: str = SUPPLIER_SUFFIX) -> Column:
    """Waybill number as text, plus ``suffix`` when the supplier matches exactly."""
    n = _col(number).cast("string")
    return F.when(_col(supplier) == F.lit(suffixed_supplier), F.concat(n, F.lit(suffix))).otherwise(n)


def date_mismatch_flag(waybill_date, invoice_date, label: str = DATE_MISMATCH_LABEL) -> Column:
    """``label`` when the invoice date exists and the waybill date differs or
    is missing; otherwise the empty string."""
    inv = _col(invoice_date)
    wb = _col(waybill_date)
    return F.when(inv.isNotNull() & ~wb.eqNullSafe(inv), F.lit(label)).otherwise(F.lit(""))


def abc_label(qty_class="abc_quantity", rev_class="abc_revenue") -> Column:
    """Quantity class, one space, revenue class, e.g. ``A B``."""
    return F.concat_ws(" ", _col(qty_class), _col(rev_class))


def file_stem(name) -> Column:
    """File name without its last extension (``Аптека 1+2.csv`` -> ``Аптека 1+2``)."""
    n = _col(name)
    return F.when(n.contains("."), F.regexp_extract(n, r"^(.*)\.[^.]*$", 1)).otherwise(n)
