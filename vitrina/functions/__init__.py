"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage generated code on the executors.
"""

from vitrina.functions.money import (
    line_margin,
    line_revenue,
    money_sum,
    parse_amount_text,
    percent,
    promo_flag,
    ratio,
)
from vitrina.functions.dates import format_date, parse_day_first, parse_event_time, period_start
from vitrina.functions.text import abc_label, date_mismatch_flag, file_stem, invoice_lookup_key
from vitrina.functions.passback import extract_passback, PASSBACK_FIELDS

__all__ = [
    "abc_label",
    "date_mismatch_flag",
    "extract_passback",
    "file_stem",
    "format_date",
    "invoice_lookup_key",
    "line_margin",
    "line_revenue",
    "money_sum",
    "parse_amount_text",
    "parse_day_first",
    "parse_event_time",
    "percent",
    "period_start",
    "promo_flag",
    "ratio",
    "PASSBACK_FIELDS",
]
