"""Money and ratio expressions.

Money stays decimal end to end so that sums do not depend on how rows are
partitioned; ratios are computed in double from exact sums and are null, not
infinite, when the divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price="price", quantity="quantity") -> Column:
    """``price * quantity``; decimal(12,2) times int gives decimal(23,2)."""
    return _col(price) * _col(quantity)


def line_margin(price="price", cost="cost_price", quantity="quantity") -> Column:
    """``(price - cost) * quantity``; negative for a loss, null without a cost."""
    return (_col(price) - _col(cost)) * _col(quantity)


def promo_flag(price="price", regular="regular_price") -> Column:
    """True when the paid and shelf prices differ or either is missing.

    Two missing prices also count as promo, so this is not a negated
    null-safe equality.
    """
    return F.coalesce(_col(price) != _col(regular), F.lit(True))


def money_sum(c, zero_when_empty: bool = False) -> Column:
    """Exact decimal(38,2) sum; optionally 0 instead of null for no values."""
    s = F.sum(_col(c))
    if zero_when_empty:
        s = F.coalesce(s, F.lit(0))
    return s.cast(MONEY_SUM_TYPE)


def ratio(part, whole) -> Column:
    """``part / whole`` in double; null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent(part, whole) -> Column:
    """``part / whole * 100`` in double from exact sums; null on a zero whole."""
    return ratio(part, whole) * F.lit(100.0)


def parse_amount_text(text, target: str = "decimal(14,2)") -> Column:
    """Read ``1 234,56`` / ``1234,56`` / ``1234.56`` as a decimal.

    White space (including non-breaking spaces) is removed and a comma is the
    decimal point.  Unreadable text becomes null.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(_col(text), r"[\s  ]", ""), ",", "."
    )
    return F.when(cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), cleaned.try_cast(target))
