"""Column expressions: money, rates, normalisation, dates and formatting.

All arithmetic on money stays in exact decimals and all rounding is
half-up, so results do not depend on partitioning or summation order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnLike = Column | str

# Exact per-row order value: quantity x price(10,2) x (100 - discount) / 100.
ORDER_VALUE_TYPE = DecimalType(24, 4)
# Rounded money totals.
MONEY = DecimalType(38, 2)

# Unicode white space as Python's str.strip() sees it: ASCII controls
# 0x09-0x0D and 0x1C-0x1F, space, NEL, no-break space, ogham space mark,
# the general-punctuation spaces 0x2000-0x200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space. Written for Java regex (Spark) and RE2 (DuckDB) alike.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters one by one: trimming them costs less per row than a regular expression.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnLike) -> Column:
    """Remove outer Unicode white space and upper-case; NULL stays NULL."""
    return F.upper(F.btrim(_col(c), F.lit(WHITESPACE)))


def order_value(quantity: ColumnLike = "quantity", price: ColumnLike = "price",
                discount: ColumnLike = "discount_pct") -> Column:
    """quantity x price x (100 - discount) / 100, exact, NULL discount as 0.

    NULL when quantity or price is NULL. Kept in decimals throughout: a
    Python float or a plain ``/ 100`` would turn the product into a double.
    """
    q = _col(quantity).cast(DecimalType(10, 0))
    keep = (F.lit(100) - F.coalesce(_col(discount), F.lit(0))).cast(DecimalType(10, 0))
    return (q * _col(price) * keep * F.lit(Decimal("0.01"))).cast(ORDER_VALUE_TYPE)


def round_money(total: ColumnLike) -> Column:
    """Round a decimal total half-up to 2 places, as decimal(38,2)."""
    return F.round(_col(total), 2).cast(MONEY)


def rate_pct(returned: ColumnLike, count: ColumnLike) -> Column:
    """round(100 x returned / count, 1), half-up, computed exactly.

    Uses integer arithmetic, floor((2000 r + n) / 2n) / 10, so no
    intermediate decimal or double rounding can move a value across a
    rounding boundary. NULL when count is 0 or NULL.
    """
    r = _col(returned).cast("bigint")
    n = _col(count).cast("bigint")
    tenths = F.call_function("div", F.lit(2000) * r + n, F.lit(2) * n)
    return F.when(n > 0, tenths.cast("double") / F.lit(10.0))


def share_pct(part: ColumnLike, whole: ColumnLike) -> Column:
    """round(100 x part / whole, 1) of amounts with up to 4 decimals, half-up.

    Exact like ``rate_pct``, and away from zero for negative shares. NULL when
    ``whole`` is 0 or NULL.
    """
    units = lambda c: F.abs(_col(c) * F.lit(10000)).cast("decimal(38,0)")
    total = F.nullif(units(whole), F.lit(0).cast("decimal(38,0)"))
    tenths = F.call_function("div", F.lit(2000) * units(part) + total, F.lit(2) * total)
    sign = F.signum(_col(part).cast("double")) * F.signum(_col(whole).cast("double"))
    return F.when(tenths == 0, F.lit(0.0)).otherwise(sign * tenths.cast("double") / F.lit(10.0))


def year_month(date: ColumnLike = "order_date") -> Column:
    """The calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def month_name(ym: ColumnLike) -> Column:
    """English full month name of a ``yyyy-MM`` value, e.g. ``March``."""
    return F.date_format(F.to_date(F.concat(_col(ym), F.lit("-01"))), "MMMM")


def month_label(ym: ColumnLike) -> Column:
    """Month name and year of a ``yyyy-MM`` value, e.g. ``March 2026``."""
    return F.date_format(F.to_date(F.concat(_col(ym), F.lit("-01"))), "MMMM yyyy")


def inr(amount: ColumnLike) -> Column:
    """Amount with thousands commas and 2 decimals, e.g. ``97,358.30``.

    Rounded half-up first; ``format_number`` alone would round half-even.
    """
    return F.format_number(F.round(_col(amount).cast("decimal(38,4)"), 2).cast("double"), 2)


def figure_needle(amount: ColumnLike) -> Column:
    """A figure as the narrative check looks for it.

    Two decimals (half-up), then trailing zeros and a trailing point
    removed: 97358.30 -> ``97358.3``, 2501.00 -> ``2501``. NULL stays NULL.
    """
    fixed = F.format_string("%.2f", F.round(_col(amount).cast("decimal(38,4)"), 2).cast("double"))
    return F.when(_col(amount).isNotNull(),
                  F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "\\.$", ""))
