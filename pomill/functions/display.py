"""Display expressions used by the reports: order numbers, title case, month labels, money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and digits of any script, or runs of anything else.
WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# Decimal mask: comma groups of three, two decimals, no leading zero, no padding.
MONEY_MASK = "#,###.00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_number(c: str | Column) -> Column:
    """First run of ASCII digits as a whole number; NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).try_cast("bigint")


def has_digit(c: str | Column) -> Column:
    return _col(c).rlike("[0-9]")


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest."""
    runs = F.regexp_extract_all(_col(c), F.lit(WORD_OR_GAP), 0)
    fixed = F.transform(
        runs,
        lambda t: F.when(
            t.rlike(r"^[\p{L}\p{N}]"), F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
        ).otherwise(t),
    )
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))


def month_label(c: str | Column) -> Column:
    """'JAN-2022': English month abbreviation in capitals and the four-digit year."""
    return F.upper(F.date_format(_col(c), "MMM-yyyy"))


def money_text(c: str | Column) -> Column:
    """'1,234.50'; 0 gives '.00' and -0.5 gives '-.50'; large values printed in full."""
    return F.call_function("format_number", _col(c), F.lit(MONEY_MASK))
