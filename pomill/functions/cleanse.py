"""Column-cleansing expressions for the dirty staging extract.

Every function returns a native Spark ``Column`` (no Python UDF), so the rules
run inside whole-stage code generation next to the Parquet scan. The
``*_df`` helpers apply a rule to named columns of a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomill.schema import PARSED_MONEY

# Look-alike letters typed for digits and the digits they stand for.
LOOKALIKE_FROM = "sSlIoO"
LOOKALIKE_TO = "551100"

# Longest raw contact text, in bytes, that can be repaired.
CONTACT_MAX_BYTES = 50
INVALID_CONTACT = "INVALID CONTACT"

# A plain decimal number: optional sign, digits with at most one point, optional exponent; \z so a trailing newline fails.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Day-month-year with '-' between the parts, a four-digit year, and a numeric or English month.
DATE_SHAPE = r"^[0-9]{1,2}-([0-9]{1,2}|[A-Za-z]{3,9})-[0-9]{4}$"
# Accepted layouts, tried in turn; month names and abbreviations match in any case.
DATE_FORMATS = ("d-M-yyyy", "d-MMM-yyyy", "d-MMMM-yyyy")

# Whole-string shape of a valid email address; \z so a trailing newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; whitespace and every other value stay."""
    return F.nullif(_col(c), F.lit(""))


def blank_to_null_df(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to ``cols`` (default: every string column)."""
    names = list(cols) if cols is not None else [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: blank_to_null(c) for c in names})


def repair_contact(c: str | Column) -> Column:
    """Replace look-alike letters by digits; over-long text becomes ``INVALID CONTACT``."""
    c = _col(c)
    return F.when(F.octet_length(c) > CONTACT_MAX_BYTES, F.lit(INVALID_CONTACT)).otherwise(
        F.translate(c, LOOKALIKE_FROM, LOOKALIKE_TO)
    )


def contact_piece(repaired: str | Column, n: int) -> Column:
    """The ``n``-th non-empty comma-separated piece, spaces and dots removed; NULL if absent or empty."""
    pieces = F.regexp_extract_all(_col(repaired), F.lit("[^,]+"), 0)
    return F.nullif(F.translate(F.try_element_at(pieces, F.lit(n)), " .", ""), F.lit(""))


def split_contacts_df(df: DataFrame, col: str = "supp_contact_number") -> DataFrame:
    """Add ``supp_contact_1`` and ``supp_contact_2`` from the repaired contact text."""
    repaired = repair_contact(col)
    return df.withColumns({"supp_contact_1": contact_piece(repaired, 1), "supp_contact_2": contact_piece(repaired, 2)})


def parse_amount(c: str | Column) -> Column:
    """Read a mistyped money text as ``decimal(38,2)``, rounding half away from zero; NULL when unreadable."""
    cleaned = F.translate(_col(c), LOOKALIKE_FROM + ",", LOOKALIKE_TO)
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast(PARSED_MONEY))


def parse_amounts_df(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_amount(c) for c in cols})


def clean_date_text(c: str | Column) -> Column:
    """'/' becomes '-', then outer spaces are trimmed."""
    return F.trim(F.translate(_col(c), "/", "-"))


def parse_date(c: str | Column) -> Column:
    """Day-first date text in the accepted forms as a ``date``; NULL when blank or unreadable.

    The shape check fixes the separators and the four-digit year; the strict
    formats then reject dates that do not exist, such as 31-02-2022.
    """
    text = clean_date_text(c)
    return F.when(text.rlike(DATE_SHAPE), F.coalesce(*[F.try_to_date(text, f) for f in DATE_FORMATS]))


def date_invalid(c: str | Column) -> Column:
    """True for a non-blank date text that :func:`parse_date` cannot read; NULL input gives false."""
    text = clean_date_text(c)
    return F.coalesce((text != F.lit("")) & parse_date(c).isNull(), F.lit(False))


def parse_dates_df(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each date column by its parsed value and add a ``<col>_invalid`` flag."""
    cols = list(cols)
    return df.withColumns({f"{c}_invalid": date_invalid(c) for c in cols}).withColumns({c: parse_date(c) for c in cols})


def is_email(c: str | Column) -> Column:
    """True when the whole text has a valid address shape; NULL input gives NULL."""
    return _col(c).rlike(EMAIL_PATTERN)


def validate_emails_df(df: DataFrame, col: str = "supp_email") -> DataFrame:
    return df.withColumn(f"{col}_valid", is_email(col))


def format_phone(c: str | Column) -> Column:
    """7 characters as 'XXX-XXXX', 8 as 'XXXX-XXXX'; any other length or NULL gives NULL."""
    c = _col(c)
    n = F.char_length(c)
    return (
        F.when(n == 7, F.concat(F.substring(c, 1, 3), F.lit("-"), F.substring(c, 4, 4)))
        .when(n == 8, F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 4)))
    )


def phone_invalid(c: str | Column) -> Column:
    """True for a non-NULL number whose length cannot be formatted."""
    c = _col(c)
    return c.isNotNull() & ~F.char_length(c).isin(7, 8)


def format_phones_df(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    return df.withColumns({f"{c}_invalid": phone_invalid(c) for c in cols}).withColumns({c: format_phone(c) for c in cols})


def code_lookup(c: str | Column, codes: tuple[tuple[int, str], ...]) -> Column:
    """Exact-name lookup of a code id in a fixed code list (case and spaces count); NULL if none."""
    mapping = F.create_map(*[x for code, name in codes for x in (F.lit(name), F.lit(code).cast("bigint"))])
    return F.try_element_at(mapping, _col(c))
