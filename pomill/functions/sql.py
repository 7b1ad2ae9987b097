"""The cleansing rules as SQL functions, so SQL over an extract can call them by name.

Each function is a SQL function whose body is a native expression; Spark
inlines it into the query plan, so calling it from SQL costs the same as the
DataFrame form in :mod:`pomill.functions.cleanse` and never runs Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pomill.functions.cleanse import CONTACT_MAX_BYTES, DATE_FORMATS, DATE_SHAPE, INVALID_CONTACT, LOOKALIKE_FROM, LOOKALIKE_TO, NUMBER_PATTERN

_DATE_TEXT = "trim(translate(s, '/', '-'))"
# A backslash is written twice in a SQL text.
_NUMBER = NUMBER_PATTERN.replace("\\", "\\\\")
# Name, signature, return type and body of each SQL cleansing function.
SQL_FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "repair_contact": (
        "s STRING",
        "STRING",
        f"CASE WHEN octet_length(s) > {CONTACT_MAX_BYTES} THEN '{INVALID_CONTACT}' "
        f"ELSE translate(s, '{LOOKALIKE_FROM}', '{LOOKALIKE_TO}') END",
    ),
    "parse_amount": (
        "s STRING",
        "DECIMAL(38,2)",
        f"CASE WHEN translate(s, '{LOOKALIKE_FROM},', '{LOOKALIKE_TO}') RLIKE '{_NUMBER}' "
        f"THEN try_cast(translate(s, '{LOOKALIKE_FROM},', '{LOOKALIKE_TO}') AS DECIMAL(38,2)) END",
    ),
    "parse_date": (
        "s STRING",
        "DATE",
        f"CASE WHEN {_DATE_TEXT} RLIKE '{DATE_SHAPE}' THEN coalesce("
        + ", ".join(f"try_to_date({_DATE_TEXT}, '{f}')" for f in DATE_FORMATS)
        + ") END",
    ),
    "is_email": ("s STRING", "BOOLEAN", "s RLIKE '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}\\\\z'"),
    "format_phone": (
        "s STRING",
        "STRING",
        "CASE char_length(s) WHEN 7 THEN concat(substring(s, 1, 3), '-', substring(s, 4, 4)) "
        "WHEN 8 THEN concat(substring(s, 1, 4), '-', substring(s, 5, 4)) END",
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create the cleansing SQL functions for this session and return their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)


CLEANSING_QUERY = """
SELECT order_ref,
       repair_contact(supp_contact_number) AS contact,
       parse_amount(order_total_amount)   AS order_total,
       parse_amount(order_line_amount)    AS line_amount,
       parse_amount(invoice_amount)       AS invoice_amount,
       parse_date(invoice_date)           AS invoice_date,
       is_email(supp_email)               AS email_ok
FROM {view}
"""
