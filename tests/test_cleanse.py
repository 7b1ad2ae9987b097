"""Cleansing and display expressions on small hand-written values, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.functions import display as D
from pomill.functions.sql import register_functions


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_blank_to_null(spark):
    out = one_col(spark, ["", " ", "a", None]).select(C.blank_to_null("v").alias("o")).collect()
    assert [r.o for r in out] == [None, " ", "a", None]


def test_repair_contact(spark):
    out = one_col(spark, ["sSlIoOiL", "x" * 51, None, "é" * 26]).select(C.repair_contact("v").alias("o")).collect()
    assert [r.o for r in out] == ["551100iL", "INVALID CONTACT", None, "INVALID CONTACT"]


@pytest.mark.parametrize(
    "raw, first, second",
    [("1,,2", "1", "2"), ("1,2,3", "1", "2"), ("1, ,2", "1", None), ("+1-2", "+1-2", None), (",", None, None), ("5o1 2.3", "50123", None)],
)
def test_split_contacts(spark, raw, first, second):
    r = C.split_contacts_df(one_col(spark, [raw]), "v").first()
    assert (r.supp_contact_1, r.supp_contact_2) == (first, second)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("I,2S0.5", Decimal("1250.50")),
        ("1,5", Decimal("15.00")),
        ("-1.005", Decimal("-1.01")),
        ("1.005", Decimal("1.01")),
        ("1e3", Decimal("1000.00")),
        ("1234,56", Decimal("123456.00")),
        ("1 2", None),
        ("n/a", None),
        ("TBC", None),
        ("", None),
        (" 12", None),
        (None, None),
    ],
)
def test_parse_amount(spark, raw, expected):
    assert one_col(spark, [raw]).select(C.parse_amount("v").alias("o")).first().o == expected


@pytest.mark.parametrize(
    "raw, parsed, invalid",
    [
        ("03-JAN-2022", dt.date(2022, 1, 3), False),
        ("3-jan-2022", dt.date(2022, 1, 3), False),
        ("03-January-2022", dt.date(2022, 1, 3), False),
        ("03/01/2022", dt.date(2022, 1, 3), False),
        (" 3-1-2022 ", dt.date(2022, 1, 3), False),
        ("", None, False),
        ("   ", None, False),
        (None, None, False),
        ("31-02-2022", None, True),
        ("2022-01-03", None, True),
        ("03-01-22", None, True),
        ("junk", None, True),
        ("03-Sept-2022", None, True),
    ],
)
def test_parse_date(spark, raw, parsed, invalid):
    r = one_col(spark, [raw]).select(C.parse_date("v").alias("d"), C.date_invalid("v").alias("bad")).first()
    assert (r.d, r.bad) == (parsed, invalid)


@pytest.mark.parametrize(
    "raw, ok",
    [("a.b+c@x-y.org", True), ("a@b", False), ("a b@c.de", False), ("a@b.c", False), ("a@b.co\n", False), ("", False), (None, None)],
)
def test_is_email(spark, raw, ok):
    assert one_col(spark, [raw]).select(C.is_email("v").alias("o")).first().o is ok


@pytest.mark.parametrize(
    "raw, formatted, invalid",
    [("1234567", "123-4567", False), ("12345678", "1234-5678", False), ("abcdefg", "abc-defg", False), (None, None, False), ("123", None, True)],
)
def test_format_phone(spark, raw, formatted, invalid):
    r = one_col(spark, [raw]).select(C.format_phone("v").alias("f"), C.phone_invalid("v").alias("bad")).first()
    assert (r.f, r.bad) == (formatted, invalid)


def test_display_expressions(spark):
    refs = one_col(spark, ["PO007", "A1B22", "ABCDE", "PO00500123"]).select(D.order_number("v").alias("o")).collect()
    assert [r.o for r in refs] == [7, 1, None, 500123]
    names = one_col(spark, ["o'neil-SMITH a&b 3COM", "BÖRTÅL", "  two  spaces ", None]).select(D.title_case("v").alias("o")).collect()
    assert [r.o for r in names] == ["O'Neil-Smith A&B 3com", "Börtål", "  Two  Spaces ", None]
    label = spark.createDataFrame([(dt.date(2022, 1, 3),), (dt.date(2023, 9, 30),)], "d date").select(D.month_label("d").alias("o")).collect()
    assert [r.o for r in label] == ["JAN-2022", "SEP-2023"]
    money = spark.createDataFrame(
        [(Decimal(x),) for x in ["0", "-0.5", "1234567.5", "1000000000"]] + [(None,)], "m decimal(22,2)"
    ).select(D.money_text("m").alias("o")).collect()
    assert [r.o for r in money] == [".00", "-.50", "1,234,567.50", "1,000,000,000.00", None]


def test_sql_functions_match_column_rules(spark):
    register_functions(spark)
    values = ["I,2S0.5", "n/a", "03/01/2022", "31-02-2022", "a@b.co", "1234567", "sSlIoO", "", None, " 3-jan-2022 "]
    df = one_col(spark, values)
    df.createOrReplaceTempView("cleansing_values")
    via_sql = spark.sql(
        "SELECT v, repair_contact(v) r, parse_amount(v) a, parse_date(v) d, is_email(v) e, format_phone(v) p FROM cleansing_values"
    ).collect()
    via_cols = df.select(
        "v",
        C.repair_contact("v").alias("r"),
        C.parse_amount("v").alias("a"),
        C.parse_date("v").alias("d"),
        C.is_email("v").alias("e"),
        C.format_phone("v").alias("p"),
    ).collect()
    assert via_sql == via_cols


def test_a_trailing_newline_is_not_part_of_a_number(spark):
    register_functions(spark)
    rows = spark.createDataFrame([("12",), ("12\n",), ("1.5e1",)], "s string").select(C.parse_amount("s").alias("a"), F.expr("parse_amount(s)").alias("b")).collect()
    assert [(str(r["a"]), str(r["b"])) for r in rows] == [("12.00", "12.00"), ("None", "None"), ("15.00", "15.00")]
