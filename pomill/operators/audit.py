"""Integrity audits of model tables: keys, required values, references, widths and lookups.

Every audit returns findings with the columns ``table_name, rule, column_name,
value, n_rows``; no rows means the rule holds. Each audit is one scan and at
most one shuffle of the offending rows (or of the key column for uniqueness),
with map-side partial aggregation, so hot values are combined before they move.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomill.schema import (
    FINDING_SCHEMA,
    FOREIGN_KEYS,
    INVOICE_STATUS_CODES,
    MODEL_SCHEMAS,
    MONEY_COLUMNS,
    MONEY_LIMIT,
    ORDER_STATUS_CODES,
    REQUIRED_COLUMNS,
    TEXT_WIDTHS,
    UNIQUE_COLUMNS,
)

FINDING_COLUMNS = [f.name for f in FINDING_SCHEMA.fields]


def _as_text(c: Column) -> Column:
    """Value as text: numbers in plain decimal digits, text as stored."""
    return c.cast("string")


def empty_findings(spark) -> DataFrame:
    return spark.createDataFrame([], FINDING_SCHEMA)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _pairs_findings(df: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Findings for ``(rule, column, condition)`` checks in one scan: offending values counted per column."""
    if not checks:
        return empty_findings(df.sparkSession)
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), _as_text(F.col(col)).alias("value")))
            for rule, col, cond in checks
        ]
    )
    exploded = df.select(F.explode(hits).alias("h")).where(F.col("h").isNotNull()).select("h.*")
    return exploded.groupBy("rule", "column_name", "value").agg(F.count("*").alias("n_rows")).select(
        F.lit(table).alias("table_name"), "rule", "column_name", "value", "n_rows"
    )


def audit_unique(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Non-NULL values of each column held by more than one row."""
    # Grouped as they are: numbers take less memory than their texts.
    frames = [
        df.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(c).alias("column_name"), _as_text(F.col("value")).alias("value"), "n_rows")
        for c in cols
    ]
    return union_all(frames) if frames else empty_findings(df.sparkSession)


def audit_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Required columns holding at least one NULL, with the number of NULLs (one aggregate, then unpivot)."""
    if not cols:
        return empty_findings(df.sparkSession)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], list(cols), "column_name", "n_rows")
    return long.where(F.col("n_rows") > 0).select(
        F.lit(table).alias("table_name"),
        F.lit("not_null").alias("rule"),
        "column_name",
        F.lit(None).cast("string").alias("value"),
        F.col("n_rows").cast("bigint"),
    )


def _bound_checks(widths: Mapping[str, int], money: Sequence[str]) -> list[tuple[str, str, Column]]:
    checks = [("width", c, F.octet_length(F.col(c)) > n) for c, n in widths.items()]
    return checks + [("money", c, F.abs(F.col(c)) >= F.lit(MONEY_LIMIT)) for c in money]


def audit_bounds(df: DataFrame, table: str, widths: Mapping[str, int], money: Sequence[str] = ()) -> DataFrame:
    """Texts over their width in UTF-8 bytes, and money values of magnitude 10^8 or more. NULL passes."""
    return _pairs_findings(df, table, _bound_checks(widths, money))


def audit_foreign_key(child: DataFrame, table: str, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no parent row. Every referencing row counts.

    Both sides are counted by value in one aggregate, which holds each value
    once; a join would also sort both sides in the same task.
    """
    values = child.select(F.col(col).alias("value"), F.lit(1).alias("_pm_refers")).union(parent.select(key, F.lit(0)))
    counted = values.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.sum("_pm_refers").alias("n_rows"), F.min("_pm_refers").alias("_pm_orphan")
    )
    return counted.where(F.col("_pm_orphan") == 1).select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"), _as_text(F.col("value")).alias("value"), "n_rows"
    )


def _code_check(col: str, codes: Sequence[int]) -> tuple[str, str, Column]:
    return "foreign_key", col, F.col(col).isNotNull() & ~F.col(col).isin(*codes)


def audit_codes(child: DataFrame, table: str, col: str, codes: Sequence[int]) -> DataFrame:
    """Non-NULL child values outside a fixed code list (a foreign key to a code table)."""
    return _pairs_findings(child, table, [_code_check(col, codes)])


def audit_lookup(probe: DataFrame, probe_key: Column, dim: DataFrame, dim_key: str, table: str, column_name: str) -> DataFrame:
    """Looked-up keys that match two or more rows of ``dim``; only keys actually probed count."""
    repeated = (
        dim.where(F.col(dim_key).isNotNull())
        .groupBy(F.col(dim_key).alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    # Distinct, so that a key on a large share of the rows is one row in the join.
    probed = probe.select(probe_key.alias("value")).where(F.col("value").isNotNull()).distinct()
    return repeated.join(probed, "value", "left_semi").select(
        F.lit(table).alias("table_name"), F.lit("ambiguous_lookup").alias("rule"), F.lit(column_name).alias("column_name"), "value", "n_rows"
    )


def summarize(findings: DataFrame) -> list:
    """One line per rule and column: total rows and one example value (bounded by the number of rules)."""
    return (
        findings.groupBy("table_name", "rule", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("value").alias("example"))
        .orderBy("table_name", "rule", "column_name")
        .collect()
    )


# ---------------------------------------------------------------- whole-model audits


def _names(names: Mapping[str, str] | None) -> Mapping[str, str]:
    return {t: (names or {}).get(t, t) for t in MODEL_SCHEMAS}


def model_unique(m: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> DataFrame:
    n = _names(names)
    return union_all([audit_unique(m[t], n[t], cols) for t, cols in UNIQUE_COLUMNS.items()])


def model_not_null(m: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> DataFrame:
    n = _names(names)
    return union_all([audit_not_null(m[t], n[t], cols) for t, cols in REQUIRED_COLUMNS.items()])


CODES = {"order_status": [c for c, _ in ORDER_STATUS_CODES], "invoice_status": [c for c, _ in INVOICE_STATUS_CODES]}


def _table_references(m: Mapping[str, DataFrame], n: Mapping[str, str]) -> list[DataFrame]:
    return [audit_foreign_key(m[child], n[child], col, m[parent], key) for child, col, parent, key in FOREIGN_KEYS if parent not in CODES]


def model_foreign_keys(m: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> DataFrame:
    """Every foreign key of the model; code-list references are checked against the fixed codes."""
    n = _names(names)
    codes = [audit_codes(m[child], n[child], col, CODES[parent]) for child, col, parent, _ in FOREIGN_KEYS if parent in CODES]
    return union_all(codes + _table_references(m, n))


def _money(table: str) -> list[str]:
    return [MONEY_COLUMNS[table]] if table in MONEY_COLUMNS else []


def _wide_money(df: DataFrame, table: str) -> DataFrame:
    """Money wide enough to be compared with its limit."""
    return df.withColumns({c: F.col(c).cast("decimal(38,2)") for c in _money(table)})


def model_bounds(m: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> DataFrame:
    n = _names(names)
    return union_all([audit_bounds(_wide_money(m[t], t), n[t], widths, _money(t)) for t, widths in TEXT_WIDTHS.items()])


def model_rows(m: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> DataFrame:
    """Every rule that a row can break by itself, NULLs, widths, money and codes, in one scan of each table."""
    n = _names(names)
    frames = []
    for t in [t for t in MODEL_SCHEMAS if t in REQUIRED_COLUMNS or t in TEXT_WIDTHS]:
        checks = [("not_null", c, F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(t, ())]
        checks += _bound_checks(TEXT_WIDTHS.get(t, {}), _money(t) if t in TEXT_WIDTHS else [])
        checks += [_code_check(col, CODES[parent]) for child, col, parent, _ in FOREIGN_KEYS if child == t and parent in CODES]
        frames.append(_pairs_findings(_wide_money(m[t], t), n[t], checks))
    return union_all(frames)


def audit_model(m: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> DataFrame:
    """Every integrity check over the model at once; no rows means the model passes."""
    return union_all([model_unique(m, names), model_rows(m, names), *_table_references(m, _names(names))])
