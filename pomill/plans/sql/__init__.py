"""DuckDB SQL stating what some jobs return, used to test the Spark jobs against an independent engine.

Each ``<job>.sql`` file in this folder selects over tables registered as views
under their stored names (``order_mgt``, ``po_suppliers``, ``purchase_orders``,
``order_lines``, ``invoices``).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL text, for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
