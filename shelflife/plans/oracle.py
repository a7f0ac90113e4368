"""DuckDB SQL that restates some operators' results.

Each file sits beside the operator it restates and computes the result at the
reporting instant 2024-02-01 00:00 UTC over views named after the tables.
Reports on the sales ledger are stated over its rows.
"""

from __future__ import annotations

from pathlib import Path

_OPERATORS = Path(__file__).resolve().parent.parent / "operators"
_LEDGER = "sales_ledger"


def reference_sql() -> dict[str, str]:
    """SQL text by operator."""
    texts = {path.stem: path.read_text() for path in sorted(_OPERATORS.glob("*.sql"))}
    for name, text in texts.items():
        if name != _LEDGER and f"{_LEDGER} " in text:
            texts[name] = f"WITH {_LEDGER} AS MATERIALIZED ({texts[_LEDGER]}) SELECT * FROM ({text})"
    return texts
