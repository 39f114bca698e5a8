"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``.sql`` file beside the operators computes one job's result from the raw tables,
registered as views under their own names (``staging_sales``, ``brand_dim``, ...). Files
that start from parsed staging rows use ``{parsed_staging}`` as that relation (or
``{parsed_staging_raw}``, which also keeps the raw text as ``raw_*`` columns), and files
over the tables built from the feed open with ``WITH {built_tables}`` (or
``{built_tables_v1}`` for the first rule version), which defines ``brands``,
``models``, ``colors``, ``customers`` and ``sales`` with ids in natural-key order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# Raw staging text kept next to the parsed fields by ``{parsed_staging_raw}``.
RAW_COLUMNS = ["raw_consumption", "raw_price", "raw_discount", "raw_date", "raw_person_name", "raw_auto", "raw_phone"]


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """Self-contained SQL for job ``name`` (the parsing step inlined where used)."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("built_tables_v1", "built_tables"):
        placeholder = "{" + part + "}"
        if placeholder in text:
            text = text.replace(placeholder, (SQL_DIR / f"_{part}.part").read_text())
    parsed = (SQL_DIR / "parsed_staging.sql").read_text()
    if "{parsed_staging_raw}" in text:
        with_raw = parsed.replace("  -- raw columns\n", ",\n  " + ", ".join(RAW_COLUMNS) + "\n")
        text = text.replace("{parsed_staging_raw}", f"({with_raw})")
    if "{parsed_staging}" in text:
        text = text.replace("{parsed_staging}", f"({parsed})")
    return text
