"""Where a table of a folder lives."""

from __future__ import annotations


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.<fmt>``."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"
