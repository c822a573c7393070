"""Column name helpers for operators that pass through arbitrary input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until no lowercased column name in ``dfs`` starts with it."""
    while any(column.lower().startswith(name) for df in dfs for column in df.columns):
        name += "_"
    return name


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
