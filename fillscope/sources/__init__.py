"""Sources and sinks: Parquet input tables and the CSV report folder."""

from fillscope.sources.csv import read_csv, write_csv
from fillscope.sources.tables import (
    EXECUTIONS,
    MARKETDATA,
    REFDATA,
    MarketTables,
    lowercase_columns,
    market_tables,
    read_named_table,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "EXECUTIONS",
    "MARKETDATA",
    "REFDATA",
    "MarketTables",
    "lowercase_columns",
    "market_tables",
    "read_csv",
    "read_named_table",
    "read_table",
    "require_columns",
    "table_path",
    "write_csv",
]
