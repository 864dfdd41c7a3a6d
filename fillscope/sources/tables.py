"""Reading the three input tables of the job.

Inputs are Parquet. Their column names arrive in mixed case; the job works on
lower-case names and rejects a table whose names collide once lower-cased.
Columns beyond the ones the job needs pass through untouched.
"""

from __future__ import annotations

import os
from collections import Counter
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

EXECUTIONS = "executions"
MARKETDATA = "marketdata"
REFDATA = "refdata"

# Columns each job step reads, after lower-casing.
EXECUTION_COLUMNS = ("trade_id", "isin", "venue", "tradetime", "phase", "quantity", "price")
QUOTE_COLUMNS = (
    "listing_id",
    "event_timestamp",
    "primary_mic",
    "market_state",
    "best_bid_price",
    "best_ask_price",
)
LISTING_COLUMNS = ("id", "isin", "currency", "primary_ticker", "primary_mic")


class MarketTables(NamedTuple):
    """The fills, the top-of-book quote updates and the listing reference data."""

    executions: DataFrame
    marketdata: DataFrame
    refdata: DataFrame


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form; fail if two names then collide."""
    lowered = [name.lower() for name in df.columns]
    clashes = sorted(name for name, n in Counter(lowered).items() if n > 1)
    if clashes:
        raise ValueError(f"column names collide after lower-casing: {clashes}")
    return df.toDF(*lowered)


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail early, naming the table, when a column the job reads is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns {missing}; it has {df.columns}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table whole, with every column name lower-cased.

    Fails with ``ValueError`` when two stored names differ only in case: Spark's
    case-insensitive reader refuses such a file, and a case-sensitive session would
    otherwise hand both columns to :func:`lowercase_columns`.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "COLUMN_ALREADY_EXISTS" in str(err) or "AMBIGUOUS" in str(err):
            raise ValueError(f"column names collide after lower-casing in {path}") from err
        raise
    return lowercase_columns(df)


def read_named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name))


def market_tables(spark: SparkSession, tables_dir: str) -> MarketTables:
    """Load executions, marketdata and refdata from one folder, checking their columns."""
    executions = require_columns(
        read_named_table(spark, tables_dir, EXECUTIONS), EXECUTION_COLUMNS, EXECUTIONS
    )
    marketdata = require_columns(
        read_named_table(spark, tables_dir, MARKETDATA), QUOTE_COLUMNS, MARKETDATA
    )
    refdata = require_columns(
        read_named_table(spark, tables_dir, REFDATA), LISTING_COLUMNS, REFDATA
    )
    return MarketTables(executions, marketdata, refdata)


# DuckDB SQL stating what loading the listing reference data returns.
LOAD_TABLE_SQL = """SELECT id AS id, isin AS isin, currency AS currency,
       primary_ticker AS primary_ticker, primary_mic AS primary_mic
FROM refdata"""
