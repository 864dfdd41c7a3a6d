"""Phase filters and data-quality checks on fills and quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.session import staged

CONTINUOUS_TRADING = "CONTINUOUS_TRADING"


def in_phase(executions: DataFrame, phase: str | None = CONTINUOUS_TRADING) -> DataFrame:
    """Fills of one trading phase, compared exactly: case and blanks count, null never matches.
    Without a phase (``None``), all fills.

    Written as a plain equality so that Spark pushes it into the Parquet scan.
    """
    return executions if phase is None else executions.where(F.col("phase") == F.lit(phase))


def in_market_state(marketdata: DataFrame, state: str = CONTINUOUS_TRADING) -> DataFrame:
    """Quote updates made in one market state, compared exactly."""
    return marketdata.where(F.col("market_state") == F.lit(state))


def duplicate_values(
    df: DataFrame, keys: Sequence[str], count_name: str = "num_rows"
) -> DataFrame:
    """Key values held by two or more rows, with how many rows hold each.

    Null is one value, so two rows with a null key are a repeat. The count is
    combined map-side before the shuffle, so a hot key costs one partial row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_rows(df: DataFrame, count_name: str = "num_rows") -> DataFrame:
    """Whole rows that occur more than once; null equals null and NaN equals NaN.

    Few rows repeat, so hashes are counted first and only rows whose hash repeats are
    compared in full.
    """
    # Adding zero turns -0.0 into 0.0, which the full comparison treats as equal.
    values = [F.col(c) + 0.0 if t in ("float", "double") else F.col(c) for c, t in df.dtypes]
    repeated = staged(
        df.select(F.xxhash64(*values).alias("_hash")).groupBy("_hash").count().where("count > 1").select("_hash"),
        "duplicate_rows",
    )
    suspects = df.withColumn("_hash", F.xxhash64(*values)).join(repeated, "_hash", "left_semi")
    return duplicate_values(suspects, df.columns, count_name)


def split_by_agreement(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row per value of ``key`` whose rows are all equal, and all rows of the other values.

    Null is one value; null equals null and NaN equals NaN. Most values have one row, so only
    repeated ones are grouped; a group is reduced to its smallest and largest row map-side.
    """
    repeated = staged(duplicate_values(df.select(key), [key]).select(F.col(key).alias("_key")), "repair")
    same = F.col(key).eqNullSafe(F.col("_key"))
    row = F.struct(*df.columns)
    groups = df.join(repeated, same, "left_semi").groupBy(F.col(key).alias("_key"))
    judged = staged(
        groups.agg(F.min(row).alias("row"), F.max(row).alias("last")).select(
            "_key", "row", (F.col("row") == F.col("last")).alias("agree")
        ),
        "repair",
    )
    single = df.join(repeated, same, "left_anti")
    agreed = single.unionByName(judged.where("agree").select("row.*"))
    return agreed, df.join(judged.where("NOT agree").select("_key"), same, "left_semi")


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail with ``ValueError`` if a key value repeats, null counting as a value.

    Runs one distributed aggregation and stops at the first repeat it sees. Returns
    ``df`` unchanged so that it chains with ``DataFrame.transform``.
    """
    repeats = duplicate_values(df, keys).limit(5).collect()
    if repeats:
        shown = ", ".join(str(tuple(r)) for r in repeats)
        raise ValueError(f"{list(keys)} is not unique; repeated values (key..., rows): {shown}")
    return df


def require_same_type(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> None:
    """Fail if two columns that will be compared have different types.

    Spark would coerce a wall-clock timestamp to a zoned one silently; the job
    refuses instead.
    """
    lt = left.schema[left_col].dataType
    rt = right.schema[right_col].dataType
    if lt != rt:
        raise TypeError(f"time columns differ in type: {left_col} is {lt}, {right_col} is {rt}")


# DuckDB SQL stating what the filter and duplicate queries return.

FILTER_PHASE_SQL = "SELECT * FROM executions WHERE phase = 'CONTINUOUS_TRADING'"

CONTINUOUS_QUOTES_SQL = "SELECT * FROM marketdata WHERE market_state = 'CONTINUOUS_TRADING'"

DUPLICATE_TRADE_IDS_SQL = """SELECT trade_id, count(*) AS num_rows
FROM executions GROUP BY trade_id HAVING count(*) > 1"""

REPAIR_EXECUTIONS_SQL = """SELECT DISTINCT * FROM executions
WHERE coalesce(trade_id, -1) IN (
  SELECT coalesce(trade_id, -1) FROM (SELECT DISTINCT * FROM executions)
  GROUP BY trade_id HAVING count(*) = 1)"""

DUPLICATE_EXECUTION_ROWS_SQL = """SELECT trade_id, order_id, isin, venue, tradetime, phase, quantity,
       price, trader_note, count(*) AS num_rows
FROM executions
GROUP BY ALL
HAVING count(*) > 1"""
