"""Activity profile of the fills: totals, venue-by-date counts, and their estimates.

The exact counts shuffle distinct values. The estimates use theta sketches, which
are built per task and merged, so only one small sketch per task and group crosses
the network however many rows there are; a repeated row never raises an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions import as_wall_clock, calendar_date, epoch_second
from fillscope.operators.validation import in_phase

# log2 of the theta sketch size: 2^14 retained hashes, exact below about that many
# distinct values and about 0.8% relative standard error above it.
SKETCH_LG_ENTRIES = 14
# The intersection of two key sets much larger than what they share needs a finer sketch.
COVERAGE_LG_ENTRIES = 17
# One-row estimates merge the sketches of many tasks in this many groups first.
MERGE_GROUPS = 64


def execution_totals(executions: DataFrame) -> DataFrame:
    """One row: distinct non-null ``trade_id`` values and distinct non-null venues."""
    return executions.agg(
        F.count_distinct("trade_id").alias("num_executions"),
        F.count_distinct("venue").alias("num_venues"),
    )


def venue_activity(executions: DataFrame) -> DataFrame:
    """Fills with a non-null id per venue and calendar date of the unrounded trade time.

    Rows with a null venue or time are left out; repeated rows each count. Ordered by
    venue, then date.
    """
    date = calendar_date(as_wall_clock(executions.schema["tradetime"].dataType, "tradetime"))
    return (
        executions.where(F.col("venue").isNotNull())
        .select("venue", date.alias("date"), "trade_id")
        .where(F.col("date").isNotNull())
        .groupBy("venue", "date")
        .agg(F.count("trade_id").alias("num_trades"))
        .orderBy("venue", "date")
    )


def continuous_count(executions: DataFrame) -> DataFrame:
    """One row: the number of continuous-trading fills, repeats included."""
    return in_phase(executions).agg(F.count(F.lit(1)).alias("num_continuous"))


def _estimate(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")


def _sketch(c: Column | str) -> Column:
    return F.theta_sketch_agg(c, SKETCH_LG_ENTRIES)


def _sketched(df: DataFrame, values: dict[str, Column], lg_entries: int) -> DataFrame:
    """One row of sketches, merged in two levels so that no task receives one from every other."""
    rows = df.select(
        *(v.alias(n) for n, v in values.items()),
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group"),
    )
    parts = rows.groupBy("_group").agg(*(F.theta_sketch_agg(n, lg_entries).alias(n) for n in values))
    return parts.agg(*(F.theta_union_agg(n, lg_entries).alias(n) for n in values))


def _never_empty(df: DataFrame, c: str) -> Column:
    """Sketches ignore empty strings, so text gets a character in front; null stays null."""
    return F.concat(F.lit("="), F.col(c)) if dict(df.dtypes)[c] == "string" else F.col(c)


def approx_execution_totals(executions: DataFrame) -> DataFrame:
    """Estimated distinct ``trade_id`` values and distinct venues."""
    values = {c: _never_empty(executions, c) for c in ("trade_id", "venue")}
    sketches = _sketched(executions, values, SKETCH_LG_ENTRIES)
    return sketches.select(
        F.coalesce(_estimate("trade_id"), F.lit(0)).alias("num_executions"),
        F.coalesce(_estimate("venue"), F.lit(0)).alias("num_venues"),
    )


def key_token(isin: Column | str, venue: Column | str) -> Column:
    """An unambiguous single value for an ``(isin, venue)`` pair: the ISIN's length
    prefix tells where it ends, whatever characters either part holds."""
    isin = F.col(isin) if isinstance(isin, str) else isin
    venue = F.col(venue) if isinstance(venue, str) else venue
    return F.concat(F.length(isin).cast("string"), F.lit(":"), isin, venue)


def approx_coverage_counts(traded_rows: DataFrame, quoted_rows: DataFrame) -> DataFrame:
    """Estimated distinct traded keys, quoted keys and keys in both.

    ``traded_rows`` carry ``(isin, venue)`` and ``quoted_rows`` ``(isin, primary_mic)``,
    one row per fill or quote. Both sides are sketched in a single aggregation over
    their union; the matched count is the estimate of the sketches' intersection.
    """
    traded = traded_rows.select(key_token("isin", "venue").alias("_key"), F.lit(True).alias("_t"))
    quoted = quoted_rows.select(
        key_token("isin", "primary_mic").alias("_key"), F.lit(False).alias("_t")
    )
    values = {
        "traded": F.when(F.col("_t"), F.col("_key")),
        "quoted": F.when(~F.col("_t"), F.col("_key")),
    }
    sketches = _sketched(traded.unionByName(quoted), values, COVERAGE_LG_ENTRIES)
    zero = F.lit(0)
    return sketches.select(
        F.coalesce(_estimate("traded"), zero).alias("traded_keys"),
        F.coalesce(_estimate("quoted"), zero).alias("quoted_keys"),
        F.coalesce(_estimate(F.theta_intersection("traded", "quoted")), zero).alias("matched_keys"),
    )


def approx_trade_seconds_per_key(trades_with_second: DataFrame) -> DataFrame:
    """Per non-null ``(isin, venue)``: estimated distinct seconds with a fill."""
    rows = trades_with_second.where(
        F.col("isin").isNotNull() & F.col("venue").isNotNull() & F.col("time").isNotNull()
    )
    return rows.groupBy("isin", "venue").agg(
        _estimate(_sketch(epoch_second("time"))).alias("num_seconds")
    )


# DuckDB SQL stating what the exact profile queries return.

EXECUTION_TOTALS_SQL = """SELECT count(DISTINCT trade_id) AS num_executions,
       count(DISTINCT venue) AS num_venues
FROM executions"""

VENUE_ACTIVITY_SQL = """SELECT venue, CAST(tradetime AS DATE) AS date, count(trade_id) AS num_trades
FROM executions
WHERE venue IS NOT NULL AND tradetime IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2"""

CONTINUOUS_COUNT_SQL = """SELECT count(*) AS num_continuous
FROM executions WHERE phase = 'CONTINUOUS_TRADING'"""
