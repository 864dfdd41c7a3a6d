"""Streaming versions of the jobs: fills and quotes arrive as files over time.

Each job takes the folder of the three tables, where ``executions`` and
``marketdata`` may be folders that keep receiving Parquet files, and a work
folder for its checkpoints and landed results (a new one under the session's
shared folder when none is given; pass the same one again to resume). It
processes everything present, then returns the final result as a batch
``DataFrame`` read from what it landed.

Rows may arrive in any order and any time late, and none may be dropped, so no
event-time watermark is used and no state store grows with history: each
micro-batch lands its own partial aggregate (venue and day; trade id; instrument
and second), and reading merges the partials. Scores are kept too: each run scores only the
fills that its new rows can change (:mod:`fillscope.streaming.revisions`), so they are revised
until input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions import as_wall_clock, calendar_date
from fillscope.operators.seconds import quote_seconds
from fillscope.plans.quality import keyed_quotes, score_own_second, score_trades, timed_trades
from fillscope.session import run_dir
from fillscope.sources.tables import EXECUTIONS, MARKETDATA, REFDATA, read_named_table, table_path
from fillscope.streaming.landing import (
    land_batch_aggregates,
    read_batch_aggregates,
    stream_source,
)
from fillscope.streaming.revisions import current_scores, merged_seconds


def _work_dir(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return (work_dir or run_dir(spark, purpose)).rstrip("/")


def _fills(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return stream_source(spark, table_path(tables_dir, EXECUTIONS), max_files)


def venue_activity_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fills with a non-null id per venue and trade date, kept current as fills arrive."""
    work = _work_dir(spark, work_dir, "venue_activity_stream")
    fills = _fills(spark, tables_dir, max_files_per_trigger)
    date = calendar_date(as_wall_clock(fills.schema["tradetime"].dataType, "tradetime"))
    dated = (
        fills.where(F.col("venue").isNotNull())
        .select("venue", date.alias("date"), "trade_id")
        .where(F.col("date").isNotNull())
    )

    def count_per_venue_day(batch: DataFrame) -> DataFrame:
        return batch.groupBy("venue", "date").agg(F.count("trade_id").alias("num_trades"))

    out = f"{work}/venue_activity"
    land_batch_aggregates(
        dated, count_per_venue_day, out, f"{work}/checkpoints/venue_activity", "venue_activity"
    )
    merged = read_batch_aggregates(spark, out).groupBy("venue", "date")
    return merged.agg(F.sum("num_trades").alias("num_trades")).orderBy("venue", "date")


def duplicate_trade_ids_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trade ids seen in more than one fill so far, however far apart they arrive."""
    work = _work_dir(spark, work_dir, "duplicate_trade_ids_stream")
    fills = _fills(spark, tables_dir, max_files_per_trigger).select("trade_id")

    def count_per_id(batch: DataFrame) -> DataFrame:
        return batch.groupBy("trade_id").agg(F.count(F.lit(1)).alias("num_rows"))

    out = f"{work}/trade_id_counts"
    land_batch_aggregates(
        fills, count_per_id, out, f"{work}/checkpoints/trade_id_counts", "trade_id_counts"
    )
    merged = read_batch_aggregates(spark, out).groupBy("trade_id")
    totals = merged.agg(F.sum("num_rows").alias("num_rows"))
    return totals.where(F.col("num_rows") > 1)


def land_quote_seconds(
    spark: SparkSession, tables_dir: str, work: str, max_files_per_trigger: int | None = None
) -> str:
    """Land per-second best quotes from the quote stream; return the folder of the batches.

    Each micro-batch joins its quotes to the (fixed) reference data for their ISIN
    and reduces them to one row per instrument, market and second; readers take the
    maximum bid and minimum ask over the batches.
    """
    quotes = stream_source(spark, table_path(tables_dir, MARKETDATA), max_files_per_trigger)
    refdata = read_named_table(spark, tables_dir, REFDATA)

    def best_per_second(batch: DataFrame) -> DataFrame:
        return quote_seconds(keyed_quotes(batch, refdata))

    out = f"{work}/quote_seconds"
    land_batch_aggregates(
        quotes, best_per_second, out, f"{work}/checkpoints/quote_seconds", "quote_seconds"
    )
    return out


def land_trades(
    spark: SparkSession, tables_dir: str, work: str, max_files_per_trigger: int | None = None
) -> str:
    """Land continuous fills with their rounded second; return the folder of the batches."""
    trades = timed_trades(_fills(spark, tables_dir, max_files_per_trigger))
    out = f"{work}/trades"
    land_batch_aggregates(trades, lambda batch: batch, out, f"{work}/checkpoints/trades", "trades")
    return out


def best_quote_per_second_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-second best bid and ask per instrument and market, from a quote stream."""
    work = _work_dir(spark, work_dir, "best_quote_per_second_stream")
    landed = land_quote_seconds(spark, tables_dir, work, max_files_per_trigger)
    best = merged_seconds(read_batch_aggregates(spark, landed))
    return best.where(F.col("time").isNotNull()).select(
        "isin", F.col("venue").alias("primary_mic"), "time", "best_bid", "best_ask"
    )


def own_second_slippage_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Own-second slippage of covered continuous fills, from fill and quote streams."""
    work = _work_dir(spark, work_dir, "own_second_slippage_stream")
    quotes = land_quote_seconds(spark, tables_dir, work, max_files_per_trigger)
    trades = land_trades(spark, tables_dir, work, max_files_per_trigger)

    def score(fills: DataFrame, seconds: DataFrame, scored: DataFrame) -> DataFrame:
        return score_own_second(fills, seconds, scored=scored)

    return current_scores(spark, work, quotes, trades, score, reach=0)


def _quality_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None,
    max_files_per_trigger: int | None,
    neighbours: str,
    purpose: str,
) -> DataFrame:
    work = _work_dir(spark, work_dir, purpose)
    quotes = land_quote_seconds(spark, tables_dir, work, max_files_per_trigger)
    trades = land_trades(spark, tables_dir, work, max_files_per_trigger)
    refdata = read_named_table(spark, tables_dir, REFDATA)

    def score(fills: DataFrame, seconds: DataFrame, scored: DataFrame) -> DataFrame:
        base = [c for c in fills.columns if c != "time"]
        return score_trades(fills, seconds, refdata, base, neighbours, scored=scored)

    reach = 1 if neighbours == "exact" else None
    return current_scores(spark, work, quotes, trades, score, reach)


def execution_quality_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The execution report (positional neighbours) from fill and quote streams."""
    return _quality_stream(
        spark, tables_dir, work_dir, max_files_per_trigger, "positional", "execution_quality_stream"
    )


def execution_quality_exact_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The execution report with exact neighbours from fill and quote streams."""
    return _quality_stream(
        spark, tables_dir, work_dir, max_files_per_trigger, "exact", "execution_quality_exact_stream"
    )
