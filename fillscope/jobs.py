"""Ready-to-run jobs: each takes a session and the folder holding the three tables.

``tables_dir`` holds ``executions.parquet``, ``marketdata.parquet`` and
``refdata.parquet`` (files or folders). Each job reads what it needs, lower-cases
column names, and returns a lazy ``DataFrame``; only the jobs that validate or
write (``clean_executions``, ``sink_csv``, ``execution_report``) run actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions import calendar_date, instrument_key, mid_price, trade_side
from fillscope.functions.timing import as_wall_clock
from fillscope.operators import coverage, listings, profile, seconds, ticks, validation
from fillscope.plans import best_execution, context, diagnostics, impact, markets, positions, quality, report
from fillscope.session import replace_table, run_dir, staged
from fillscope.sources import csv as csv_sink
from fillscope.sources.tables import (
    EXECUTIONS,
    MARKETDATA,
    REFDATA,
    market_tables,
    read_named_table,
)


def _executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, EXECUTIONS)


def _marketdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, MARKETDATA)


def _refdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, REFDATA)


def _quoted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.quoted_keys_of(
        quality.keyed_quotes(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))
    )


def _covered_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct seconds of covered continuous fills. Only these meet the quoted keys, so the fills
    of a busy instrument never gather in one task."""
    trades = quality.timed_trades(_executions(spark, tables_dir))
    return coverage.covered_seconds(trades, _quoted_keys(spark, tables_dir)).where("time IS NOT NULL")


# Loading and single-column derivations ------------------------------------------


def load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing reference data, read whole with lower-cased column names."""
    return _refdata(spark, tables_dir)


def filter_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills in the continuous-trading phase, compared exactly."""
    return validation.in_phase(_executions(spark, tables_dir))


def continuous_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote updates in the continuous-trading market state, compared exactly."""
    return validation.in_market_state(_marketdata(spark, tables_dir))


def trade_side_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fill's side code: 2 for a negative quantity, else 1."""
    ex = _executions(spark, tables_dir)
    return ex.select("trade_id", "quantity", trade_side("quantity").alias("side"))


def instrument_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fill's ``isin_venue`` key string."""
    ex = _executions(spark, tables_dir)
    return ex.select("trade_id", "isin", "venue", instrument_key("isin", "venue").alias("isin_venue"))


def trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fill's calendar date and rounded second (which can fall on the next day)."""
    ex = seconds.with_second(_executions(spark, tables_dir), "tradetime")
    wall = as_wall_clock(ex.schema["tradetime"].dataType, "tradetime")
    return ex.select("trade_id", "tradetime", calendar_date(wall).alias("date"), "time")


def bucket_trade_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fill with ``time``, its trade time rounded to the second (halves to even)."""
    return seconds.with_second(_executions(spark, tables_dir), "tradetime")


def bucket_quote_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote update with ``time``, its timestamp rounded to the second."""
    return seconds.with_second(_marketdata(spark, tables_dir), "event_timestamp")


# Profile and validation -----------------------------------------------------------


def execution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.execution_totals(_executions(spark, tables_dir))


def venue_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.venue_activity(_executions(spark, tables_dir))


def continuous_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.continuous_count(_executions(spark, tables_dir))


def duplicate_trade_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade ids held by more than one fill, any phase, null included."""
    return validation.duplicate_values(_executions(spark, tables_dir), ["trade_id"])


def duplicate_execution_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole fill rows that occur more than once."""
    return validation.duplicate_rows(_executions(spark, tables_dir))


def clean_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous fills; fails if a trade id repeats among them."""
    continuous = validation.in_phase(_executions(spark, tables_dir))
    return validation.require_unique(continuous, ["trade_id"])


def repair_executions(
    spark: SparkSession, tables_dir: str, quarantine: str = "quarantined_executions"
) -> DataFrame:
    """Fills with one row per trade id: replays are dropped, contradicting rows set aside.

    All rows of an id whose rows differ can be read as the table ``quarantine``, in place of the last
    run's.
    """
    agreed, contradicting = validation.split_by_agreement(_executions(spark, tables_dir), "trade_id")
    replace_table(contradicting, quarantine)
    return agreed


def approx_execution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_execution_totals(_executions(spark, tables_dir))


def approx_trade_seconds_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_trade_seconds_per_key(quality.timed_trades(_executions(spark, tables_dir)))


def approx_coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    traded = validation.in_phase(_executions(spark, tables_dir))
    quoted = quality.keyed_quotes(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))
    return profile.approx_coverage_counts(traded, quoted)


def clean_quotes(spark: SparkSession, tables_dir: str, quarantine: str = "bad_ticks") -> DataFrame:
    """Continuous quotes, each once, without bad ticks; those can be read as the table ``quarantine``."""
    kept, bad = ticks.split_bad_ticks(validation.in_market_state(_marketdata(spark, tables_dir)))
    replace_table(bad, quarantine)
    return kept


# Reference data --------------------------------------------------------------------


def join_trade_refdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fill with its listings' primary ticker and market (fan-out kept)."""
    return listings.attach_listing(_executions(spark, tables_dir), _refdata(spark, tables_dir))


def enrich_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous fills with side, primary ticker and primary market."""
    continuous = validation.in_phase(_executions(spark, tables_dir))
    with_side = continuous.withColumn("side", trade_side("quantity"))
    return listings.attach_listing(with_side, _refdata(spark, tables_dir))


def enrich_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote update with its listing's isin, id, currency and primary ticker."""
    return listings.attach_instrument(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))


def duplicate_listing_isins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.duplicate_listing_isins(_refdata(spark, tables_dir))


def unknown_quote_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.unknown_quote_listings(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))


# Coverage ---------------------------------------------------------------------------


def _traded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.traded_keys(validation.in_phase(_executions(spark, tables_dir)))


def covered_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.covered_instruments(
        _traded_keys(spark, tables_dir), _quoted_keys(spark, tables_dir)
    )


def coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.coverage_counts(_traded_keys(spark, tables_dir), _quoted_keys(spark, tables_dir))


def coverage_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    continuous = validation.in_phase(_executions(spark, tables_dir))
    return coverage.coverage_by_venue(continuous, _quoted_keys(spark, tables_dir))


def quoted_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    continuous = validation.in_phase(_executions(spark, tables_dir))
    return coverage.quoted_trades(continuous, staged(_quoted_keys(spark, tables_dir), "keys"))


def uncovered_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    continuous = validation.in_phase(_executions(spark, tables_dir))
    return coverage.uncovered_trades(continuous, staged(_quoted_keys(spark, tables_dir), "keys"))


def traded_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = quality.keyed_quotes(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))
    return coverage.traded_quotes(quotes, staged(_traded_keys(spark, tables_dir), "keys"))


# Seconds and quotes -----------------------------------------------------------------


def _best_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.best_quotes(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))


def best_quote_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest bid and lowest ask per isin, market and second of continuous quotes."""
    best = _best_quotes(spark, tables_dir).where("time IS NOT NULL")
    return best.withColumnRenamed("venue", "primary_mic")


def second_mid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = best_quote_per_second(spark, tables_dir)
    return best.withColumn("mid_price", mid_price("best_bid", "best_ask"))


def quote_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.quote_neighbours(_best_quotes(spark, tables_dir))


def distinct_trade_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seconds.trade_seconds(quality.timed_trades(_executions(spark, tables_dir)))


def probe_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seconds.probe_seconds(_covered_seconds(spark, tables_dir))


def probe_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous quote rows whose rounded second is a probe second of their key.

    All continuous fills give probes: a key without quotes matches no quote.
    """
    trades = quality.timed_trades(_executions(spark, tables_dir))
    probes = seconds.probe_seconds(seconds.trade_second_rows(trades))
    probes = probes.withColumnRenamed("venue", "primary_mic")
    quotes = quality.keyed_quotes(_marketdata(spark, tables_dir), _refdata(spark, tables_dir))
    timed = seconds.with_second(quotes, "event_timestamp")
    kept = timed.join(probes, ["isin", "primary_mic", "time"], "left_semi")
    return kept.select(*timed.columns)


def quote_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained quote seconds near continuous fills, with positional neighbours.

    Seconds of all continuous fills serve as probes: a key without quotes retains
    nothing, so only covered keys appear.
    """
    best = _best_quotes(spark, tables_dir)
    trades = quality.timed_trades(_executions(spark, tables_dir))
    ctx = context.positional_context(best, seconds.trade_second_rows(trades))
    return ctx.select(*context.CONTEXT_COLUMNS)


def quote_context_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every second of a covered continuous fill, with exact neighbour seconds."""
    ctx = context.exact_context(_best_quotes(spark, tables_dir), _covered_seconds(spark, tables_dir))
    return ctx.select(*context.CONTEXT_COLUMNS)


# Scoring -----------------------------------------------------------------------------


def own_second_slippage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = market_tables(spark, tables_dir)
    return quality.own_second_slippage(t.executions, t.marketdata, t.refdata)


def execution_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = market_tables(spark, tables_dir)
    return quality.execution_quality(t.executions, t.marketdata, t.refdata)


def execution_quality_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = market_tables(spark, tables_dir)
    return quality.execution_quality(t.executions, t.marketdata, t.refdata, neighbours="exact")


def execution_quality_null_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = market_tables(spark, tables_dir)
    return quality.execution_quality(t.executions, t.marketdata, t.refdata, zero_spread="null")


def all_phase_quality(spark: SparkSession, tables_dir: str, phase: str | None = None) -> DataFrame:
    """Score the fills of every phase, or of the one given, against continuous quotes."""
    t = market_tables(spark, tables_dir)
    return quality.execution_quality(t.executions, t.marketdata, t.refdata, phase=phase)


def _diagnostic_inputs(spark: SparkSession, tables_dir: str):
    t = market_tables(spark, tables_dir)
    trades = quality.timed_trades(t.executions)
    return trades, quality.best_quotes(t.marketdata, t.refdata), t.refdata


def report_exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.report_exception_counts(*_diagnostic_inputs(spark, tables_dir))


def report_rows_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.report_rows_per_key(*_diagnostic_inputs(spark, tables_dir))


def report_by_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing and day: report rows and rows without a quote in their own second."""
    return diagnostics.report_by_listing(*_diagnostic_inputs(spark, tables_dir))


def order_slippage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent order: report rows, scored rows, filled quantity, size-weighted slippage."""
    return diagnostics.order_slippage_summary(*_diagnostic_inputs(spark, tables_dir))


def venue_slippage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue and day: report rows, scored rows, fills at or better than mid, mean slippage."""
    return diagnostics.venue_slippage_summary(*_diagnostic_inputs(spark, tables_dir))


def slippage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue and day, and per venue, the median and the tails of slippage."""
    return diagnostics.slippage_quantiles(*_diagnostic_inputs(spark, tables_dir))


def neighbour_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.neighbour_mode_differences(*_diagnostic_inputs(spark, tables_dir))


def fill_markouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the mid moved for or against covered fills 1, 60 and 300 seconds later."""
    trades, best, _ = _diagnostic_inputs(spark, tables_dir)
    return best_execution.fill_markouts(trades, best, staged(_quoted_keys(spark, tables_dir), "keys"))


def order_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each parent order against the mid before its first fill."""
    return best_execution.order_shortfall(*_diagnostic_inputs(spark, tables_dir))


def venue_best_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue, fills better than, at and worse than the home market's touch."""
    return best_execution.venue_best_execution(*_diagnostic_inputs(spark, tables_dir))


def quoted_spread_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted quoted spread per instrument, market and day."""
    return best_execution.quoted_spread_by_day(_best_quotes(spark, tables_dir))


def order_life_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each parent order against the average mid over its life."""
    return best_execution.order_life_benchmark(*_diagnostic_inputs(spark, tables_dir))


def burst_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each burst of the desk's fills moved the market, and how much of the move stayed."""
    return impact.burst_impact(*_diagnostic_inputs(spark, tables_dir))


def off_market_fills(spark: SparkSession, tables_dir: str, limit_pct: float = 5) -> DataFrame:
    """Fills of any phase reported at a price far from the market."""
    fills = quality.timed_trades(_executions(spark, tables_dir), phase=None)
    return best_execution.off_market_fills(fills, _best_quotes(spark, tables_dir), _refdata(spark, tables_dir), limit_pct)


def consolidated_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best bid and ask of an instrument over all markets that list it in one currency."""
    return markets.consolidated_quotes(_best_quotes(spark, tables_dir), _refdata(spark, tables_dir))


def market_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which market of an instrument listed on several moves first."""
    return markets.market_lead_lag(_best_quotes(spark, tables_dir), _refdata(spark, tables_dir))


def _repaired_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade id, without those whose rows contradict each other."""
    return validation.split_by_agreement(_executions(spark, tables_dir), "trade_id")[0]


def daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realised profit and open position per instrument, currency and day."""
    return positions.daily_profit(_repaired_fills(spark, tables_dir), _refdata(spark, tables_dir))


def self_crossing_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills in which the desk may have bought from itself within a second."""
    return positions.self_crossing_fills(_repaired_fills(spark, tables_dir))


# Writing -------------------------------------------------------------------------------


def sink_csv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the execution report as a CSV folder and return it read back.

    Without ``output_path`` the folder is a new one under the session's shared folder.
    """
    path = output_path or run_dir(spark, "report_csv")
    report_df = execution_quality(spark, tables_dir)
    csv_sink.write_csv(report_df, path)
    return csv_sink.read_csv(spark, path, report_df.schema)


def execution_report(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The whole job (profile, validate, score, write CSV); returns the written report."""
    path = output_path or run_dir(spark, "execution_report")
    run = report.execution_report(spark, market_tables(spark, tables_dir), path)
    return run.report


# DuckDB SQL stating what the per-row derivations above return.

TRADE_SIDE_SQL = """SELECT trade_id, quantity, CASE WHEN quantity < 0 THEN 2 ELSE 1 END AS side
FROM executions"""

INSTRUMENT_KEYS_SQL = "SELECT trade_id, isin, venue, isin || '_' || venue AS isin_venue FROM executions"

TRADE_DATES_SQL = f"""SELECT trade_id, tradetime, CAST(tradetime AS DATE) AS date,
       {seconds.rounded_second_sql('tradetime')} AS time
FROM executions"""

ENRICH_EXECUTIONS_SQL = """SELECT e.*, CASE WHEN e.quantity < 0 THEN 2 ELSE 1 END AS side,
       r.primary_ticker AS primary_ticker, r.primary_mic AS primary_mic
FROM executions e LEFT JOIN refdata r ON e.isin IS NOT DISTINCT FROM r.isin
WHERE e.phase = 'CONTINUOUS_TRADING'"""
