"""Which traded instruments have quotes, and which fills that leaves scoreable.

An instrument key is ``(isin, venue)`` on the trade side and ``(isin, primary_mic)``
on the quote side; keys with a null part never match. Key sets are bounded by listings
times markets. Callers that filter wide or very many rows by a key set write the set
down first (:func:`fillscope.session.staged`): Spark then knows its size while planning and
broadcasts it if it fits, so the rows themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions import instrument_key
from fillscope.operators.seconds import KEY, KEY_TIME


def non_null_key(df: DataFrame) -> DataFrame:
    """Rows with both an ISIN and a venue."""
    return df.where(F.col("isin").isNotNull() & F.col("venue").isNotNull())


def traded_keys(trades: DataFrame) -> DataFrame:
    """Distinct non-null ``(isin, venue)`` of fills."""
    return non_null_key(trades.select(*KEY)).distinct()


def quoted_keys_of(keyed_quotes: DataFrame) -> DataFrame:
    """Distinct non-null ``(isin, primary_mic)`` of quote updates, named ``(isin, venue)``."""
    return non_null_key(
        keyed_quotes.select("isin", F.col("primary_mic").alias("venue"))
    ).distinct()


def covered_instruments(traded: DataFrame, quoted: DataFrame) -> DataFrame:
    """Keys both traded and quoted, with their ``isin_venue`` string."""
    both = traded.join(quoted, list(KEY), "left_semi")
    return both.select(*KEY, instrument_key("isin", "venue").alias("isin_venue"))


def coverage_counts(traded: DataFrame, quoted: DataFrame) -> DataFrame:
    """One row: distinct traded keys, distinct quoted keys and keys in both.

    Both inputs must already be distinct key sets. One full outer join and one
    global aggregate; an empty input gives zeros.
    """
    t = traded.withColumn("_traded", F.lit(True))
    q = quoted.withColumn("_quoted", F.lit(True))
    both = t.join(q, list(KEY), "full")
    return both.agg(
        F.count("_traded").alias("traded_keys"),
        F.count("_quoted").alias("quoted_keys"),
        F.count(F.when(F.col("_traded") & F.col("_quoted"), 1)).alias("matched_keys"),
    )


def quoted_trades(trades: DataFrame, quoted: DataFrame) -> DataFrame:
    """Fills whose non-null ``(isin, venue)`` has a quote at any time."""
    return trades.join(quoted, list(KEY), "left_semi").select(*trades.columns)


def covered_seconds(trades: DataFrame, quoted: DataFrame) -> DataFrame:
    """Distinct ``(isin, venue, time)`` of fills whose key has a quote at any time.

    A null time counts as a second of its own, so that fills without a trade time
    keep their place. Only these three columns are shuffled.
    """
    return non_null_key(trades.select(*KEY_TIME)).distinct().join(quoted, list(KEY), "left_semi")


def at_second(trades: DataFrame, seconds: DataFrame) -> DataFrame:
    """Fills whose ``(isin, venue, time)`` is in ``seconds``, with its other columns.

    A null time matches a null time. This is the one shuffle of whole fill rows.
    """
    renamed = seconds.withColumnsRenamed({c: f"_at_{c}" for c in KEY_TIME})
    same = (
        (F.col("isin") == F.col("_at_isin"))
        & (F.col("venue") == F.col("_at_venue"))
        & F.col("time").eqNullSafe(F.col("_at_time"))
    )
    return trades.join(renamed, same).drop(*(f"_at_{c}" for c in KEY_TIME))


def uncovered_trades(trades: DataFrame, quoted: DataFrame) -> DataFrame:
    """Fills with a null key part or a key that has no quote; the complement of
    :func:`quoted_trades`."""
    return trades.join(quoted, list(KEY), "left_anti").select(*trades.columns)


def coverage_by_venue(trades: DataFrame, quoted: DataFrame) -> DataFrame:
    """Per non-null venue: its fills, and how many of them have a quoted key.

    Fills are counted per key before anything is joined.
    """
    marked = quoted.withColumn("_covered", F.lit(1))
    per_key = trades.where(F.col("venue").isNotNull()).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(marked, list(KEY), "left").groupBy("venue").agg(
        F.sum("_n").alias("num_trades"),
        F.coalesce(F.sum(F.when(F.col("_covered") == 1, F.col("_n"))), F.lit(0)).alias("covered_trades"),
    )


def traded_quotes(keyed_quotes: DataFrame, traded: DataFrame) -> DataFrame:
    """Quote updates whose ``(isin, primary_mic)`` was traded."""
    keys = traded.select("isin", F.col("venue").alias("primary_mic"))
    kept = keyed_quotes.join(keys, ["isin", "primary_mic"], "left_semi")
    return kept.select(*keyed_quotes.columns)


# DuckDB SQL stating what the coverage queries return.

_KEY_SETS = """WITH traded AS (
  SELECT DISTINCT isin, venue FROM executions
  WHERE phase = 'CONTINUOUS_TRADING' AND isin IS NOT NULL AND venue IS NOT NULL
),
quoted AS (
  SELECT DISTINCT r.isin AS isin, q.primary_mic AS venue
  FROM marketdata q JOIN refdata r ON q.listing_id = r.id
  WHERE q.market_state = 'CONTINUOUS_TRADING'
    AND r.isin IS NOT NULL AND q.primary_mic IS NOT NULL
),
continuous AS (SELECT * FROM executions WHERE phase = 'CONTINUOUS_TRADING')
"""

COVERED_INSTRUMENTS_SQL = _KEY_SETS + """SELECT isin, venue, isin || '_' || venue AS isin_venue
FROM traded WHERE (isin, venue) IN (SELECT (isin, venue) FROM quoted)"""

COVERAGE_COUNTS_SQL = _KEY_SETS + """SELECT (SELECT count(*) FROM traded) AS traded_keys,
       (SELECT count(*) FROM quoted) AS quoted_keys,
       (SELECT count(*) FROM traded t
        WHERE EXISTS (SELECT 1 FROM quoted q WHERE q.isin = t.isin AND q.venue = t.venue))
         AS matched_keys"""

COVERAGE_BY_VENUE_SQL = _KEY_SETS + """SELECT c.venue, count(*) AS num_trades,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM quoted q WHERE q.isin = c.isin AND q.venue = c.venue)) AS covered_trades
FROM continuous c
WHERE c.venue IS NOT NULL
GROUP BY c.venue"""

QUOTED_TRADES_SQL = _KEY_SETS + """SELECT c.* FROM continuous c
WHERE EXISTS (SELECT 1 FROM quoted q WHERE q.isin = c.isin AND q.venue = c.venue)"""

UNCOVERED_EXECUTIONS_SQL = _KEY_SETS + """SELECT c.* FROM continuous c
WHERE NOT EXISTS (SELECT 1 FROM quoted q WHERE q.isin = c.isin AND q.venue = c.venue)"""

TRADED_QUOTES_SQL = _KEY_SETS + """SELECT q.*, r.isin AS isin
FROM marketdata q LEFT JOIN refdata r ON q.listing_id = r.id
WHERE q.market_state = 'CONTINUOUS_TRADING'
  AND EXISTS (SELECT 1 FROM traded t WHERE t.isin = r.isin AND t.venue = q.primary_mic)"""
