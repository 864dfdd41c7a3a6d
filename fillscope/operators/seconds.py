"""One-second buckets of trades and quotes.

The quote table is the largest input. It is reduced once, map-side first, to one
row per instrument key and second (:func:`quote_seconds`); everything later works
on that reduced table. Its output is hash-partitioned on ``(isin, venue, time)``,
and the lookups that follow join on exactly those columns, so Spark reuses that
partitioning instead of shuffling the quotes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions import (
    calendar_date,
    missing_if_nan,
    round_text_to_second,
    rounded_second,
    shift_seconds,
    text_to_wall_clock,
)

KEY = ("isin", "venue")
KEY_TIME = ("isin", "venue", "time")


def with_second(
    df: DataFrame, column: str, name: str = "time", time_format: str | None = None
) -> DataFrame:
    """Add ``name``: ``column`` parsed to a wall-clock timestamp and rounded to the second.

    Exact halves go to the even second; null stays null; no row is dropped. Text is read in
    ``time_format`` (a Spark datetime pattern) if given; text that does not match fails the query.
    """
    if name in df.columns:
        raise ValueError(f"input already has a column named {name!r}")
    if time_format:
        return df.withColumn(name, round_text_to_second(column, time_format))
    return df.withColumn(name, rounded_second(df.schema[column].dataType, column))


def with_text_times(fills: DataFrame, time_format: str) -> DataFrame:
    """Fills whose ``tradetime`` is text: read it, and add its ``date`` and rounded ``time``."""
    timed = with_second(fills, "tradetime", time_format=time_format)
    wall = timed.withColumn("tradetime", text_to_wall_clock("tradetime", time_format))
    return wall.select(*fills.columns, calendar_date("tradetime").alias("date"), "time")


def quote_seconds(keyed_quotes: DataFrame) -> DataFrame:
    """Best bid (maximum) and best ask (minimum) per ``(isin, venue, time)``.

    ``keyed_quotes`` are quote updates carrying the ``isin`` of their listing; the
    quote's own ``primary_mic`` becomes ``venue``. Each side is aggregated on its own,
    so a second can be locked or crossed. NaN counts as missing, and a side with no
    price is null while the row stays. Rows with a null ISIN or market are left out;
    a null time forms its own group, which later joins never match.
    """
    prices = keyed_quotes.where(
        F.col("isin").isNotNull() & F.col("primary_mic").isNotNull()
    ).select(
        "isin",
        F.col("primary_mic").alias("venue"),
        rounded_second(keyed_quotes.schema["event_timestamp"].dataType, "event_timestamp").alias(
            "time"
        ),
        missing_if_nan("best_bid_price").alias("bid"),
        missing_if_nan("best_ask_price").alias("ask"),
    )
    return prices.groupBy(*KEY_TIME).agg(
        F.max("bid").alias("best_bid"), F.min("ask").alias("best_ask")
    )


def quoted_keys(seconds: DataFrame) -> DataFrame:
    """Distinct ``(isin, venue)`` of the per-second quote table."""
    return seconds.select(*KEY).distinct()


def trade_second_rows(trades: DataFrame) -> DataFrame:
    """``(isin, venue, time)`` of every fill with all three set, repeats kept.

    Consumers that make their own result distinct take this instead of
    :func:`trade_seconds`, which saves a shuffle.
    """
    return trades.where(
        F.col("isin").isNotNull() & F.col("venue").isNotNull() & F.col("time").isNotNull()
    ).select(*KEY_TIME)


def trade_seconds(trades: DataFrame) -> DataFrame:
    """Distinct ``(isin, venue, time)`` of fills that carry a ``time`` column."""
    return trade_second_rows(trades).distinct()


def probe_seconds(seconds_of_trades: DataFrame) -> DataFrame:
    """Each trade second with the seconds just before and after, without repeats.

    ``seconds_of_trades`` may repeat a second; the one distinct at the end (partial
    aggregation first, so repeats combine map-side) covers both kinds of repeat.
    """
    offsets = F.array(*(shift_seconds("time", n) for n in (-1, 0, 1)))
    return (
        seconds_of_trades.select(*KEY, F.explode(offsets).alias("time"))
        .distinct()
    )


def within_probes(seconds: DataFrame, probes: DataFrame) -> DataFrame:
    """Rows of ``seconds`` whose ``(isin, venue, time)`` is a probe second.

    Over the per-second quote table, Catalyst moves this semi join below the
    aggregation only when the probe set is small enough to broadcast, so quotes are
    filtered before anything is shuffled. A probe set too large to broadcast stays
    above it: quotes are then reduced map-side first, and both sides reach the join
    already hash-partitioned on ``(isin, venue, time)``.
    """
    return seconds.join(probes, list(KEY_TIME), "left_semi")


# DuckDB SQL stating what the per-second queries return, over views named after the
# tables; tests compare the Spark plans with it.


def rounded_second_sql(c: str) -> str:
    """SQL for ``c`` rounded to the nearest second, exact halves to the even second."""
    return (
        f"(date_trunc('second', {c}) + to_seconds(CASE "
        f"WHEN microsecond({c}) % 1000000 > 500000 "
        f"OR (microsecond({c}) % 1000000 = 500000 AND second({c}) % 2 = 1) "
        f"THEN 1 ELSE 0 END))"
    )


def no_nan_sql(c: str) -> str:
    """SQL for ``c`` with NaN turned into NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def sql_with(ctes: list[str], select: str) -> str:
    """A query from named common table expressions and a final SELECT."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


KEYED_QUOTES_CTE = """keyed_quotes AS (
  SELECT q.*, r.isin AS isin
  FROM marketdata q LEFT JOIN refdata r ON q.listing_id = r.id
  WHERE q.market_state = 'CONTINUOUS_TRADING'
)"""

QUOTE_SECONDS_CTE = f"""quote_seconds AS (
  SELECT isin, primary_mic AS venue, {rounded_second_sql('event_timestamp')} AS time,
         max({no_nan_sql('best_bid_price')}) AS best_bid,
         min({no_nan_sql('best_ask_price')}) AS best_ask
  FROM keyed_quotes
  WHERE isin IS NOT NULL AND primary_mic IS NOT NULL
  GROUP BY 1, 2, 3
)"""

TRADE_SECONDS_CTES = [
    f"""timed_trades AS (
  SELECT *, {rounded_second_sql('tradetime')} AS time
  FROM executions WHERE phase = 'CONTINUOUS_TRADING'
)""",
    "quoted_keys AS (SELECT DISTINCT isin, venue FROM quote_seconds)",
    """covered_trades AS (
  SELECT t.* FROM timed_trades t
  WHERE EXISTS (SELECT 1 FROM quoted_keys k WHERE k.isin = t.isin AND k.venue = t.venue)
)""",
    """covered_seconds AS (
  SELECT DISTINCT isin, venue, time FROM covered_trades
  WHERE isin IS NOT NULL AND venue IS NOT NULL AND time IS NOT NULL
)""",
    """probes AS (
  SELECT DISTINCT isin, venue, time + to_seconds(o.n) AS time
  FROM covered_seconds, (VALUES (-1), (0), (1)) AS o(n)
)""",
]

QUOTE_CTES = [KEYED_QUOTES_CTE, QUOTE_SECONDS_CTE]
SECONDS_CTES = [*QUOTE_CTES, *TRADE_SECONDS_CTES]

BUCKET_TRADE_TIMES_SQL = f"SELECT *, {rounded_second_sql('tradetime')} AS time FROM executions"

BUCKET_QUOTE_TIMES_SQL = (
    f"SELECT *, {rounded_second_sql('event_timestamp')} AS time FROM marketdata"
)

BEST_QUOTE_PER_SECOND_SQL = sql_with(
    QUOTE_CTES,
    """SELECT isin, venue AS primary_mic, time, best_bid, best_ask
FROM quote_seconds WHERE time IS NOT NULL""",
)

SECOND_MID_PRICES_SQL = sql_with(
    QUOTE_CTES,
    """SELECT isin, venue AS primary_mic, time, best_bid, best_ask,
       (best_bid + best_ask) / 2 AS mid_price
FROM quote_seconds WHERE time IS NOT NULL""",
)

DISTINCT_TRADE_SECONDS_SQL = f"""SELECT DISTINCT isin, venue, {rounded_second_sql('tradetime')} AS time
FROM executions
WHERE phase = 'CONTINUOUS_TRADING'
  AND isin IS NOT NULL AND venue IS NOT NULL AND tradetime IS NOT NULL"""

PROBE_TIMES_SQL = sql_with(SECONDS_CTES, "SELECT isin, venue, time FROM probes")

PROBE_QUOTES_SQL = sql_with(
    SECONDS_CTES,
    f"""SELECT q.listing_id, q.event_timestamp, q.primary_mic, q.market_state,
       q.best_bid_price, q.best_ask_price, q.isin,
       {rounded_second_sql('q.event_timestamp')} AS time
FROM keyed_quotes q
WHERE EXISTS (
  SELECT 1 FROM probes p
  WHERE p.isin = q.isin AND p.venue = q.primary_mic
    AND p.time = {rounded_second_sql('q.event_timestamp')}
)""",
)
