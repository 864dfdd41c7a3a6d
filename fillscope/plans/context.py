"""Best bid, best ask and mid around trade seconds.

Two neighbour modes:

``positional``
    The seconds kept are the quoted seconds of a key that lie within one second of
    one of its trade seconds ("retained" seconds). The ``*_min_1s`` / ``*_1s``
    columns hold the previous and next *retained* second of the key, however far
    away, across days. A trade's neighbours therefore depend on the other trades of
    its key. This is the default and the definition the execution report uses.

``exact``
    The neighbours are the seconds exactly one second before and after, null when
    that second has no quote; every trade second gets a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions import mid_price, shift_seconds
from fillscope.operators.neighbours import DEFAULT_SEGMENT_SECONDS, adjacent_values
from fillscope.operators.seconds import (
    KEY,
    QUOTE_CTES,
    SECONDS_CTES,
    probe_seconds,
    sql_with,
    within_probes,
)

NEIGHBOUR_MODES = ("positional", "exact")

QUOTE_METRICS = (
    "best_bid",
    "best_ask",
    "best_bid_min_1s",
    "best_bid_1s",
    "best_ask_min_1s",
    "best_ask_1s",
    "mid_price",
    "mid_price_min_1s",
    "mid_price_1s",
)
NEIGHBOUR_COLUMNS = (
    "best_bid_min_1s",
    "best_bid_1s",
    "best_ask_min_1s",
    "best_ask_1s",
    "mid_price_min_1s",
    "mid_price_1s",
)
CONTEXT_COLUMNS = ("isin", "venue", "time", *QUOTE_METRICS)

# Marks a context row whose own second holds a quote of the key.
QUOTED_FLAG = "_quoted"


def _with_mids(ctx: DataFrame) -> DataFrame:
    return ctx.select(
        *KEY,
        "time",
        "best_bid",
        "best_ask",
        "best_bid_min_1s",
        "best_bid_1s",
        "best_ask_min_1s",
        "best_ask_1s",
        mid_price("best_bid", "best_ask").alias("mid_price"),
        mid_price("best_bid_min_1s", "best_ask_min_1s").alias("mid_price_min_1s"),
        mid_price("best_bid_1s", "best_ask_1s").alias("mid_price_1s"),
        QUOTED_FLAG,
    )


def positional_context(
    seconds: DataFrame,
    seconds_of_trades: DataFrame,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """One row per key and retained second, with previous/next retained seconds.

    The probe filter runs before the window, because which seconds survive it
    decides who is whose neighbour.
    """
    return positional_from_retained(
        retained_seconds(seconds, seconds_of_trades), segment_seconds
    )


def retained_seconds(seconds: DataFrame, seconds_of_trades: DataFrame) -> DataFrame:
    """The quoted seconds of each key that lie within one second of one of its trades.

    Every lookup of both neighbour modes lands on such a second, so either mode can
    be built from this table alone.
    """
    return within_probes(
        seconds.where(F.col("time").isNotNull()), probe_seconds(seconds_of_trades)
    )


def positional_from_retained(
    retained: DataFrame, segment_seconds: int = DEFAULT_SEGMENT_SECONDS
) -> DataFrame:
    """Positional context from the retained seconds (see :func:`retained_seconds`)."""
    ctx = adjacent_values(
        retained,
        keys=KEY,
        order="time",
        values=("best_bid", "best_ask"),
        prev_names=("best_bid_min_1s", "best_ask_min_1s"),
        next_names=("best_bid_1s", "best_ask_1s"),
        segment_seconds=segment_seconds,
    )
    return _with_mids(ctx.withColumn(QUOTED_FLAG, F.lit(True)))


def exact_context(seconds: DataFrame, seconds_of_trades: DataFrame) -> DataFrame:
    """One row per trade second: the best quotes of that second and of exactly one
    second before and after, each null when that second has no quote.

    Each trade second becomes three probes (offsets -1, 0, +1) that meet the
    per-second quotes in a single join, keyed on the quotes' own ``(isin, venue,
    time)`` so the quote side keeps its partitioning; the three matches are folded
    back into one row per trade second. The quote table is read once.
    ``seconds_of_trades`` may repeat a second.
    """
    probes = seconds_of_trades.select(*KEY, "time").distinct().select(
        *KEY,
        "time",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(n).alias("offset"), shift_seconds("time", n).alias("probe"))
                    for n in (-1, 0, 1)
                )
            )
        ).alias("_p"),
    ).select(*KEY, "time", "_p.offset", "_p.probe")
    quotes = seconds.select(
        F.col("isin").alias("_q_isin"),
        F.col("venue").alias("_q_venue"),
        F.col("time").alias("_q_time"),
        F.col("best_bid").alias("_q_bid"),
        F.col("best_ask").alias("_q_ask"),
    )
    cond = (
        (probes["isin"] == quotes["_q_isin"])
        & (probes["venue"] == quotes["_q_venue"])
        & (probes["probe"] == quotes["_q_time"])
    )
    matched = probes.join(quotes, cond, "left")

    def at(offset: int, column: str) -> Column:
        # At most one quote row matches each probe, so max just picks it.
        return F.max(F.when(F.col("offset") == offset, F.col(column)))

    ctx = matched.groupBy(*KEY, "time").agg(
        at(0, "_q_bid").alias("best_bid"),
        at(0, "_q_ask").alias("best_ask"),
        at(-1, "_q_bid").alias("best_bid_min_1s"),
        at(1, "_q_bid").alias("best_bid_1s"),
        at(-1, "_q_ask").alias("best_ask_min_1s"),
        at(1, "_q_ask").alias("best_ask_1s"),
        F.max(
            F.when((F.col("offset") == 0) & F.col("_q_time").isNotNull(), F.lit(True))
        ).alias(QUOTED_FLAG),
    )
    return _with_mids(ctx)


def quote_context(
    seconds: DataFrame,
    seconds_of_trades: DataFrame,
    neighbours: str = "positional",
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Quote context in the chosen neighbour mode, plus the internal quoted flag.

    ``seconds_of_trades`` holds ``(isin, venue, time)`` of trades and may repeat a
    second (see :func:`fillscope.operators.seconds.trade_second_rows`).
    """
    if neighbours == "positional":
        return positional_context(seconds, seconds_of_trades, segment_seconds)
    if neighbours == "exact":
        return exact_context(seconds, seconds_of_trades)
    raise ValueError(f"neighbours must be one of {NEIGHBOUR_MODES}, not {neighbours!r}")


def quote_neighbours(
    seconds: DataFrame, segment_seconds: int = DEFAULT_SEGMENT_SECONDS
) -> DataFrame:
    """Every quoted second of a key with the previous and next quoted second's best quotes."""
    ctx = adjacent_values(
        seconds.where(F.col("time").isNotNull()),
        keys=KEY,
        order="time",
        values=("best_bid", "best_ask"),
        prev_names=("best_bid_min_1s", "best_ask_min_1s"),
        next_names=("best_bid_1s", "best_ask_1s"),
        segment_seconds=segment_seconds,
    )
    return ctx.select(
        "isin",
        F.col("venue").alias("primary_mic"),
        "time",
        "best_bid",
        "best_ask",
        "best_bid_min_1s",
        "best_bid_1s",
        "best_ask_min_1s",
        "best_ask_1s",
    )


# DuckDB SQL stating what the context queries return; tests compare against it.

RETAINED_CTES = [
    """retained AS (
  SELECT s.* FROM quote_seconds s
  WHERE s.time IS NOT NULL AND EXISTS (
    SELECT 1 FROM probes p WHERE p.isin = s.isin AND p.venue = s.venue AND p.time = s.time)
)""",
    """positional_ctx AS (
  SELECT isin, venue, time, best_bid, best_ask,
         lag(best_bid) OVER w AS best_bid_min_1s, lead(best_bid) OVER w AS best_bid_1s,
         lag(best_ask) OVER w AS best_ask_min_1s, lead(best_ask) OVER w AS best_ask_1s
  FROM retained
  WINDOW w AS (PARTITION BY isin, venue ORDER BY time)
)""",
]

EXACT_CTES = [
    """exact_ctx AS (
  SELECT c.isin, c.venue, c.time, s0.best_bid, s0.best_ask,
         sm.best_bid AS best_bid_min_1s, sp.best_bid AS best_bid_1s,
         sm.best_ask AS best_ask_min_1s, sp.best_ask AS best_ask_1s
  FROM covered_seconds c
  LEFT JOIN quote_seconds s0
    ON s0.isin = c.isin AND s0.venue = c.venue AND s0.time = c.time
  LEFT JOIN quote_seconds sm
    ON sm.isin = c.isin AND sm.venue = c.venue AND sm.time = c.time - INTERVAL 1 SECOND
  LEFT JOIN quote_seconds sp
    ON sp.isin = c.isin AND sp.venue = c.venue AND sp.time = c.time + INTERVAL 1 SECOND
)"""
]

MIDS_SQL = """(best_bid + best_ask) / 2 AS mid_price,
       (best_bid_min_1s + best_ask_min_1s) / 2 AS mid_price_min_1s,
       (best_bid_1s + best_ask_1s) / 2 AS mid_price_1s"""

_CONTEXT_SELECT = """SELECT isin, venue, time, best_bid, best_ask,
       best_bid_min_1s, best_bid_1s, best_ask_min_1s, best_ask_1s,
       {mids}
FROM {source}"""


QUOTE_CONTEXT_SQL = sql_with(
    [*SECONDS_CTES, *RETAINED_CTES],
    _CONTEXT_SELECT.format(mids=MIDS_SQL, source="positional_ctx"),
)

QUOTE_CONTEXT_EXACT_SQL = sql_with(
    [*SECONDS_CTES, *EXACT_CTES],
    _CONTEXT_SELECT.format(mids=MIDS_SQL, source="exact_ctx"),
)

QUOTE_NEIGHBOURS_SQL = sql_with(
    QUOTE_CTES,
    """SELECT isin, venue AS primary_mic, time, best_bid, best_ask,
       lag(best_bid) OVER w AS best_bid_min_1s, lead(best_bid) OVER w AS best_bid_1s,
       lag(best_ask) OVER w AS best_ask_min_1s, lead(best_ask) OVER w AS best_ask_1s
FROM quote_seconds
WHERE time IS NOT NULL
WINDOW w AS (PARTITION BY isin, venue ORDER BY time)""",
)
