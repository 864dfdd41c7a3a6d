"""Execution quality: score each continuous fill against the quotes of its second.

Plan shape (all instruments at once, no per-instrument loop):

1. quotes in continuous trading get their listing's ISIN (broadcast dimension join)
   and are reduced, combining map-side, to one row per ``(isin, venue, second)``;
2. the distinct seconds of the fills are kept where their ``(isin, venue)`` has any
   quote, and take the quote context of their second (see :mod:`fillscope.plans.context`);
3. fills take their listing's ticker and market, join those seconds on ``(isin, venue,
   time)`` (the only shuffle of whole fill rows), and get side, mid prices and slippage.

Every join is on columns, every expression a built-in, so the whole plan stays in
the JVM and Catalyst pushes the phase and state filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions import calendar_date, instrument_key, spread_capture, trade_side
from fillscope.functions.timing import as_wall_clock
from fillscope.operators.coverage import at_second, covered_seconds
from fillscope.operators.listings import attach_isin, attach_listing
from fillscope.operators.neighbours import DEFAULT_SEGMENT_SECONDS
from fillscope.operators.seconds import (
    KEY_TIME,
    SECONDS_CTES,
    no_nan_sql,
    quote_seconds,
    sql_with,
    quoted_keys,
    trade_second_rows,
    with_second,
)
from fillscope.operators.validation import (
    CONTINUOUS_TRADING,
    in_market_state,
    in_phase,
    require_same_type,
)
from fillscope.plans.context import (
    EXACT_CTES,
    MIDS_SQL,
    QUOTE_METRICS,
    QUOTED_FLAG,
    RETAINED_CTES,
    quote_context,
)

REPORT_ADDED = (
    "date",
    "side",
    "primary_ticker",
    "primary_mic",
    "time",
    "isin_venue",
    *QUOTE_METRICS,
    "slippage",
)

OWN_SECOND_COLUMNS = (
    "trade_id",
    "isin",
    "venue",
    "tradetime",
    "quantity",
    "price",
    "side",
    "time",
    "best_bid",
    "best_ask",
    "slippage",
)


def keyed_quotes(marketdata: DataFrame, refdata: DataFrame) -> DataFrame:
    """Continuous-trading quote updates carrying their listing's ISIN."""
    return attach_isin(in_market_state(marketdata), refdata)


def best_quotes(marketdata: DataFrame, refdata: DataFrame) -> DataFrame:
    """Per-second best bid and ask of continuous quotes, keyed ``(isin, venue, time)``."""
    return quote_seconds(keyed_quotes(marketdata, refdata))


def timed_trades(executions: DataFrame, phase: str | None = CONTINUOUS_TRADING) -> DataFrame:
    """Fills of one phase (``None``: all) with ``time``, their trade time rounded to the second."""
    return with_second(in_phase(executions, phase), "tradetime")


def check_time_types(trades: DataFrame, seconds: DataFrame) -> None:
    """Trade and quote seconds must have one type before they are compared."""
    require_same_type(trades, "time", seconds, "time")


def own_second_slippage(
    executions: DataFrame, marketdata: DataFrame, refdata: DataFrame, zero_spread: str = "signed"
) -> DataFrame:
    """Spread captured by each covered continuous fill, judged on its own second only.

    No reference-data fan-out: one row per kept fill.
    """
    return score_own_second(timed_trades(executions), best_quotes(marketdata, refdata), zero_spread)


def score_own_second(
    trades: DataFrame, seconds: DataFrame, zero_spread: str = "signed", scored: DataFrame | None = None
) -> DataFrame:
    """Own-second slippage from timed continuous fills and per-second best quotes.

    ``scored`` holds the distinct ``(isin, venue, time)`` whose fills are scored; by default those of
    quoted instruments.
    """
    check_time_types(trades, seconds)
    covered = scored or covered_seconds(trades, quoted_keys(seconds))
    covered = covered.join(seconds, list(KEY_TIME), "left")
    scored = at_second(trades, covered).withColumn("side", trade_side("quantity"))
    return scored.select(
        *OWN_SECOND_COLUMNS[:-1],
        spread_capture("side", "price", "best_bid", "best_ask", zero_spread).alias("slippage"),
    )


def score_trades(
    trades: DataFrame,
    seconds: DataFrame,
    refdata: DataFrame,
    base_columns: list[str],
    neighbours: str = "positional",
    zero_spread: str = "signed",
    keep_quoted_flag: bool = False,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
    scored: DataFrame | None = None,
) -> DataFrame:
    """The execution report from timed continuous fills and per-second best quotes.

    ``base_columns`` are the fill columns passed through, in order. With
    ``keep_quoted_flag`` the result also carries ``_quoted``: true when the fill's own
    second holds a quote of its key. ``scored`` holds the distinct ``(isin, venue, time)`` whose
    fills are reported; by default those of quoted instruments.
    """
    check_time_types(trades, seconds)
    covered = scored or covered_seconds(trades, quoted_keys(seconds))
    # The context is built from the seconds of all continuous fills, not only the
    # covered ones: a key without quotes retains no second and matches no fill, so
    # the report is the same, and the plan needs the quoted key set only once.
    ctx = quote_context(seconds, trade_second_rows(scored or trades), neighbours, segment_seconds)
    wall = as_wall_clock(trades.schema["tradetime"].dataType, "tradetime")
    fills = attach_listing(trades, refdata).select(
        *base_columns,
        calendar_date(wall).alias("date"),
        trade_side("quantity").alias("side"),
        "primary_ticker",
        "primary_mic",
        "time",
        instrument_key("isin", "venue").alias("isin_venue"),
    )
    # The report has the key as one string; the columns it joins on are fill columns.
    report = at_second(fills, covered.join(ctx, list(KEY_TIME), "left"))
    slippage = spread_capture("side", "price", "best_bid", "best_ask", zero_spread)
    flag = [F.col(QUOTED_FLAG).isNotNull().alias(QUOTED_FLAG)] if keep_quoted_flag else []
    return report.select(*base_columns, *REPORT_ADDED[:-1], slippage.alias("slippage"), *flag)


def execution_quality(
    executions: DataFrame,
    marketdata: DataFrame,
    refdata: DataFrame,
    neighbours: str = "positional",
    zero_spread: str = "signed",
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
    phase: str | None = CONTINUOUS_TRADING,
) -> DataFrame:
    """Score every covered fill against best bid, ask and mid around its second.

    Fills are those of one ``phase``, or all with ``None``; quotes are always those of
    continuous trading.

    Columns: every executions column, then ``date``, ``side``, ``primary_ticker``,
    ``primary_mic``, ``time``, ``isin_venue``, the nine quote metrics and ``slippage``.
    A fill whose second has no quote keeps all nine metrics and slippage null.
    """
    clashes = [c for c in REPORT_ADDED if c in executions.columns]
    if clashes:
        raise ValueError(f"executions already has report columns {clashes}")
    return score_trades(
        timed_trades(executions, phase),
        best_quotes(marketdata, refdata),
        refdata,
        list(executions.columns),
        neighbours,
        zero_spread,
        segment_seconds=segment_seconds,
    )


# DuckDB SQL stating what the scoring queries return; tests compare against it.

EXECUTION_COLUMNS = (
    "trade_id",
    "order_id",
    "isin",
    "venue",
    "tradetime",
    "phase",
    "quantity",
    "price",
    "trader_note",
)


def slippage_sql(zero_spread: str = "signed") -> str:
    numerator = "(CASE WHEN side = 2 THEN price - best_bid ELSE best_ask - price END)"
    if zero_spread == "signed":
        at_zero = f"(CASE WHEN {numerator} < 0 THEN CAST('-inf' AS DOUBLE) END)"
    else:
        at_zero = "CAST(NULL AS DOUBLE)"
    ratio = no_nan_sql(f"{numerator} / (best_ask - best_bid)")
    return f"(CASE WHEN best_ask - best_bid = 0 THEN {at_zero} ELSE {ratio} END)"


def report_ctes(context_ctes: list[str], context: str, columns=EXECUTION_COLUMNS) -> list[str]:
    """CTEs ending in ``report``: the execution report plus ``has_quote``."""
    cols = ", ".join(f"t.{c}" for c in columns)
    plain = ", ".join(columns)
    return [
        *SECONDS_CTES,
        *context_ctes,
        f"""fills AS (
  SELECT {cols}, CAST(t.tradetime AS DATE) AS date,
         CASE WHEN t.quantity < 0 THEN 2 ELSE 1 END AS side,
         r.primary_ticker AS primary_ticker, r.primary_mic AS primary_mic, t.time,
         t.isin || '_' || t.venue AS isin_venue
  FROM covered_trades t LEFT JOIN refdata r ON t.isin IS NOT DISTINCT FROM r.isin
)""",
        f"""scored AS (
  SELECT f.*, c.best_bid, c.best_ask, c.best_bid_min_1s, c.best_bid_1s,
         c.best_ask_min_1s, c.best_ask_1s, c.time IS NOT NULL AS ctx_found
  FROM fills f LEFT JOIN {context} c
    ON c.isin = f.isin AND c.venue = f.venue AND c.time = f.time
)""",
        f"""report AS (
  SELECT {plain}, date, side, primary_ticker, primary_mic, time, isin_venue,
         best_bid, best_ask, best_bid_min_1s, best_bid_1s, best_ask_min_1s, best_ask_1s,
         {MIDS_SQL},
         {{slippage}} AS slippage,
         EXISTS (SELECT 1 FROM quote_seconds s
                 WHERE s.isin = scored.isin AND s.venue = scored.venue
                   AND s.time = scored.time) AS has_quote
  FROM scored
)""",
    ]


def report_sql(neighbours: str = "positional", zero_spread: str = "signed",
               columns=EXECUTION_COLUMNS, select: str = "SELECT * EXCLUDE (has_quote) FROM report",
               prefix_ctes: list[str] | None = None) -> str:
    context_ctes, context = (
        (RETAINED_CTES, "positional_ctx") if neighbours == "positional" else (EXACT_CTES, "exact_ctx")
    )
    ctes = [*(prefix_ctes or []), *report_ctes(context_ctes, context, columns)]
    ctes[-1] = ctes[-1].replace("{slippage}", slippage_sql(zero_spread))
    return sql_with(ctes, select)


EXECUTION_QUALITY_SQL = report_sql()
EXECUTION_QUALITY_EXACT_SQL = report_sql(neighbours="exact")
EXECUTION_QUALITY_NULL_SPREAD_SQL = report_sql(zero_spread="null")
ALL_PHASE_QUALITY_SQL = EXECUTION_QUALITY_SQL.replace(" WHERE phase = 'CONTINUOUS_TRADING'", "")


def own_second_slippage_sql(prefix_ctes: list[str] | None = None) -> str:
    return sql_with(
        [
            *(prefix_ctes or []),
            *SECONDS_CTES,
            """own AS (
  SELECT t.trade_id, t.isin, t.venue, t.tradetime, t.quantity, t.price,
         CASE WHEN t.quantity < 0 THEN 2 ELSE 1 END AS side, t.time,
         s.best_bid, s.best_ask
  FROM covered_trades t LEFT JOIN quote_seconds s
    ON s.isin = t.isin AND s.venue = t.venue AND s.time = t.time
)""",
        ],
        f"""SELECT trade_id, isin, venue, tradetime, quantity, price, side, time,
       best_bid, best_ask, {slippage_sql()} AS slippage
FROM own""",
    )


OWN_SECOND_SLIPPAGE_SQL = own_second_slippage_sql()
