"""What fills cost against the market around them: touch, arrival price and markouts.

Prices come from the per-second best quotes. Where a fill's own venue has no quotes, its
instrument's home market stands in. A price "standing" at a second is looked up for distinct
seconds, not for fills, so no window holds more than the seconds of one instrument's day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions import SELL, epoch_second, mid_price, missing_if_nan, trade_side
from fillscope.operators.coverage import at_second, covered_seconds
from fillscope.operators.seconds import KEY, KEY_TIME, QUOTE_CTES, SECONDS_CTES, rounded_second_sql, sql_with
from fillscope.session import staged

BASIS_POINTS = 10_000
DIGITS = 6
HORIZONS = (1, 60, 300)
EXACT = "decimal(24,12)"
OFF_MARKET_COLUMNS = ("trade_id", "order_id", "isin", "venue", "tradetime", "phase", "quantity", "price")


def with_home_market(trades: DataFrame, refdata: DataFrame, name: str = "market") -> DataFrame:
    """Add the market whose quotes judge a fill; rows keep their number.

    It is the fill's venue if its ISIN is listed there, else the only market the ISIN is
    listed on, else null.
    """
    markets = (
        refdata.where(F.col("isin").isNotNull())
        .groupBy(F.col("isin").alias("_isin"))
        .agg(F.collect_set("primary_mic").alias("_markets"))
    )
    home = F.when(F.array_contains("_markets", F.col("venue")), F.col("venue")).when(
        F.size("_markets") == 1, F.get("_markets", F.lit(0))
    )
    joined = trades.join(markets, F.col("isin") == F.col("_isin"), "left")
    return joined.withColumn(name, home).drop("_isin", "_markets")


def standing_mids(best: DataFrame, probes: DataFrame, at: str, own_second: bool) -> DataFrame:
    """Add ``mid_price`` to ``probes``: the mid standing at ``at`` on that date, or null.

    It is that of the latest second of ``(isin, venue)`` with both prices, up to ``at``;
    ``own_second`` tells whether ``at`` itself counts. ``probes`` should be distinct: a window
    then holds at most the seconds of a day, once for quotes and once per kind of probe.
    """
    mids = best.select(*KEY, F.col("time").alias(at), mid_price("best_bid", "best_ask").alias("_mid"))
    marked = mids.where(F.col("_mid").isNotNull() & F.col(at).isNotNull()).withColumn("_probe", F.lit(0))
    asked = probes.withColumn("_probe", F.lit(1 if own_second else -1))
    so_far = (
        Window.partitionBy(*KEY, F.to_date(at))
        .orderBy(at, "_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = asked.unionByName(marked, allowMissingColumns=True)
    found = both.withColumn("mid_price", F.last("_mid", ignorenulls=True).over(so_far))
    return found.where(F.col("_probe") != 0).drop("_probe", "_mid")


def _bps(difference: Column, base: Column | str) -> Column:
    return F.try_divide(BASIS_POINTS * difference, F.col(base) if isinstance(base, str) else base)


def _signed(side: str, value: Column) -> Column:
    return F.when(F.col(side) == SELL, -value).otherwise(value)


def signed_bps(side: str, difference: Column, base: Column | str) -> Column:
    """``difference`` in basis points of ``base``, its sign turned for sells."""
    return F.round(_signed(side, _bps(difference, base)), DIGITS)


def fill_markouts(
    trades: DataFrame, best: DataFrame, quoted: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """How far the mid moved for or against each covered fill, some seconds later.

    One row per fill with a trade time and horizon. ``markout_bps`` is positive where the
    price moved in the fill's favour, and null without a price or a mid on that date.
    """
    seconds = covered_seconds(trades, quoted).where(F.col("time").isNotNull())
    later = seconds.select(
        *KEY_TIME, F.explode(F.array(*map(F.lit, horizons))).alias("horizon_seconds")
    ).withColumn("_at", F.col("time") + F.make_dt_interval(secs=F.col("horizon_seconds")))
    marks = (
        standing_mids(best, later, "_at", own_second=True)
        .groupBy(*KEY_TIME)
        .agg(F.collect_list(F.struct("horizon_seconds", "mid_price")).alias("_marks"))
    )
    fills = trades.select("trade_id", *KEY, "tradetime", "quantity", "price", "time")
    marked = at_second(fills, marks).withColumn("_mark", F.explode("_marks"))
    price = missing_if_nan("price")
    return marked.select(
        "trade_id", *KEY, "tradetime", "quantity", "price", trade_side("quantity").alias("side"),
        "_mark.horizon_seconds", "_mark.mid_price",
    ).withColumn("markout_bps", F.round(_signed("side", _bps(F.col("mid_price") - price, price)), DIGITS))


def parent_orders(trades: DataFrame, refdata: DataFrame) -> DataFrame:
    """What was filled per order, ISIN, home market (``venue``) and side, over all venues.

    Fills without a usable price, size, order or home market are left out. ``start_time`` and
    ``end_time`` are the seconds of the first and last fill with a time.
    """
    usable = trades.where(
        F.col("order_id").isNotNull() & F.col("isin").isNotNull()
        & missing_if_nan("price").isNotNull() & (F.col("quantity") != 0)
    ).select("order_id", *KEY, "time", "price", F.abs("quantity").alias("size"), trade_side("quantity").alias("side"))
    return (
        with_home_market(usable, refdata)
        .where(F.col("market").isNotNull())
        .groupBy("order_id", "isin", "market", "side")
        .agg(
            F.count(F.lit(1)).alias("num_fills"),
            F.sum("size").alias("filled_quantity"),
            (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("avg_price"),
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
        )
        .withColumnRenamed("market", "venue")
    )


def order_shortfall(trades: DataFrame, best: DataFrame, refdata: DataFrame) -> DataFrame:
    """Cost of each parent order against the mid that stood before its first fill.

    One row per order, ISIN, home market and side (see :func:`parent_orders`).
    """
    orders = parent_orders(trades, refdata).withColumnRenamed("start_time", "time")
    first_seconds = orders.where(F.col("time").isNotNull()).select(*KEY_TIME).distinct()
    arrivals = standing_mids(best, first_seconds, "time", own_second=False)
    cost = _bps(F.col("avg_price") - F.col("mid_price"), "mid_price")
    return orders.join(arrivals, list(KEY_TIME), "left").select(
        "order_id", "isin", F.col("venue").alias("market"), "side", "num_fills", "filled_quantity",
        "avg_price", F.col("mid_price").alias("arrival_mid"),
        F.round(_signed("side", cost), DIGITS).alias("shortfall_bps"),
    )


def order_life_benchmark(trades: DataFrame, best: DataFrame, refdata: DataFrame) -> DataFrame:
    """Cost of each parent order against the average mid over the time it took to fill.

    The average is over whole seconds between a date's first and last quote, so nights carry no weight.
    It comes from the running total of mids at both ends of the order's life, not from its seconds.
    """
    orders = staged(parent_orders(trades, refdata), "orders")
    before = F.col("start_time") - F.expr("INTERVAL 1 SECOND")
    ends = orders.where("start_time IS NOT NULL").select(*KEY, F.explode(F.array(before, "end_time")).alias("time"))
    totals = mid_totals(best, ends.distinct())
    start, end = (totals.toDF("isin", "venue", at, f"{at}_total", f"{at}_n") for at in ("before", "end_time"))
    lived = orders.withColumn("before", before).join(start, [*KEY, "before"], "left").join(end, [*KEY, "end_time"], "left")
    n = F.col("end_time_n") - F.col("before_n")
    total = (F.col("end_time_total") - F.col("before_total")).cast("double")
    cost = _bps(F.col("avg_price") - F.col("life_mid"), "life_mid")
    return lived.withColumn("life_mid", F.when(n > 0, total / n)).select(
        "order_id", "isin", F.col("venue").alias("market"), "side", "num_fills", "filled_quantity", "avg_price",
        "start_time", "end_time", "life_mid", F.round(_signed("side", cost), DIGITS).alias("cost_bps"),
    )


def mid_totals(best: DataFrame, asked: DataFrame) -> DataFrame:
    """For each ``(isin, venue, time)`` asked, the standing mids of all seconds up to it, added up, and their number.

    Seconds count from a date's first quote to its last. Totals run within a date and then over dates.
    """
    day = [*KEY, F.to_date("time").alias("date")]
    mid = mid_price("best_bid", "best_ask").cast(EXACT)  # sums of doubles would not be the same at both ends
    quotes = best.where("time IS NOT NULL").select(*day, "time", mid.alias("mid")).where("mid IS NOT NULL")
    both = quotes.withColumn("asked", F.lit(False)).unionByName(
        asked.select(*day, "time", F.lit(True).alias("asked")), allowMissingColumns=True
    )
    whole = Window.partitionBy(*KEY, "date")
    order = whole.orderBy("time", "asked")
    quote = F.when(~F.col("asked"), F.struct("time", "mid"))
    last = F.last(quote, ignorenulls=True)
    placed = both.select(
        "*", last.over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        last.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("own"),
        F.min(quote["time"]).over(whole).alias("first"), F.max(quote["time"]).over(whole).alias("last"),
    )

    def seconds(since: Column, until: Column) -> Column:
        return (epoch_second(until) - epoch_second(since)).cast("int")

    # A quote adds what the one before it stood for; a second asked for adds its own share.
    stood = F.when(~F.col("asked"), seconds(F.col("before.time"), F.col("time")) * F.col("before.mid"))
    so_far = F.coalesce(F.sum(stood).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    until = F.least("time", "last")
    in_day = placed.select(
        *KEY, "date", "time", "asked", (F.col("time") == F.col("last")).alias("closing"),
        F.coalesce(so_far + (seconds(F.col("own.time"), until) + 1) * F.col("own.mid"), F.lit(0)).alias("total"),
        F.when(F.col("own").isNotNull(), seconds(F.col("first"), until) + 1).otherwise(0).alias("n"),
    )
    found = staged(in_day.where("asked OR closing"), "mid_totals")
    closed = [F.max(F.when(F.col("closing") & ~F.col("asked"), F.col(c))) for c in ("total", "n")]
    days = found.groupBy(*KEY, "date").agg(closed[0].alias("day_total"), closed[1].alias("day_n"))
    earlier = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *KEY, "date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("day_total", "day_n")]
    )
    return found.where("asked").join(days, [*KEY, "date"]).select(
        *KEY, "time", (F.col("total") + F.col("day_total")).alias("total"), (F.col("n") + F.col("day_n")).alias("n")
    )


def off_market_fills(trades: DataFrame, best: DataFrame, refdata: DataFrame, limit_pct: float = 5) -> DataFrame:
    """Fills priced more than ``limit_pct`` percent away from their home market's standing mid.

    ``trades`` are timed fills of any phase. A mid needs both prices above 0 and stands to the end
    of its date; fills without one cannot be judged and are left out.
    """
    columns = [c for c in OFF_MARKET_COLUMNS if c in trades.columns]
    priced = trades.where(missing_if_nan("price").isNotNull() & F.col("time").isNotNull()).select(*columns, "time")
    fills = with_home_market(priced, refdata).where("market IS NOT NULL")
    asked = fills.select("isin", F.col("market").alias("venue"), "time").distinct()
    mids = standing_mids(best.where("best_bid > 0 AND best_ask > 0"), asked, "time", own_second=True)
    found = fills.join(mids.toDF("isin", "market", "time", "market_mid"), ["isin", "market", "time"])
    deviation = F.round(100 * (F.col("price") - F.col("market_mid")) / F.col("market_mid"), DIGITS)
    judged = found.where("market_mid IS NOT NULL").withColumn("deviation_pct", deviation)
    return judged.where(F.abs("deviation_pct") > limit_pct).select(*columns, "market", "market_mid", "deviation_pct")


def venue_best_execution(trades: DataFrame, best: DataFrame, refdata: DataFrame) -> DataFrame:
    """Per venue, its fills against the home market's touch in their own second.

    Venues without quotes of their own are judged too. A buy meets the best ask, a sell the
    best bid; fills without touch or price count in ``num_fills`` only.
    """
    fills = with_home_market(
        trades.where(F.col("venue").isNotNull()).select(*KEY, "time", "quantity", missing_if_nan("price").alias("price")),
        refdata,
    )
    touches = best.withColumnRenamed("venue", "market")
    sells = F.col("quantity") < 0
    touch = F.when(sells, F.col("best_bid")).otherwise(F.col("best_ask"))
    gain = F.when(sells, F.col("price") - touch).otherwise(touch - F.col("price"))
    mid = mid_price("best_bid", "best_ask")
    spread = F.when(gain.isNotNull(), 2 * _bps(F.abs(F.col("price") - mid), mid))
    judged = fills.join(touches, ["isin", "market", "time"], "left")
    return judged.select("venue", gain.alias("gain"), spread.alias("spread")).groupBy("venue").agg(
        F.count(F.lit(1)).alias("num_fills"),
        F.count("gain").alias("compared_fills"),
        F.count_if(F.col("gain") > 0).alias("better_fills"),
        F.count_if(F.col("gain") == 0).alias("equal_fills"),
        F.count_if(F.col("gain") < 0).alias("worse_fills"),
        F.avg("spread").alias("effective_spread_bps"),
    )


def quoted_spread_by_day(best: DataFrame) -> DataFrame:
    """Time-weighted quoted spread per instrument, market and day, and its locked and crossed time.

    Each quoted second holds until the next one of the day; the last holds for no time. A
    second without both prices ends the one before it and itself counts in ``num_seconds`` only.
    """
    dated = best.where(F.col("time").isNotNull()).withColumn("date", F.to_date("time"))
    day = ["isin", "venue", "date"]
    until = F.lead("time").over(Window.partitionBy(*day).orderBy("time"))
    mid, width = mid_price("best_bid", "best_ask"), F.col("best_ask") - F.col("best_bid")
    held = F.when(mid.isNotNull(), F.coalesce(epoch_second(until) - epoch_second("time"), F.lit(0)))
    spans = dated.withColumn("held", held).withColumn("spread", _bps(width, mid))

    def seconds_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("held"))), F.lit(0)).cast("long")

    return spans.groupBy(*day).agg(
        F.count(F.lit(1)).alias("num_seconds"),
        seconds_where(F.lit(True)).alias("held_seconds"),
        seconds_where(F.col("best_bid") == F.col("best_ask")).alias("locked_seconds"),
        seconds_where(F.col("best_bid") > F.col("best_ask")).alias("crossed_seconds"),
        F.try_divide(F.sum(F.col("spread") * F.col("held")), F.sum("held")).alias("spread_bps"),
    ).withColumnRenamed("venue", "primary_mic")


# DuckDB SQL stating what these queries return.

MIDS_CTE = """mids AS (
  SELECT isin, venue, time, (best_bid + best_ask) / 2 AS mid
  FROM quote_seconds WHERE time IS NOT NULL AND best_bid IS NOT NULL AND best_ask IS NOT NULL
)"""

HOMED_CTES = [
    """markets AS (
  SELECT isin, list(DISTINCT primary_mic) FILTER (WHERE primary_mic IS NOT NULL) AS mics
  FROM refdata WHERE isin IS NOT NULL GROUP BY isin
)""",
    f"""homed AS (
  SELECT e.*, {rounded_second_sql('e.tradetime')} AS time,
         CASE WHEN list_contains(m.mics, e.venue) THEN e.venue WHEN len(m.mics) = 1 THEN m.mics[1] END AS market
  FROM executions e LEFT JOIN markets m ON m.isin = e.isin
  WHERE e.phase = 'CONTINUOUS_TRADING'
)""",
]

FILL_MARKOUTS_SQL = sql_with(
    [*SECONDS_CTES, MIDS_CTE, """asked AS (
  SELECT t.*, CASE WHEN quantity < 0 THEN 2 ELSE 1 END AS side, h.n AS horizon_seconds,
         time + to_seconds(h.n) AS target
  FROM covered_trades t, (VALUES (1), (60), (300)) AS h(n) WHERE tradetime IS NOT NULL
)"""],
    f"""SELECT a.trade_id, a.isin, a.venue, a.tradetime, a.quantity, a.price, a.side, a.horizon_seconds,
       CASE WHEN CAST(m.time AS DATE) = CAST(a.target AS DATE) THEN m.mid END AS mid_price,
       CASE WHEN CAST(m.time AS DATE) = CAST(a.target AS DATE) AND NOT isnan(a.price) AND a.price <> 0 THEN
         round((CASE a.side WHEN 2 THEN -1 ELSE 1 END) * ({BASIS_POINTS} * (m.mid - a.price) / a.price), {DIGITS})
       END AS markout_bps
FROM asked a ASOF LEFT JOIN mids m ON m.isin = a.isin AND m.venue = a.venue AND m.time <= a.target""",
)

_PARENTS_CTE = """parents AS (
  SELECT order_id, isin, market, CASE WHEN quantity < 0 THEN 2 ELSE 1 END AS side, count(*) AS num_fills,
         CAST(sum(abs(quantity)) AS BIGINT) AS filled_quantity,
         sum(price * abs(quantity)) / sum(abs(quantity)) AS avg_price,
         coalesce(min(time), TIMESTAMP '0001-01-01') AS first, min(time) AS start_time, max(time) AS end_time
  FROM homed
  WHERE order_id IS NOT NULL AND isin IS NOT NULL AND market IS NOT NULL AND quantity <> 0
    AND price IS NOT NULL AND NOT isnan(price)
  GROUP BY ALL
)"""

ORDER_SHORTFALL_SQL = sql_with(
    [*QUOTE_CTES, MIDS_CTE, *HOMED_CTES, _PARENTS_CTE, """arrived AS (
  SELECT p.*, CASE WHEN CAST(m.time AS DATE) = CAST(p.first AS DATE) THEN m.mid END AS arrival_mid
  FROM parents p ASOF LEFT JOIN mids m ON m.isin = p.isin AND m.venue = p.market AND m.time < p.first
)"""],
    f"""SELECT order_id, isin, market, side, num_fills, filled_quantity, avg_price, arrival_mid,
       round((CASE side WHEN 2 THEN -1 ELSE 1 END)
             * ({BASIS_POINTS} * (avg_price - arrival_mid) / arrival_mid), {DIGITS}) AS shortfall_bps
FROM arrived""",
)

# Each quote stands from its second to the one before the next; an order meets those its life overlaps.
ORDER_LIFE_BENCHMARK_SQL = sql_with(
    [*QUOTE_CTES, MIDS_CTE, *HOMED_CTES, _PARENTS_CTE, """standing AS (
  SELECT *, coalesce(lead(time) OVER (PARTITION BY isin, venue, CAST(time AS DATE) ORDER BY time) - INTERVAL 1 SECOND, time)
         AS until FROM mids
)""", """lived AS (
  SELECT p.order_id, p.isin, p.market, p.side,
         sum(mid * (1 + date_diff('second', greatest(s.time, start_time), least(until, end_time))))
           / sum(1 + date_diff('second', greatest(s.time, start_time), least(until, end_time))) AS life_mid
  FROM parents p JOIN standing s ON s.isin = p.isin AND s.venue = p.market AND s.time <= end_time AND until >= start_time
  GROUP BY ALL
)"""],
    f"""SELECT order_id, isin, market, side, num_fills, filled_quantity, avg_price, start_time, end_time, life_mid,
       round((CASE side WHEN 2 THEN -1 ELSE 1 END) * ({BASIS_POINTS} * (avg_price - life_mid) / nullif(life_mid, 0)), {DIGITS})
         AS cost_bps
FROM parents LEFT JOIN lived USING (order_id, isin, market, side)""",
)

OFF_MARKET_FILLS_SQL = sql_with(
    [*QUOTE_CTES, MIDS_CTE.replace("best_bid IS NOT NULL AND best_ask IS NOT NULL", "best_bid > 0 AND best_ask > 0"),
     *[cte.replace("WHERE e.phase = 'CONTINUOUS_TRADING'", "") for cte in HOMED_CTES], """judged AS (
  SELECT h.*, m.mid AS market_mid, round(100 * (price - m.mid) / m.mid, 6) AS deviation_pct
  FROM homed h ASOF JOIN mids m ON m.isin = h.isin AND m.venue = h.market AND m.time <= h.time
  WHERE h.time IS NOT NULL AND CAST(m.time AS DATE) = CAST(h.time AS DATE) AND price IS NOT NULL AND NOT isnan(price)
)"""],
    f"""SELECT {", ".join(OFF_MARKET_COLUMNS)}, market, market_mid, deviation_pct
FROM judged WHERE abs(deviation_pct) > 5""",
)

VENUE_BEST_EXECUTION_SQL = sql_with(
    [*QUOTE_CTES, *HOMED_CTES, """judged AS (
  SELECT h.venue, h.quantity < 0 AS sells, CASE WHEN isnan(h.price) THEN NULL ELSE h.price END AS paid,
         CASE WHEN h.quantity < 0 THEN q.best_bid ELSE q.best_ask END AS touch,
         (q.best_bid + q.best_ask) / 2 AS mid
  FROM homed h LEFT JOIN quote_seconds q ON q.isin = h.isin AND q.venue = h.market AND q.time = h.time
  WHERE h.venue IS NOT NULL
)"""],
    """SELECT venue, count(*) AS num_fills,
       count(*) FILTER (WHERE touch IS NOT NULL AND paid IS NOT NULL) AS compared_fills,
       count(*) FILTER (WHERE CASE WHEN sells THEN paid > touch ELSE paid < touch END) AS better_fills,
       count(*) FILTER (WHERE paid = touch) AS equal_fills,
       count(*) FILTER (WHERE CASE WHEN sells THEN paid < touch ELSE paid > touch END) AS worse_fills,
       avg(20000 * abs(paid - mid) / mid) AS effective_spread_bps
FROM judged GROUP BY venue""",
)

QUOTED_SPREAD_BY_DAY_SQL = sql_with(
    [*QUOTE_CTES, """spans AS (
  SELECT *, CAST(time AS DATE) AS date, best_bid IS NOT NULL AND best_ask IS NOT NULL AS whole,
         coalesce(date_diff('second', time, lead(time) OVER (
           PARTITION BY isin, venue, CAST(time AS DATE) ORDER BY time)), 0) AS held
  FROM quote_seconds WHERE time IS NOT NULL
)"""],
    """SELECT isin, venue AS primary_mic, date, count(*) AS num_seconds,
       CAST(coalesce(sum(held) FILTER (WHERE whole), 0) AS BIGINT) AS held_seconds,
       CAST(coalesce(sum(held) FILTER (WHERE best_bid = best_ask), 0) AS BIGINT) AS locked_seconds,
       CAST(coalesce(sum(held) FILTER (WHERE best_bid > best_ask), 0) AS BIGINT) AS crossed_seconds,
       sum(held * 20000 * (best_ask - best_bid) / (best_bid + best_ask)) FILTER (WHERE whole)
         / nullif(sum(held) FILTER (WHERE whole), 0) AS spread_bps
FROM spans GROUP BY isin, venue, date""",
)
