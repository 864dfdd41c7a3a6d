"""What the desk's fills add up to: daily profit first in, first out, and trades with itself.

Both work on repaired fills (:func:`fillscope.operators.validation.split_by_agreement`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions import missing_if_nan
from fillscope.operators.seconds import sql_with
from fillscope.operators.validation import CONTINUOUS_TRADING, REPAIR_EXECUTIONS_SQL, in_phase
from fillscope.session import staged

BOOK = ("isin", "currency")
PROFIT_DIGITS = 6
# Sums of money are kept exact: doubles would lose the last digits of a long history.
PRICE, SIZE = "decimal(20,8)", "decimal(12,0)"
BAND_SECONDS = 600


def usable_fills(fills: DataFrame) -> DataFrame:
    """Fills with an instrument, a time, a finite price and a quantity other than 0."""
    price = missing_if_nan("price")
    known = F.col("isin").isNotNull() & F.col("tradetime").isNotNull() & (F.col("quantity") != 0)
    return fills.where(known & price.isNotNull() & (F.abs(price) < float("inf")))


def with_currency(fills: DataFrame, refdata: DataFrame) -> DataFrame:
    """Fills with the one currency they were made in; those with none or several are left out.

    It is the currency of the ISIN's listings on the fill's venue, or of all its listings where
    none is on that venue.
    """
    listed = refdata.where("isin IS NOT NULL")
    here = listed.groupBy("isin", F.col("primary_mic").alias("venue")).agg(F.collect_set("currency").alias("_here"))
    anywhere = listed.groupBy("isin").agg(F.collect_set("currency").alias("_anywhere"))
    joined = fills.join(here, ["isin", "venue"], "left").join(anywhere, "isin", "left")
    known = F.coalesce("_here", "_anywhere")
    return joined.where(F.size(known) == 1).select(*fills.columns, F.get(known, F.lit(0)).alias("currency"))


def _before(c: str, window) -> Column:
    """Sum of ``c`` over the rows before this one."""
    return F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def daily_profit(fills: DataFrame, refdata: DataFrame) -> DataFrame:
    """Per instrument, currency and day: traded, closed and open quantity, and realised profit.

    First in, first out means that the n-th unit ever bought meets the n-th unit ever sold, whichever
    came first. So by the end of a day as many units are closed as the smaller of the two running
    totals, and the profit so far is what that many units were sold for less what they were bought for.
    Running totals are taken over days; only the fills of the day that holds the last closed unit
    of the longer side are searched for it. No step holds more than one day of one instrument.
    """
    traded = with_currency(usable_fills(fills), refdata).select(
        *BOOK, F.to_date("tradetime").alias("date"), "tradetime", "trade_id",
        (F.col("quantity") < 0).alias("sold"), F.abs("quantity").cast(SIZE).alias("size"),
        (F.col("price").cast(PRICE) * F.abs("quantity").cast(SIZE)).alias("value"), F.col("price").cast(PRICE).alias("price"),
    )
    traded = staged(traded, "positions")
    side = [*BOOK, "sold"]
    days = traded.groupBy(*side, "date").agg(F.sum("size").alias("size"), F.sum("value").alias("value"))
    by_day = Window.partitionBy(*side).orderBy("date")
    days = staged(
        days.select("*", _before("size", by_day).alias("size_before"), _before("value", by_day).alias("value_before")),
        "positions",
    )

    def upto(c: str, sold: bool) -> Column:
        return F.coalesce(F.max(F.when(F.col("sold") == sold, F.col(c))), F.lit(0))

    totals = days.groupBy(*BOOK, "date").agg(upto("size", False).alias("bought"), upto("size", True).alias("sold_size"))
    run = Window.partitionBy(*BOOK).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.select(
        "*", F.sum("bought").over(run).alias("all_bought"), F.sum("sold_size").over(run).alias("all_sold")
    ).withColumn("closed", F.least("all_bought", "all_sold"))

    # The day whose fills hold the last closed unit of each side, then that unit's fill.
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("sold")
    asked = totals.where("closed > 0").select(*BOOK, sides, F.col("date").alias("asked"), "closed")
    holding = last_before(
        days.select(*side, F.col("size_before").alias("at"), F.struct("date", "size_before", "value_before").alias("found")),
        asked.withColumn("at", F.col("closed")), side,
    )
    in_day = Window.partitionBy(*side, "date").orderBy("tradetime", F.col("trade_id").asc_nulls_first())
    ranked = traded.select(*side, "date", "price", _before("size", in_day).alias("at"), _before("value", in_day).alias("before"))
    units = last_before(
        ranked.select(*side, "date", "at", F.struct("at", "before", "price").alias("found")),
        holding.select(
            *side, "asked", "found.date", (F.col("closed") - F.col("found.size_before")).alias("at"),
            F.col("found.value_before").alias("earlier"),
        ),
        [*side, "date"],
    )
    value = F.col("earlier") + F.col("found.before") + (F.col("at") - F.col("found.at")).cast("decimal(16,0)") * F.col("found.price")
    profit = units.groupBy(*BOOK, F.col("asked").alias("date")).agg(
        F.sum(F.when(F.col("sold"), value).otherwise(-value)).alias("profit")
    )
    since = Window.partitionBy(*BOOK).orderBy("date")

    def gained(c: str) -> Column:
        return F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(since), F.lit(0))

    return totals.join(profit, [*BOOK, "date"], "left").select(
        *BOOK, "date", F.col("bought").cast("long").alias("bought_quantity"), F.col("sold_size").cast("long").alias("sold_quantity"),
        gained("closed").cast("long").alias("closed_quantity"),
        F.round(gained("profit"), PROFIT_DIGITS).cast("double").alias("realised_profit"),
        (F.col("all_bought") - F.col("all_sold")).cast("long").alias("open_quantity"),
    )


def last_before(rows: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``asked`` with ``found`` of the row with equal ``keys`` and the greatest ``at`` below its own."""
    both = rows.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    # At equal places questions come first, so that a row there is not found.
    so_far = Window.partitionBy(*keys).orderBy("at", F.desc("_asked")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("found", F.last("found", ignorenulls=True).over(so_far))
    return found.where("_asked").drop("_asked")


def meeting_opposite(fills: DataFrame, group: list[str], span: int) -> DataFrame:
    """Fills with a fill of the other sign in their ``group`` at most ``span`` before or after ``_at``.

    The last opposite fill before each and the first one after it are found in one sort by time.
    """
    over = f"OVER (PARTITION BY {', '.join(group)} ORDER BY _at)"

    def next_to(sign: str) -> tuple[Column, Column]:
        of_sign = f"CASE WHEN quantity {sign} 0 THEN _at END"
        return F.expr(f"lag({of_sign}) IGNORE NULLS {over}"), F.expr(f"lead({of_sign}) IGNORE NULLS {over}")

    sells = F.col("quantity") < 0
    before, after = (F.when(sells, buy).otherwise(sell) for buy, sell in zip(next_to(">"), next_to("<")))
    met = fills.select("*", before.alias("_before"), after.alias("_after"))
    close = (F.col("_at") - F.col("_before") <= span) | (F.col("_after") - F.col("_at") <= span)
    return met.where(close).drop("_before", "_after")


def self_crossing_fills(fills: DataFrame, seconds: int = 1) -> DataFrame:
    """Continuous fills that meet an opposite one of the same instrument, venue and price in time.

    At most ``seconds`` lie between the two. Counts come from running totals at both ends of a fill's
    time span, so a burst of fills costs no pairs. Fills are grouped by stretches of time that overlap
    by the span, so a busy instrument is spread over many tasks and midnight is no boundary.
    Only fills that meet an opposite one are counted: meeting is mutual, so the others add to no count.
    """
    band = ["isin", "venue", "price", "_band"]
    columns = ["trade_id", "order_id", "isin", "venue", "tradetime", "quantity", "price"]
    usable = usable_fills(in_phase(fills, CONTINUOUS_TRADING)).where("venue IS NOT NULL").select(*columns)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("tradetime"))
    timed = usable.withColumn("_at", micros)
    span, width = seconds * 1_000_000, max(BAND_SECONDS, 2 * seconds) * 1_000_000
    near = F.array_distinct(F.array(*[F.floor((F.col("_at") + d) / width) for d in (-span, 0, span)]))
    own = F.col("_band") == F.floor(F.col("_at") / width)
    placed = meeting_opposite(timed.withColumn("_band", F.explode(near)), band, span).withColumn("_own", own)
    # Each fill asks for the totals before its span (-1) and up to its end (1), and counts itself (0).
    steps = F.when(F.col("_own"), F.array(F.lit(-1), F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    events = placed.withColumn("_step", F.explode(steps)).withColumn("_when", F.col("_at") + F.col("_step") * span)
    sells = F.col("quantity") < 0
    # One order serves the totals and the earlier neighbour, so that events are sorted once for both.
    forward = Window.partitionBy(*band).orderBy("_when", "_step")
    backward = Window.partitionBy(*band).orderBy(F.desc("_when"))

    def total(of_sells: bool, value: Column) -> Column:
        counted = (F.col("_step") == 0) & (sells == of_sells)
        so_far = forward.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(F.when(counted, value).otherwise(0)).over(so_far)

    def nearest(of_sells: bool, later: bool) -> Column:
        """The closest opposite fill on one side: ``(distance, unnamed, id)`` from its running extreme."""
        counted = (F.col("_step") == 0) & (sells == of_sells)
        sign = -1 if later else 1
        entry = F.struct(
            (-sign * F.col("_at")).alias("at"), F.col("trade_id").isNull().alias("unnamed"), F.col("trade_id").alias("id")
        )
        reached = (backward if later else forward).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        best = F.min(F.when(counted, entry)).over(reached)
        return F.when(best.isNotNull(), F.struct(
            (F.lit(sign) * F.col("_at") + best["at"]).alias("distance"), best["unnamed"].alias("unnamed"), best["id"].alias("id")
        ))

    def opposite(make) -> Column:
        return F.when(sells, make(False)).otherwise(make(True))

    size = F.abs("quantity")
    marked = events.select(
        "*", opposite(lambda s: total(s, F.lit(1))).alias("_n"), opposite(lambda s: total(s, size)).alias("_size"),
        F.least(opposite(lambda s: nearest(s, False)), opposite(lambda s: nearest(s, True)))["id"].alias("_near"),
    )

    def at(step: int, c: str) -> Column:
        return F.max(F.when(F.col("_step") == step, F.col(c)))

    found = marked.where("_own").groupBy(*band, "trade_id", "order_id", "tradetime", "quantity").agg(
        (at(1, "_n") - at(-1, "_n")).alias("crossing_fills"), (at(1, "_size") - at(-1, "_size")).alias("crossing_quantity"),
        at(0, "_near").alias("nearest_trade_id"),
    )
    return found.where("crossing_fills > 0").select(*columns, "crossing_fills", "crossing_quantity", "nearest_trade_id")


# DuckDB SQL stating what these queries return.

_REPAIRED_CTE = f"repaired AS ({REPAIR_EXECUTIONS_SQL})"

DAILY_PROFIT_SQL = sql_with(
    [_REPAIRED_CTE, """usable AS (
  SELECT r.*, coalesce(
           (SELECT coalesce(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL), []) FROM refdata f
            WHERE f.isin = r.isin AND f.primary_mic = r.venue HAVING count(*) > 0),
           (SELECT list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL) FROM refdata f WHERE f.isin = r.isin)) AS money
  FROM repaired r
  WHERE isin IS NOT NULL AND tradetime IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND quantity <> 0
)""", """units AS (
  SELECT isin, money[1] AS currency, CAST(tradetime AS DATE) AS date, tradetime, price, abs(quantity) AS size,
         quantity < 0 AS sold, sum(abs(quantity)) OVER (PARTITION BY isin, money[1], quantity < 0
           ORDER BY tradetime, trade_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS upto
  FROM usable WHERE len(money) = 1
)""", """met AS (
  SELECT b.isin, b.currency, greatest(b.date, s.date) AS date,
         least(b.upto, s.upto) - greatest(b.upto - b.size, s.upto - s.size) AS size, s.price - b.price AS gain
  FROM units b JOIN units s ON NOT b.sold AND s.sold AND b.isin = s.isin AND b.currency = s.currency
   AND b.upto - b.size < s.upto AND s.upto - s.size < b.upto
)""", "closed AS (SELECT isin, currency, date, sum(size) AS n, sum(size * gain) AS profit FROM met GROUP BY ALL)",
     """days AS (
  SELECT isin, currency, date, coalesce(sum(size) FILTER (WHERE NOT sold), 0) AS bought,
         coalesce(sum(size) FILTER (WHERE sold), 0) AS parted
  FROM units GROUP BY ALL
)"""],
    f"""SELECT d.isin, d.currency, d.date, CAST(bought AS BIGINT) AS bought_quantity, CAST(parted AS BIGINT) AS sold_quantity,
       CAST(coalesce(n, 0) AS BIGINT) AS closed_quantity, round(coalesce(profit, 0), {PROFIT_DIGITS}) AS realised_profit,
       CAST(sum(bought - parted) OVER (PARTITION BY d.isin, d.currency ORDER BY d.date) AS BIGINT) AS open_quantity
FROM days d LEFT JOIN closed c ON c.isin = d.isin AND c.currency = d.currency AND c.date = d.date""",
)

SELF_CROSSING_FILLS_SQL = sql_with(
    [_REPAIRED_CTE, """usable AS (
  SELECT trade_id, order_id, isin, venue, tradetime, quantity, price FROM repaired
  WHERE phase = 'CONTINUOUS_TRADING' AND isin IS NOT NULL AND venue IS NOT NULL AND tradetime IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND quantity <> 0
)"""],
    """SELECT a.*, count(*) AS crossing_fills, CAST(sum(abs(b.quantity)) AS BIGINT) AS crossing_quantity,
       first(b.trade_id ORDER BY abs(date_diff('microsecond', a.tradetime, b.tradetime)), b.trade_id NULLS LAST)
         AS nearest_trade_id
FROM usable a JOIN usable b ON a.isin = b.isin AND a.venue = b.venue AND a.price = b.price
 AND sign(a.quantity) = -sign(b.quantity) AND abs(date_diff('microsecond', a.tradetime, b.tradetime)) <= 1000000
GROUP BY ALL""",
)
