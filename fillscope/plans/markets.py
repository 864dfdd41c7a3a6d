"""One instrument on several markets: its best price over all of them, and which one moves first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions import mid_price
from fillscope.operators.seconds import QUOTE_CTES, sql_with

LAGS = (-60, -10, -1, 0, 1, 10, 60)


def consolidated_quotes(best: DataFrame, refdata: DataFrame) -> DataFrame:
    """Best bid and ask over the markets that list an instrument in one currency.

    One row per instrument, currency and second in which any of them has a quote. A market's bid
    stands until its next quote with a bid on the same date, its ask likewise. Every such second asks the
    instrument's other markets for their standing prices, so only instruments on several markets grow.
    """
    listed = refdata.where("isin IS NOT NULL AND primary_mic IS NOT NULL")
    money = listed.groupBy("isin", "primary_mic").agg(F.collect_set("currency").alias("known")).where(F.size("known") == 1)
    markets = money.select("isin", F.col("primary_mic").alias("venue"), F.get("known", F.lit(0)).alias("currency"))
    others = markets.groupBy("isin", "currency").agg(F.collect_list("venue").alias("markets"))
    quotes = best.where("time IS NOT NULL").join(markets, ["isin", "venue"]).join(others, ["isin", "currency"])
    asked = quotes.withColumn("market", F.explode("markets")).select(
        "isin", "currency", "time", "market",
        *[F.when(F.col("market") == F.col("venue"), F.col(side)).alias(side) for side in ("best_bid", "best_ask")],
    )
    standing = (
        Window.partitionBy("isin", "currency", "market", F.to_date("time"))
        .orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    shown = asked.select(
        "isin", "currency", "time", "market",
        *[F.last(side, ignorenulls=True).over(standing).alias(side) for side in ("best_bid", "best_ask")],
    )

    def first_by(price: Column, side: str) -> Column:
        return F.min(F.when(F.col(side).isNotNull(), F.struct(price.alias("order"), F.col("market"), F.col(side).alias("price"))))

    return shown.groupBy("isin", "currency", "time").agg(
        first_by(-F.col("best_bid"), "best_bid").alias("bid"), first_by(F.col("best_ask"), "best_ask").alias("ask"),
        F.size(F.collect_set(F.when(F.coalesce("best_bid", "best_ask").isNotNull(), F.col("market")))).alias("num_markets"),
    ).select(
        "isin", "currency", "time", F.col("bid.price").alias("best_bid"), F.col("bid.market").alias("bid_mic"),
        F.col("ask.price").alias("best_ask"), F.col("ask.market").alias("ask_mic"), "num_markets",
    )


def market_lead_lag(best: DataFrame, refdata: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Correlation of price changes between an instrument's markets, one moved in time.

    Markets are quoted at different seconds, so changes are paired where their time spans overlap
    (the Hayashi-Yoshida estimator). The changes that overlap a span are those that begin before its
    end less those that end before its beginning: two running totals, and no pairs are made.
    A peak at a positive lag means that ``market_a`` leads.
    """
    listed = refdata.select("isin", F.col("primary_mic").alias("venue")).dropna().distinct()
    several = listed.groupBy("isin").count().where("count > 1").select("isin")
    mids = (
        best.select("isin", "venue", "time", mid_price("best_bid", "best_ask").alias("mid"))
        .where("mid > 0 AND time IS NOT NULL").join(listed.join(several, "isin"), ["isin", "venue"], "left_semi")
    )
    day = Window.partitionBy("isin", "venue", F.to_date("time")).orderBy("time")
    changes = mids.select(
        "isin", "venue", F.lag("time").over(day).alias("since"), F.col("time").alias("until"),
        (F.log("mid") - F.log(F.lag("mid").over(day))).alias("change"),
    ).where("since IS NOT NULL")
    sizes = changes.groupBy("isin", "venue").agg(F.sum(F.col("change") * F.col("change")).alias("size"))
    a, b = (sizes.toDF("isin", f"market_{side}", f"size_{side}") for side in "ab")
    pairs = a.join(b, "isin").where("market_a < market_b").withColumn("lag_seconds", F.explode(F.array(*map(F.lit, lags))))

    def step(at: str, rank: int, asks: int, begun: int, ended: int) -> Column:
        return F.struct(
            F.col(at).alias("at"), F.lit(rank).alias("rank"), (asks * F.col("change")).alias("asks"),
            (begun * F.col("change")).alias("begun"), (ended * F.col("change")).alias("ended"),
        )

    key = ["isin", "market_a", "market_b", "lag_seconds"]
    # At one second: ask for changes begun earlier, begin, end, ask for changes ended by then.
    first = changes.withColumnRenamed("venue", "market_a").join(pairs.select(*key), ["isin", "market_a"]).select(
        *key, F.to_date("until").alias("date"), F.explode(F.array(step("until", 0, 1, 0, 0), step("since", 3, -1, 0, 0))).alias("s")
    )
    moved = changes.withColumnRenamed("venue", "market_b").join(pairs.select(*key), ["isin", "market_b"]).withColumns({
        c: F.col(c) - F.make_dt_interval(secs=F.col("lag_seconds")) for c in ("since", "until")
    })
    dates = F.array_distinct(F.array(F.to_date("since"), F.to_date("until")))
    second = moved.withColumn("date", F.explode(dates)).select(
        *key, "date", F.explode(F.array(step("since", 1, 0, 1, 0), step("until", 2, 0, 0, 1))).alias("s")
    )
    run = Window.partitionBy(*key, "date").orderBy("s.at", "s.rank").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.when(F.col("s.rank") == 0, F.sum("s.begun").over(run)).when(F.col("s.rank") == 3, F.sum("s.ended").over(run))
    met = first.unionByName(second).select(*key, (F.col("s.asks") * reached).alias("product"))
    total = F.coalesce("product", F.lit(0.0))
    return pairs.join(met.groupBy(*key).agg(F.sum("product").alias("product")), key, "left").select(
        *key, F.try_divide(total, F.sqrt(F.col("size_a") * F.col("size_b"))).alias("correlation")
    )


# DuckDB SQL stating what these queries return.

CONSOLIDATED_QUOTES_SQL = sql_with(
    [*QUOTE_CTES, """money AS (
  SELECT isin, primary_mic AS venue, min(currency) AS currency FROM refdata
  WHERE isin IS NOT NULL GROUP BY ALL HAVING count(DISTINCT currency) = 1
)""", "quotes AS (SELECT q.*, currency FROM quote_seconds q JOIN money USING (isin, venue) WHERE time IS NOT NULL)",
     """shown AS (
  SELECT t.isin, t.currency, t.time, m.venue,
         (SELECT arg_max(best_bid, q.time) FROM quotes q WHERE q.isin = t.isin AND q.venue = m.venue
            AND q.time <= t.time AND CAST(q.time AS DATE) = CAST(t.time AS DATE) AND best_bid IS NOT NULL) AS bid,
         (SELECT arg_max(best_ask, q.time) FROM quotes q WHERE q.isin = t.isin AND q.venue = m.venue
            AND q.time <= t.time AND CAST(q.time AS DATE) = CAST(t.time AS DATE) AND best_ask IS NOT NULL) AS ask
  FROM (SELECT DISTINCT isin, currency, time FROM quotes) t JOIN money m USING (isin, currency)
)"""],
    """SELECT isin, currency, time, max(bid) AS best_bid,
       first(venue ORDER BY bid DESC, venue) FILTER (WHERE bid IS NOT NULL) AS bid_mic, min(ask) AS best_ask,
       first(venue ORDER BY ask, venue) FILTER (WHERE ask IS NOT NULL) AS ask_mic,
       CAST(count(*) FILTER (WHERE bid IS NOT NULL OR ask IS NOT NULL) AS INTEGER) AS num_markets
FROM shown GROUP BY ALL""",
)

MARKET_LEAD_LAG_SQL = sql_with(
    [*QUOTE_CTES, """mids AS (
  SELECT isin, venue, time, ln((best_bid + best_ask) / 2) AS level FROM quote_seconds q
  WHERE time IS NOT NULL AND best_bid + best_ask > 0
    AND EXISTS (SELECT 1 FROM refdata r WHERE r.isin = q.isin AND r.primary_mic = q.venue)
)""", """changes AS (
  SELECT * FROM (
    SELECT isin, venue, lag(time) OVER w AS since, time AS until, level - lag(level) OVER w AS change
    FROM mids WINDOW w AS (PARTITION BY isin, venue, CAST(time AS DATE) ORDER BY time)
  ) WHERE since IS NOT NULL
)""", "sizes AS (SELECT isin, venue, sum(change * change) AS size FROM changes GROUP BY ALL)",
     """pairs AS (
  SELECT a.isin, a.venue AS market_a, b.venue AS market_b, CAST(n AS INTEGER) AS lag_seconds, a.size * b.size AS size
  FROM sizes a JOIN sizes b ON a.isin = b.isin AND a.venue < b.venue, (VALUES (-60), (-10), (-1), (0), (1), (10), (60)) l(n)
)""", """met AS (
  SELECT p.isin, market_a, market_b, lag_seconds, sum(a.change * b.change) AS product
  FROM pairs p JOIN changes a ON a.isin = p.isin AND a.venue = market_a
  JOIN changes b ON b.isin = p.isin AND b.venue = market_b
   AND b.since - to_seconds(lag_seconds) < a.until AND b.until - to_seconds(lag_seconds) > a.since
  GROUP BY ALL
)"""],
    """SELECT p.isin, p.market_a, p.market_b, p.lag_seconds,
       CASE WHEN size > 0 THEN coalesce(product, 0) / sqrt(size) END AS correlation
FROM pairs p LEFT JOIN met USING (isin, market_a, market_b, lag_seconds)""",
)
