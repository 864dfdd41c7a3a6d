"""Bad ticks: quotes far from those around them.

One bad tick would become the best price of its second. Each quote is compared with the median of its
neighbours in the listing's day. The day is cut into hours, so that no task holds a busy listing's
whole day; quotes near a cut are judged again among the quotes on both sides of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillscope.operators.seconds import no_nan_sql
from fillscope.session import staged

DIGITS = 8
REACH, LEAST, TIMES = 25, 10, 10
SERIES = ("listing_id", "_date")


def judged(quotes: DataFrame, window: WindowSpec, reach: int, least: int, times: float) -> DataFrame:
    """Add ``_bad``: whether ``_mid`` is farther from its neighbours' median than ``times`` they are on average."""
    around = (F.collect_list("_mid").over(window.rowsBetween(*ends)) for ends in ((-reach, -1), (1, reach)))
    near, n = F.col("_near"), F.size("_near")
    middle = (F.get(near, F.floor((n - 1) / 2).cast("int")) + F.get(near, F.floor(n / 2).cast("int"))) / 2
    distance = F.aggregate(near, F.lit(0.0), lambda total, x: total + F.abs(x - F.col("_median"))) / n
    far = F.round(F.abs(F.col("_mid") - F.col("_median")), DIGITS) > F.round(times * F.round(distance, DIGITS), DIGITS)
    found = quotes.withColumn("_near", F.array_sort(F.concat(*around))).withColumn("_median", F.round(middle, DIGITS))
    return found.withColumn("_bad", (n >= least) & F.coalesce(far, F.lit(False))).drop("_near", "_median")


def split_bad_ticks(
    quotes: DataFrame, reach: int = REACH, least: int = LEAST, times: float = TIMES, segment_seconds: int = 3600
) -> tuple[DataFrame, DataFrame]:
    """Quotes without bad ticks, and the bad ticks; rows that repeat are taken once.

    A quote's neighbours are up to ``reach`` quotes on either side in its listing's day. With
    ``least`` or more of them it may be a bad tick. Quotes without both prices are not judged.
    """
    columns = quotes.columns
    mid = F.round((F.col("best_bid_price") + F.col("best_ask_price")) / 2, DIGITS)
    usable = mid.isNotNull() & ~F.isnan(mid) & (F.abs(mid) < float("inf"))
    second = F.hour("event_timestamp") * 3600 + F.minute("event_timestamp") * 60 + F.second("event_timestamp")
    distinct = quotes.distinct().select(
        "*", F.when(usable, mid).alias("_mid"), F.to_date("event_timestamp").alias("_date"),
        F.when(usable, F.floor(second / segment_seconds)).alias("_segment"),
    )
    order = ["event_timestamp", F.col("primary_mic").asc_nulls_first(), "best_bid_price", "best_ask_price"]
    # Quotes that are not judged would gather under a null segment, so they take another way.
    inside = Window.partitionBy(*SERIES, "_segment").orderBy(*order)
    n = F.count("*").over(Window.partitionBy(*SERIES, "_segment"))
    place = F.row_number().over(inside)
    numbered = distinct.where(usable).withColumn("_edge", F.least(place - 1, n - place))
    first = judged(numbered, inside, reach, least, times)
    unjudged = distinct.where(~F.coalesce(usable, F.lit(False))).withColumns({"_edge": F.lit(None).cast("int"), "_bad": F.lit(False)})
    once = staged(first.unionByName(unjudged), "ticks")
    # The quotes within reach of a cut, and all those within reach of them.
    across = Window.partitionBy(*SERIES).orderBy(*order)
    cut = judged(once.where(F.col("_edge") < 2 * reach).drop("_bad"), across, reach, least, times)
    near_cut = F.col("_edge") < reach
    settled = staged(cut.where(near_cut).select(*columns, "_bad"), "ticks").unionByName(
        once.where(~F.coalesce(near_cut, F.lit(False))).select(*columns, "_bad")
    )
    return settled.where("NOT _bad").select(*columns), settled.where("_bad").select(*columns)


# DuckDB SQL stating which quotes are left.
CLEAN_QUOTES_SQL = f"""WITH rows AS (SELECT DISTINCT * FROM marketdata WHERE market_state = 'CONTINUOUS_TRADING'),
priced AS (
  SELECT *, round((best_bid_price + best_ask_price) / 2, {DIGITS}) AS mid FROM rows
  WHERE isfinite({no_nan_sql('best_bid_price')}) AND isfinite({no_nan_sql('best_ask_price')})
),
around AS (
  SELECT *, list(mid) OVER (w ROWS BETWEEN {REACH} PRECEDING AND 1 PRECEDING) AS before,
         list(mid) OVER (w ROWS BETWEEN 1 FOLLOWING AND {REACH} FOLLOWING) AS after
  FROM priced
  WINDOW w AS (PARTITION BY listing_id, CAST(event_timestamp AS DATE)
               ORDER BY event_timestamp, primary_mic NULLS FIRST, best_bid_price, best_ask_price)
),
middle AS (
  SELECT *, coalesce(before, []) || coalesce(after, []) AS near, round(list_median(near), {DIGITS}) AS median FROM around
),
bad AS (
  SELECT * FROM middle WHERE len(near) >= {LEAST} AND round(abs(mid - median), {DIGITS}) >
    round({TIMES} * round(list_avg([abs(x - median) FOR x IN near]), {DIGITS}), {DIGITS})
)
SELECT listing_id, event_timestamp, primary_mic, market_state, best_bid_price, best_ask_price FROM rows
EXCEPT SELECT listing_id, event_timestamp, primary_mic, market_state, best_bid_price, best_ask_price FROM bad"""
