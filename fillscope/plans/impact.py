"""What the desk's own trading does to prices.

Fills of one instrument and side that follow each other closely form a burst. The mid just before
it, at its end and some minutes later tell how far the burst moved the market and how much of the move
stayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions import missing_if_nan, trade_side
from fillscope.operators.seconds import QUOTE_CTES, sql_with
from fillscope.plans.best_execution import (
    BASIS_POINTS,
    DIGITS,
    HOMED_CTES,
    MIDS_CTE,
    signed_bps,
    standing_mids,
    with_home_market,
)

QUIET_SECONDS = 300
BURST = ("isin", "market", "side", "start_time")


def trading_bursts(trades: DataFrame, refdata: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Runs of fills of one ISIN, home market and side, over all venues and orders.

    More than ``quiet_seconds`` without such a fill end a burst, and so does the end of the date.
    Fills without a usable price, size, second or home market are left out. Fills combine by second
    before they are shuffled, and a busy instrument is dealt out by date.
    """
    fills = trades.where(
        F.col("isin").isNotNull() & F.col("time").isNotNull()
        & missing_if_nan("price").isNotNull() & (F.col("quantity") != 0)
    ).select("isin", "venue", "time", "price", F.abs("quantity").alias("size"), trade_side("quantity").alias("side"))
    homed = with_home_market(fills, refdata).where("market IS NOT NULL")
    run = F.session_window("time", f"{quiet_seconds} seconds").alias("run")
    return (
        homed.groupBy("isin", "market", "side", F.to_date("time").alias("date"), run)
        .agg(
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("num_fills"),
            F.sum("size").alias("quantity"),
            (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("avg_price"),
        )
        .select("isin", "market", "side", F.col("run.start").alias("start_time"),
                "end_time", "num_fills", "quantity", "avg_price")
    )


def burst_impact(
    trades: DataFrame, best: DataFrame, refdata: DataFrame,
    quiet_seconds: int = QUIET_SECONDS, later_seconds: int = QUIET_SECONDS,
) -> DataFrame:
    """Each burst with the mids around it.

    ``before_mid`` stood in the second before the first fill, ``end_mid`` in the last fill's second and
    ``later_mid`` ``later_seconds`` after it; each is null where that date has no quote so far.
    ``impact_bps`` is the move from the first to the second, ``lasting_bps`` from the first to the third,
    positive in the direction of the desk's trading: up for buys, down for sells.
    """
    bursts = trading_bursts(trades, refdata, quiet_seconds)
    moments = {
        "before_mid": F.col("start_time") - F.make_dt_interval(secs=F.lit(1)),
        "end_mid": F.col("end_time"),
        "later_mid": F.col("end_time") + F.make_dt_interval(secs=F.lit(later_seconds)),
    }
    asked = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), at.alias("at")) for n, at in moments.items()]))
    probes = bursts.withColumn("_asked", asked).withColumn("_at", F.col("_asked.at")).withColumnRenamed("market", "venue")
    found = standing_mids(best, probes, "_at", own_second=True).withColumnRenamed("venue", "market")
    rest = [c for c in bursts.columns if c not in BURST]

    def mid_at(name: str) -> Column:
        return F.max(F.when(F.col("_asked.name") == name, F.col("mid_price"))).alias(name)

    around = found.groupBy(*BURST).agg(*[F.first(c).alias(c) for c in rest], *map(mid_at, moments))
    return around.select(
        *bursts.columns, *moments,
        signed_bps("side", F.col("end_mid") - F.col("before_mid"), "before_mid").alias("impact_bps"),
        signed_bps("side", F.col("later_mid") - F.col("before_mid"), "before_mid").alias("lasting_bps"),
    )


# DuckDB SQL stating what the query returns.


def _standing_sql(name: str, source: str, at: str) -> str:
    """``source`` with the mid standing at ``at`` on that date as ``name``."""
    return f"""with_{name} AS (
  SELECT b.*, CASE WHEN CAST(m.time AS DATE) = CAST({at} AS DATE) THEN m.mid END AS {name}
  FROM {source} b ASOF LEFT JOIN mids m ON m.isin = b.isin AND m.venue = b.market AND m.time <= {at}
)"""


_MOVE = f"""round((CASE side WHEN 2 THEN -1 ELSE 1 END)
         * ({BASIS_POINTS} * ({{}} - before_mid) / nullif(before_mid, 0)), {DIGITS})"""

BURST_IMPACT_SQL = sql_with(
    [*QUOTE_CTES, MIDS_CTE, *HOMED_CTES, """usable AS (
  SELECT isin, market, CASE WHEN quantity < 0 THEN 2 ELSE 1 END AS side, time, price, abs(quantity) AS size
  FROM homed
  WHERE isin IS NOT NULL AND market IS NOT NULL AND time IS NOT NULL AND quantity <> 0
    AND price IS NOT NULL AND NOT isnan(price)
)""", f"""begun AS (
  SELECT *, coalesce(date_diff('second', lag(time) OVER day, time) > {QUIET_SECONDS}, true) AS begins
  FROM usable WINDOW day AS (PARTITION BY isin, market, side, CAST(time AS DATE) ORDER BY time)
)""", """numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (
    PARTITION BY isin, market, side, CAST(time AS DATE) ORDER BY time ROWS UNBOUNDED PRECEDING) AS run
  FROM begun
)""", """bursts AS (
  SELECT isin, market, side, min(time) AS start_time, max(time) AS end_time, count(*) AS num_fills,
         CAST(sum(size) AS BIGINT) AS quantity, sum(price * size) / sum(size) AS avg_price
  FROM numbered GROUP BY isin, market, side, CAST(time AS DATE), run
)""",
     _standing_sql("before_mid", "bursts", "b.start_time - INTERVAL 1 SECOND"),
     _standing_sql("end_mid", "with_before_mid", "b.end_time"),
     _standing_sql("later_mid", "with_end_mid", f"b.end_time + INTERVAL {QUIET_SECONDS} SECOND")],
    f"""SELECT *, {_MOVE.format("end_mid")} AS impact_bps, {_MOVE.format("later_mid")} AS lasting_bps
FROM with_later_mid""",
)
