"""Best execution, markouts, shortfall, spreads and repair: against SQL and by hand."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_over
from fillscope import jobs
from fillscope.operators import validation
from fillscope.operators.seconds import with_text_times
from fillscope.plans import best_execution, impact

CASES = {
    "burst_impact": (jobs.burst_impact, impact.BURST_IMPACT_SQL),
    "fill_markouts": (jobs.fill_markouts, best_execution.FILL_MARKOUTS_SQL),
    "order_shortfall": (jobs.order_shortfall, best_execution.ORDER_SHORTFALL_SQL),
    "venue_best_execution": (jobs.venue_best_execution, best_execution.VENUE_BEST_EXECUTION_SQL),
    "quoted_spread_by_day": (jobs.quoted_spread_by_day, best_execution.QUOTED_SPREAD_BY_DAY_SQL),
    "repair_executions": (jobs.repair_executions, validation.REPAIR_EXECUTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_agrees_with_sql(spark, data_root, size, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, size)
    # Means of doubles depend on the order of the sum in their last digits.
    assert assert_same_rows(job(spark, folder), duckdb_over(folder), sql, digits=5) > 0


def test_every_fill_is_returned_repeated_or_quarantined(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for _ in range(2):  # the second run's quarantine takes the place of the first's
        kept = jobs.repair_executions(spark, folder, "fills_set_aside")
    aside = spark.table("fills_set_aside")
    fills = spark.read.parquet(f"{folder}/executions.parquet")
    assert aside.count() > 0
    assert kept.groupBy("trade_id").count().where("count > 1").isEmpty()
    assert kept.unionByName(aside).distinct().exceptAll(fills.distinct()).isEmpty()
    assert fills.distinct().exceptAll(kept.unionByName(aside).distinct()).isEmpty()
    null_safe = kept.withColumnRenamed("trade_id", "k").select("k")
    assert aside.join(null_safe, F.col("trade_id").eqNullSafe(F.col("k")), "left_semi").isEmpty()


def test_home_market_and_standing_mid_by_hand(spark):
    """Made-up instrument: listed on one market, also filled on a venue without quotes."""

    def at(second):
        return datetime(2026, 3, 2, 9, 0, second)

    refdata = spark.createDataFrame([("I", "HOME")], "isin string, primary_mic string")
    best = spark.createDataFrame(
        [("I", "HOME", at(1), 99.0, 101.0), ("I", "HOME", at(5), 100.0, 102.0), ("I", "HOME", at(7), None, 90.0)],
        "isin string, venue string, time timestamp_ntz, best_bid double, best_ask double",
    )
    trades = spark.createDataFrame(
        [(7, "I", "DARK", at(5), 10, 101.0), (7, "I", "HOME", at(9), 30, 103.0), (7, "I", "DARK", None, -5, 99.0)],
        "order_id long, isin string, venue string, time timestamp_ntz, quantity long, price double",
    )
    orders = {r.side: r for r in best_execution.order_shortfall(trades, best, refdata).collect()}
    buy, sell = orders[1], orders[2]
    assert (buy.market, buy.num_fills, buy.filled_quantity, buy.avg_price) == ("HOME", 2, 40, 102.5)
    assert buy.arrival_mid == 100.0  # the quote of the first fill's own second does not count
    assert math.isclose(buy.shortfall_bps, 250.0)
    assert (sell.arrival_mid, sell.shortfall_bps) == (None, None)
    venues = {r.venue: r for r in best_execution.venue_best_execution(trades, best, refdata).collect()}
    assert (venues["DARK"].num_fills, venues["DARK"].compared_fills, venues["DARK"].better_fills) == (2, 1, 1)
    assert (venues["HOME"].num_fills, venues["HOME"].compared_fills) == (1, 0)
    day = best_execution.quoted_spread_by_day(best).first()
    assert (day.num_seconds, day.held_seconds, day.crossed_seconds) == (3, 6, 0)


def test_bursts_end_after_more_than_the_quiet_time(spark):
    """Made-up fills: 300 seconds apart still belong together, 301 do not, nor do other sides."""

    def at(second, day=2):
        return datetime(2026, 3, day, 9, second // 60, second % 60)

    refdata = spark.createDataFrame([("I", "HOME")], "isin string, primary_mic string")
    best = spark.createDataFrame(
        [("I", "HOME", at(9), 99.0, 101.0), ("I", "HOME", at(300), 100.0, 102.0), ("I", "HOME", at(700), 99.5, 101.5)],
        "isin string, venue string, time timestamp_ntz, best_bid double, best_ask double",
    )
    trades = spark.createDataFrame(
        [("I", "HOME", at(10), 10, 101.0), ("I", "DARK", at(310), 30, 103.0), ("I", "HOME", at(611), 1, 100.0),
         ("I", "HOME", at(310), -5, 100.0), ("I", "HOME", at(10, 3), 2, 100.0), ("I", "HOME", None, 2, 100.0),
         ("I", "HOME", at(320), 0, 100.0), ("I", "HOME", at(330), 9, float("nan")), ("J", "DARK", at(10), 2, 100.0)],
        "isin string, venue string, time timestamp_ntz, quantity long, price double",
    )
    rows = impact.burst_impact(trades, best, refdata).orderBy("side", "start_time").collect()
    found = [(r.side, r.start_time, r.end_time, r.num_fills, r.quantity, r.avg_price) for r in rows]
    assert found == [
        (1, at(10), at(310), 2, 40, 102.5),
        (1, at(611), at(611), 1, 1, 100.0),
        (1, at(10, 3), at(10, 3), 1, 2, 100.0),
        (2, at(310), at(310), 1, 5, 100.0),
    ]
    assert [(r.before_mid, r.end_mid, r.later_mid) for r in rows] == [
        (100.0, 101.0, 101.0), (101.0, 101.0, 100.5), (None, None, None), (101.0, 101.0, 101.0),
    ]
    assert (rows[0].impact_bps, rows[0].lasting_bps, rows[2].impact_bps) == (100.0, 100.0, None)
    assert math.isclose(rows[1].lasting_bps, -49.50495)


FORMAT = "dd/MM/yyyy HH:mm:ss.SSSSSSSSS"


def test_text_times_round_by_all_digits(spark):
    texts = {
        "02/03/2026 09:00:02.500000000": 2,
        "02/03/2026 09:00:02.500000001": 3,
        "02/03/2026 09:00:03.499999999": 3,
        "02/03/2026 09:00:03.500000000": 4,
    }
    found = with_text_times(spark.createDataFrame([(t,) for t in [*texts, None]], "tradetime string"), FORMAT).collect()
    assert [r.time and r.time.second for r in found] == [*texts.values(), None]
    assert found[1].tradetime == datetime(2026, 3, 2, 9, 0, 2, 500000)


@pytest.mark.parametrize(
    "text",
    ["31/02/2026 09:00:02.500000000", "02/03/2026 09:00:02.500000000+02:00", "02/03/2026 09:00:02.5", ""],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_of_another_form_fails(spark, text, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a time of the form|CANNOT_PARSE|INVALID_DATETIME|could not be parsed"):
            with_text_times(spark.createDataFrame([(text,)], "tradetime string"), FORMAT).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
