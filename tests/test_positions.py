"""Positions, order lives, markets together and bad ticks: against SQL, and by hand."""

import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_over
from fillscope import jobs
from fillscope.operators import ticks, validation
from fillscope.plans import best_execution, markets, positions

CASES = {
    "daily_profit": (jobs.daily_profit, positions.DAILY_PROFIT_SQL),
    "order_life_benchmark": (jobs.order_life_benchmark, best_execution.ORDER_LIFE_BENCHMARK_SQL),
    "off_market_fills": (jobs.off_market_fills, best_execution.OFF_MARKET_FILLS_SQL),
    "consolidated_quotes": (jobs.consolidated_quotes, markets.CONSOLIDATED_QUOTES_SQL),
    "market_lead_lag": (jobs.market_lead_lag, markets.MARKET_LEAD_LAG_SQL),
    "clean_quotes": (jobs.clean_quotes, ticks.CLEAN_QUOTES_SQL),
    "self_crossing_fills": (jobs.self_crossing_fills, positions.SELF_CROSSING_FILLS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_agrees_with_sql(spark, data_root, size, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, size)
    # Profits are exact here and sums of doubles there; mids often end in a 5 at the fifth digit.
    digits = 4 if name == "daily_profit" else 9
    assert assert_same_rows(job(spark, folder), duckdb_over(folder), sql, digits=digits) > 0


def at(second, day=2):
    return datetime(2026, 3, day, 9, second // 60, second % 60)


def test_profit_of_a_position_that_turns(spark):
    """Made-up fills: 10 bought at 1, 15 sold at 3 (5 of them short), bought back at 2 the next day."""
    fills = [(1, "I", "M", at(1), 10, 1.0), (2, "I", "M", at(2), -15, 3.0), (3, "I", "M", at(1, 3), 7, 2.0), (4, "I", "M", at(2, 3), 0, 9.0)]
    df = spark.createDataFrame(fills, "trade_id long, isin string, venue string, tradetime timestamp_ntz, quantity long, price double")
    refdata = spark.createDataFrame([("I", "M", "EUR"), ("I", "N", "GBP")], "isin string, primary_mic string, currency string")
    days = [tuple(r)[3:] for r in positions.daily_profit(df, refdata).orderBy("date").collect()]
    assert days == [(10, 15, 10, 20.0, -5), (7, 0, 5, 5.0, 2)]


def test_average_mid_leaves_out_the_night(spark):
    """Made-up quotes: mids 10 and 20 for two seconds each, then 40 for one second the next day."""
    best = spark.createDataFrame(
        [("I", "M", at(1), 10.0, 10.0), ("I", "M", at(3), 20.0, 20.0), ("I", "M", at(4), None, 1.0), ("I", "M", at(5), 40.0, 40.0), ("I", "M", at(9, 4), 40.0, 40.0)],
        "isin string, venue string, time timestamp_ntz, best_bid double, best_ask double",
    )
    asked = [at(0), at(1), at(2), at(4), at(5), at(50), at(7, 3), at(8, 4), at(9, 4), at(7, 5)]
    found = best_execution.mid_totals(best, spark.createDataFrame([("I", "M", t) for t in asked], "isin string, venue string, time timestamp_ntz"))
    totals = {r.time: (float(r.total), r.n) for r in found.collect()}
    assert [totals[t] for t in asked] == [(0, 0), (10, 1), (20, 2), (60, 4), (100, 5), (100, 5), (100, 5), (100, 5), (140, 6), (140, 6)]


@pytest.mark.parametrize("segment_seconds", [86_400, 300])
def test_bad_ticks_are_found_whatever_the_segments(spark, data_root, scratch, segment_seconds):
    """Some quotes are spoiled for this test, so that there are bad ticks to find."""
    quotes = spark.read.parquet(os.path.join(data_root, "sf0.01", "marketdata.parquet"))
    spoiled = F.when(F.abs(F.hash(*quotes.columns)) % 90 == 0, 1.3).otherwise(1.0)
    quotes.withColumn("best_bid_price", F.col("best_bid_price") * spoiled).write.parquet(f"{scratch}/marketdata.parquet")
    continuous = validation.in_market_state(spark.read.parquet(f"{scratch}/marketdata.parquet"))
    kept, bad = ticks.split_bad_ticks(continuous, segment_seconds=segment_seconds)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW marketdata AS SELECT * FROM read_parquet('{scratch}/marketdata.parquet/*.parquet')")
    assert bad.count() > 300 and kept.count() + bad.count() == continuous.distinct().count()
    assert_same_rows(kept, con, ticks.CLEAN_QUOTES_SQL)


def test_only_fills_that_meet_an_opposite_one_are_counted(spark):
    """Made-up fills; those without an opposite one in time must not reach the counting, whose rows are many per fill."""
    fills = [(1, 0, 5), (2, 10, -5), (3, 21, 5), (4, 40, 1), (5, 41, 1), (6, 60, -1), (7, 60, -1), (8, 60, 2), (9, 71, -3)]
    df = spark.createDataFrame([("I", *f) for f in fills], "isin string, trade_id long, _at long, quantity long")
    assert {r.trade_id for r in positions.meeting_opposite(df, ["isin"], 10).collect()} == {1, 2, 6, 7, 8}
    seconds = [(i, None, "I", "M", at(s), q, 1.0, validation.CONTINUOUS_TRADING) for i, s, q in fills]
    named = "trade_id long, order_id long, isin string, venue string, tradetime timestamp_ntz, quantity long, price double, phase string"
    crossing = positions.self_crossing_fills(spark.createDataFrame(seconds, named), seconds=10)
    plan = crossing._jdf.queryExecution().optimizedPlan().toString()
    # Read from the top: events are made of the fills found here, and these are found in stretches of time.
    assert plan.index("Generate explode(") < plan.index(" lead(") < plan.rindex("Generate explode(")
    found = {r.trade_id: (r.crossing_fills, r.crossing_quantity, r.nearest_trade_id) for r in crossing.collect()}
    assert found == {1: (1, 5, 2), 2: (1, 5, 1), 6: (1, 2, 8), 7: (1, 2, 8), 8: (2, 2, 6)}
