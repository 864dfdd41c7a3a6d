"""Epoch-nanosecond time columns: rounding to the second before any narrowing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from fillscope.functions import nanos_to_wall_clock, round_nanos_to_second
from fillscope.plans import quality
from fillscope.sources.tables import market_tables

NS = 1_000_000_000
EPOCH = dt.datetime(1970, 1, 1)
DAY_2026_03_02 = 1_772_409_600  # 2026-03-02 00:00:00 in epoch seconds


def _expected_second(n):
    """Half-to-even rounding of epoch nanoseconds, in plain integer arithmetic."""
    if n is None:
        return None
    s, rest = divmod(n, NS)
    if rest > NS // 2 or (rest == NS // 2 and s % 2 == 1):
        s += 1
    return EPOCH + dt.timedelta(seconds=s)


def _expected_wall(n):
    if n is None:
        return None
    s, rest = divmod(n, NS)
    return EPOCH + dt.timedelta(seconds=s, microseconds=rest // 1000)


# Ties on even and odd seconds, one nanosecond either side of a tie, the last half
# second of a day, values before 1970 and a null.
BASE = DAY_2026_03_02 + 10 * 3600
VALUES = [
    BASE * NS + NS // 2,
    (BASE + 1) * NS + NS // 2,
    (BASE + 2) * NS + NS // 2 + 1,
    (BASE + 2) * NS + NS // 2 - 1,
    (BASE + 3) * NS + 999,
    (DAY_2026_03_02 - 1) * NS + NS // 2,
    DAY_2026_03_02 * NS - 1,
    -NS // 2,
    -3 * NS // 2,
    -1,
    0,
    None,
]


def test_rounding_matches_integer_arithmetic(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "i int, n long")
    got = {
        r["i"]: (r["second"], r["wall"])
        for r in df.select(
            "i",
            round_nanos_to_second("n").alias("second"),
            nanos_to_wall_clock("n").alias("wall"),
        ).collect()
    }
    for i, v in enumerate(VALUES):
        assert got[i] == (_expected_second(v), _expected_wall(v)), (i, v)


def test_nanosecond_parquet_scores_against_the_right_second(spark, scratch):
    """A fill at :02.500000001 belongs to second :03, where the only quote is."""
    trade_ns = (BASE + 2) * NS + NS // 2 + 1
    quote_ns = (BASE + 3) * NS + 100
    ns = pa.timestamp("ns")
    # A made-up listing, fill and quote, only for this test.
    tables = {
        "executions": pa.table(
            {
                "trade_id": pa.array([1], pa.int64()),
                "isin": ["XS0000000001"],
                "venue": ["XPAR"],
                "tradetime": pa.array([trade_ns], ns),
                "phase": ["CONTINUOUS_TRADING"],
                "quantity": pa.array([-10], pa.int64()),
                "price": [100.25],
            }
        ),
        "marketdata": pa.table(
            {
                "listing_id": pa.array([1001], pa.int64()),
                "event_timestamp": pa.array([quote_ns], ns),
                "primary_mic": ["XPAR"],
                "market_state": ["CONTINUOUS_TRADING"],
                "best_bid_price": [100.0],
                "best_ask_price": [100.5],
            }
        ),
        "refdata": pa.table(
            {
                "id": pa.array([1001], pa.int64()),
                "isin": ["XS0000000001"],
                "currency": ["EUR"],
                "primary_ticker": ["T1.PA"],
                "primary_mic": ["XPAR"],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, os.path.join(scratch, f"{name}.parquet"))

    key = "spark.sql.legacy.parquet.nanosAsLong"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        t = market_tables(spark, scratch)
        assert dict(t.executions.dtypes)["tradetime"] == "bigint"
        rows = quality.execution_quality(t.executions, t.marketdata, t.refdata).collect()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)

    assert len(rows) == 1
    row = rows[0]
    assert row["time"] == _expected_second(trade_ns) == dt.datetime(2026, 3, 2, 10, 0, 3)
    assert row["date"] == dt.date(2026, 3, 2)
    assert (row["best_bid"], row["best_ask"]) == (100.0, 100.5)
    assert row["slippage"] == 0.5
    assert row["tradetime"] == trade_ns
