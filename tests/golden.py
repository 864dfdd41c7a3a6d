"""A hand-worked twelve-fill example covering the report's edge cases.

All rows are made up for the tests. Times are on 2024-01-02. Listing 1 (AAA on
XPAR) has quotes at several seconds, including a rounding tie, an auction quote,
a zero spread and a crossed book; BBB has a one-sided quote; CCC only an auction
quote; listing 9 is unknown.
"""

from datetime import datetime

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CT = "CONTINUOUS_TRADING"

REFDATA_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("isin", StringType()),
        StructField("currency", StringType()),
        StructField("primary_ticker", StringType()),
        StructField("primary_mic", StringType()),
    ]
)
MARKETDATA_SCHEMA = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("primary_mic", StringType()),
        StructField("market_state", StringType()),
        StructField("best_bid_price", DoubleType()),
        StructField("best_ask_price", DoubleType()),
    ]
)
EXECUTIONS_SCHEMA = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("isin", StringType()),
        StructField("venue", StringType()),
        StructField("tradetime", TimestampNTZType()),
        StructField("phase", StringType()),
        StructField("quantity", LongType()),
        StructField("price", DoubleType()),
    ]
)


def at(second: int, micros: int = 0) -> datetime:
    return datetime(2024, 1, 2, 9, 0, second, micros)


REFDATA = [
    (1, "AAA", "EUR", "AAA.PA", "XPAR"),
    (2, "BBB", "EUR", "BBB.AS", "XAMS"),
    (3, "CCC", "EUR", "CCC.BR", "XBRU"),
]

MARKETDATA = [
    (1, at(1, 200000), "XPAR", CT, 99.0, 101.0),
    (1, at(1, 500000), "XPAR", CT, 99.5, 101.5),  # tie, rounds up to :02
    (1, at(2, 100000), "XPAR", "AUCTION", 200.0, 1.0),  # not continuous
    (1, at(2, 500000), "XPAR", CT, 99.0, 100.5),  # tie, rounds down to :02
    (1, at(3), "XPAR", CT, 100.0, 102.0),
    (1, at(6), "XPAR", CT, 50.0, 150.0),  # near no kept fill
    (1, at(10), "XPAR", CT, 101.0, 101.0),  # zero spread
    (1, at(19), "XPAR", CT, 102.0, 104.0),  # second 20 has no quote
    (1, at(30), "XPAR", CT, 105.0, 104.0),  # crossed
    (2, at(2), "XAMS", CT, 10.0, None),  # one-sided
    (3, at(2), "XBRU", "AUCTION", 5.0, 6.0),
    (9, at(2), "XPAR", CT, 1.0, 2.0),  # unknown listing
]

EXECUTIONS = [
    (1, "AAA", "XPAR", at(2, 400000), CT, 10, 99.75),
    (2, "AAA", "XPAR", at(1, 500000), CT, -5, 99.75),
    (3, "AAA", "XPAR", at(10), CT, 0, 100.0),
    (4, "AAA", "XPAR", at(10, 500000), CT, 7, 102.0),
    (5, "AAA", "XPAR", at(9, 600000), CT, -7, 101.0),
    (6, "AAA", "XPAR", at(20), CT, 1, 103.0),
    (7, "AAA", "XPAR", at(30), CT, -1, 104.5),
    (8, "BBB", "XAMS", at(2), CT, None, 10.5),
    (9, "AAA", "XAMS", at(2), CT, 3, 100.0),  # other venue: dropped
    (10, "CCC", "XBRU", at(2), CT, 3, 5.5),  # no continuous quote: dropped
    (11, "AAA", "XPAR", at(6), "OPENING_AUCTION", 3, 100.0),  # phase: dropped
    (12, "ZZZ", "XPAR", at(2), CT, 3, 1.5),  # unknown isin: dropped
]

NEG_INF = float("-inf")

# trade_id: side, time, best_bid, best_ask, best_bid_min_1s, best_bid_1s,
# best_ask_min_1s, best_ask_1s, mid_price, mid_price_min_1s, mid_price_1s, slippage
REPORT = {
    1: (1, at(2), 99.5, 100.5, 99.0, 100.0, 101.0, 102.0, 100.0, 100.0, 101.0, 0.75),
    2: (2, at(2), 99.5, 100.5, 99.0, 100.0, 101.0, 102.0, 100.0, 100.0, 101.0, 0.25),
    3: (1, at(10), 101.0, 101.0, 100.0, 102.0, 102.0, 104.0, 101.0, 101.0, 103.0, None),
    4: (1, at(10), 101.0, 101.0, 100.0, 102.0, 102.0, 104.0, 101.0, 101.0, 103.0, NEG_INF),
    5: (2, at(10), 101.0, 101.0, 100.0, 102.0, 102.0, 104.0, 101.0, 101.0, 103.0, None),
    6: (1, at(20), None, None, None, None, None, None, None, None, None, None),
    7: (2, at(30), 105.0, 104.0, 102.0, None, 104.0, None, 104.5, 103.0, None, 0.5),
    8: (1, at(2), 10.0, None, None, None, None, None, None, None, None, None),
}

REPORT_FIELDS = (
    "side",
    "time",
    "best_bid",
    "best_ask",
    "best_bid_min_1s",
    "best_bid_1s",
    "best_ask_min_1s",
    "best_ask_1s",
    "mid_price",
    "mid_price_min_1s",
    "mid_price_1s",
    "slippage",
)


def frames(spark, executions=EXECUTIONS, marketdata=MARKETDATA, refdata=REFDATA):
    return (
        spark.createDataFrame(executions, EXECUTIONS_SCHEMA),
        spark.createDataFrame(marketdata, MARKETDATA_SCHEMA),
        spark.createDataFrame(refdata, REFDATA_SCHEMA),
    )


def by_trade(df):
    """Report rows keyed by trade id, as tuples of REPORT_FIELDS (lists if repeated)."""
    out = {}
    for row in df.collect():
        out.setdefault(row["trade_id"], []).append(tuple(row[f] for f in REPORT_FIELDS))
    return out
