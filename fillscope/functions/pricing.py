"""Column expressions for trade side, instrument keys, mid prices and spread capture."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side codes of a fill: a negative quantity is a sell, anything else (zero and
# missing included) counts as a buy.
BUY = 1
SELL = 2

NEGATIVE_INFINITY = float("-inf")

# How slippage treats a zero spread: "signed" gives negative infinity for a
# negative numerator and null otherwise; "null" gives null whatever the numerator.
ZERO_SPREAD_MODES = ("signed", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_if_nan(c: Column | str) -> Column:
    """Treat NaN as missing, so that ``max``/``min`` skip it instead of letting it win."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def trade_side(quantity: Column | str) -> Column:
    """2 for a negative quantity, otherwise 1 (zero and null give 1)."""
    return F.when(_col(quantity) < 0, F.lit(SELL)).otherwise(F.lit(BUY)).cast("int")


def instrument_key(isin: Column | str, venue: Column | str) -> Column:
    """``isin`` + ``_`` + ``venue`` exactly as stored; null when either part is null."""
    return F.concat(_col(isin), F.lit("_"), _col(venue))


def mid_price(bid: Column | str, ask: Column | str) -> Column:
    """Plain average of bid and ask; null when either is null."""
    return (_col(bid) + _col(ask)) / 2


def spread_capture(
    side: Column | str,
    price: Column | str,
    bid: Column | str,
    ask: Column | str,
    zero_spread: str = "signed",
) -> Column:
    """Share of the quoted spread a fill captured (higher is better).

    A sell scores ``(price - bid) / (ask - bid)``, a buy ``(ask - price) / (ask - bid)``:
    0 at the far touch, 0.5 at mid, 1 at the near touch. It is not clipped, and a
    crossed quote makes the denominator negative. At zero spread the division is never
    evaluated: ``zero_spread="signed"`` gives negative infinity for a negative
    numerator and null otherwise, ``zero_spread="null"`` always gives null. A NaN or
    null input gives null.
    """
    if zero_spread not in ZERO_SPREAD_MODES:
        raise ValueError(f"zero_spread must be one of {ZERO_SPREAD_MODES}, not {zero_spread!r}")
    side, price, bid, ask = (_col(c) for c in (side, price, bid, ask))
    spread = ask - bid
    numerator = F.when(side == SELL, price - bid).otherwise(ask - price)
    if zero_spread == "signed":
        at_zero = F.when(numerator < 0, F.lit(NEGATIVE_INFINITY))
    else:
        at_zero = F.lit(None).cast("double")
    return F.when(spread == 0, at_zero).otherwise(missing_if_nan(numerator / spread))
