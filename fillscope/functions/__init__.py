"""Column builders: pure ``Column -> Column`` expressions built from Spark functions."""

from fillscope.functions.pricing import (
    BUY,
    NEGATIVE_INFINITY,
    SELL,
    instrument_key,
    mid_price,
    missing_if_nan,
    spread_capture,
    trade_side,
)
from fillscope.functions.timing import (
    as_wall_clock,
    calendar_date,
    epoch_second,
    nanos_to_wall_clock,
    round_nanos_to_second,
    round_text_to_second,
    round_to_second,
    rounded_second,
    shift_seconds,
    text_to_wall_clock,
)

__all__ = [
    "BUY",
    "NEGATIVE_INFINITY",
    "SELL",
    "as_wall_clock",
    "calendar_date",
    "epoch_second",
    "instrument_key",
    "mid_price",
    "missing_if_nan",
    "nanos_to_wall_clock",
    "round_nanos_to_second",
    "round_text_to_second",
    "round_to_second",
    "rounded_second",
    "shift_seconds",
    "spread_capture",
    "text_to_wall_clock",
    "trade_side",
]
