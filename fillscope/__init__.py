"""fillscope: trade execution-quality analytics on Apache Spark.

Given fills (``executions``), top-of-book quote updates (``marketdata``) and
listing reference data (``refdata``), fillscope profiles trading activity,
validates and enriches continuous-trading fills, attaches the best bid, best ask
and mid price at and around each fill's second, and measures how much of the
quoted spread each fill captured. Every step is a ``DataFrame -> DataFrame``
transformation built from Spark's own functions.
"""

from fillscope.plans.quality import execution_quality, own_second_slippage
from fillscope.plans.report import execution_report
from fillscope.sources.tables import market_tables, read_table

__all__ = [
    "execution_quality",
    "execution_report",
    "market_tables",
    "own_second_slippage",
    "read_table",
]
