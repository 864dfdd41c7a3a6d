"""Scores kept current while fills and quotes arrive: only what new rows can change is scored again.

The landed quote seconds and fills are themselves read as a stream. Each of its micro-batches names the
units it touches: an instrument and second with fills, or a whole instrument where a score depends on all
its quotes. Those units are scored against everything landed, and their scores land under the batch's
id. Spark's checkpoint records which rows have been dealt with; a unit's current scores are those of the last
batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions import shift_seconds
from fillscope.operators.coverage import covered_seconds, non_null_key
from fillscope.operators.seconds import KEY, KEY_TIME, trade_seconds
from fillscope.session import staged
from fillscope.streaming.landing import BATCH_ID, land_batches, read_batches, stream_source


def merged_seconds(partials: DataFrame) -> DataFrame:
    """Best quotes per instrument and second from the partial ones of several batches."""
    best = (F.max("best_bid").alias("best_bid"), F.min("best_ask").alias("best_ask"))
    return partials.groupBy(*KEY_TIME).agg(*best)


def same_unit(left: DataFrame, right: DataFrame, unit: tuple[str, ...]) -> Column:
    """Rows of one unit; a null time matches a null time."""
    return reduce(and_, (left[c].eqNullSafe(right[c]) if c == "time" else left[c] == right[c] for c in unit))


def time_range(rows: DataFrame) -> Column:
    """Condition on ``time`` that spans the seconds of ``rows`` and the hours around them.

    Batches land roughly in order of time, so most older files are skipped by their statistics.
    """
    kind = rows.schema["time"].dataType
    ends = (F.min("time") - F.expr("INTERVAL 2 HOURS"), F.max("time") + F.expr("INTERVAL 2 HOURS"))
    low, high = rows.agg(*(end.cast("string") for end in ends)).first()
    return F.col("time").isNull() | F.col("time").between(F.lit(low).cast(kind), F.lit(high).cast(kind))


def touched_seconds(quotes: DataFrame, trades: DataFrame, fills: DataFrame, reach: int) -> DataFrame:
    """Distinct ``(isin, venue, time)`` of ``fills`` whose scores new quote seconds and ``trades`` can change.

    ``reach`` is how many seconds away a quote can change a score. ``fills`` are all that have landed.
    Seconds of new fills are touched anyway, so only those of earlier fills are looked up among the
    quotes; quote seconds without a fill near them are not kept.
    """
    new = staged(non_null_key(trades.select(*KEY_TIME)).distinct(), "touched")
    earlier = staged(trade_seconds(fills).join(new, list(KEY_TIME), "left_anti"), "touched")
    if earlier.isEmpty():
        return new
    around = F.array(*(shift_seconds("time", n) for n in range(-reach, reach + 1)))
    asked = earlier.select(*KEY, F.col("time").alias("_time"), F.explode(around).alias("time"))
    near = asked.join(quotes, list(KEY_TIME), "left_semi")
    return staged(new.unionByName(near.select(*KEY, F.col("_time").alias("time")).distinct()), "touched")


def current_scores(
    spark: SparkSession,
    work: str,
    quotes_dir: str,
    trades_dir: str,
    score: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    reach: int | None,
) -> DataFrame:
    """Score what changed since the last run and return the current scores of all quoted instruments.

    ``score(fills, seconds, scored)`` scores the fills whose ``(isin, venue, time)`` is in ``scored``,
    quoted or not. ``reach`` is how many seconds away a quote can change a score; ``None`` means
    anywhere on the same instrument.
    """
    unit = KEY if reach is None else KEY_TIME
    new_quotes, new_trades = (
        stream_source(spark, folder).select(*KEY_TIME, F.lit(quoted).alias("_quoted"))
        for folder, quoted in ((quotes_dir, True), (trades_dir, False))
    )

    def rescored(batch: DataFrame) -> dict[str, DataFrame]:
        quotes, fills = (read_batches(spark, folder).drop(BATCH_ID) for folder in (quotes_dir, trades_dir))
        if reach is None:
            touched = staged(non_null_key(batch.select(*KEY)).distinct(), "touched")
            quotes = quotes.join(touched, list(KEY), "left_semi")
            scored = staged(covered_seconds(fills, touched), "touched")
        else:
            near = time_range(batch)
            quotes, fills = quotes.where(near), fills.where(near)
            touched = scored = touched_seconds(batch.where("_quoted"), batch.where("NOT _quoted"), fills, reach)
        return {"scores": score(fills, merged_seconds(quotes), scored), "revised": touched}

    land_batches(new_quotes.unionByName(new_trades), rescored, work, f"{work}/checkpoints/scores", "scores")
    scores, revised = read_batches(spark, f"{work}/scores"), read_batches(spark, f"{work}/revised")
    last = revised.groupBy(*unit).agg(F.max(BATCH_ID).alias("_last"))
    current = scores.join(last, same_unit(scores, last, unit) & (scores[BATCH_ID] == last["_last"]), "left_semi")
    quoted = read_batches(spark, quotes_dir).select(*KEY).distinct()
    return current.join(quoted, list(KEY), "left_semi").select(*(c for c in scores.columns if c != BATCH_ID))
