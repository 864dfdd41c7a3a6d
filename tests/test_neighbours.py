"""The segmented previous/next window equals a plain window over each key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import golden
from fillscope.operators.neighbours import adjacent_values
from fillscope.plans.quality import execution_quality


def _rows(seed: int):
    rng = random.Random(seed)
    start = datetime(2024, 1, 1, 7, 0, 0)
    rows = []
    for key in ("A", "B", "C"):
        t = start
        for _ in range(rng.randint(1, 300)):
            # Gaps from one second to several days, so segments hold 0, 1 or many rows.
            t += timedelta(seconds=rng.choice([1, 1, 2, 5, 60, 3599, 3600, 7200, 90000, 300000]))
            value = None if rng.random() < 0.1 else float(rng.randint(1, 1000))
            rows.append((key, "V", t, value, float(rng.randint(1, 9))))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("segment_seconds", [1, 7, 3600, 86400, 10**9])
def test_matches_plain_window(spark, seed, segment_seconds):
    df = spark.createDataFrame(
        _rows(seed), "isin string, venue string, time timestamp_ntz, a double, b double"
    )
    got = adjacent_values(
        df, ["isin", "venue"], "time", ["a", "b"], ["pa", "pb"], ["na", "nb"], segment_seconds
    )
    w = Window.partitionBy("isin", "venue").orderBy("time")
    want = df.select(
        "*",
        F.lag("a").over(w).alias("pa"),
        F.lag("b").over(w).alias("pb"),
        F.lead("a").over(w).alias("na"),
        F.lead("b").over(w).alias("nb"),
    )
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_report_does_not_depend_on_segment_length(spark):
    ex, md, rd = golden.frames(spark)
    want = golden.by_trade(execution_quality(ex, md, rd))
    for seconds in (1, 2, 5, 3600):
        assert golden.by_trade(execution_quality(ex, md, rd, segment_seconds=seconds)) == want
