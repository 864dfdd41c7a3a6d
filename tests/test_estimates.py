"""Sketch-based estimates stay within 5% of the exact counts and never count repeats."""

import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over
from fillscope import jobs
from fillscope.operators import profile
from fillscope.operators.seconds import rounded_second_sql


def _within(estimate, exact, tolerance=0.05):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_execution_totals_estimate(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = jobs.approx_execution_totals(spark, path).first()
    exact = duckdb_over(path).execute(
        "SELECT count(DISTINCT trade_id), count(DISTINCT venue) FROM executions"
    ).fetchone()
    assert _within(got["num_executions"], exact[0])
    assert _within(got["num_venues"], exact[1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_estimate(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = jobs.approx_coverage_counts(spark, path).first()
    exact = jobs.coverage_counts(spark, path).first()
    for c in ("traded_keys", "quoted_keys", "matched_keys"):
        assert _within(got[c], exact[c]), c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trade_seconds_estimate_per_key(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r["isin"], r["venue"]): r["num_seconds"]
           for r in jobs.approx_trade_seconds_per_key(spark, path).collect()}
    exact = dict(
        ((i, v), n)
        for i, v, n in duckdb_over(path).execute(
            f"""SELECT isin, venue, count(DISTINCT {rounded_second_sql('tradetime')})
            FROM executions
            WHERE phase = 'CONTINUOUS_TRADING' AND isin IS NOT NULL AND venue IS NOT NULL
              AND tradetime IS NOT NULL
            GROUP BY 1, 2"""
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_large_cardinality_estimate(spark):
    """Beyond the exact range of the sketch the error stays within bounds."""
    df = spark.range(0, 2_000_000).select(
        (F.col("id") % 1_500_000).alias("trade_id"), F.lit("X").alias("venue")
    )
    got = profile.approx_execution_totals(df).first()
    assert _within(got["num_executions"], 1_500_000)
    assert got["num_venues"] == 1


def test_empty_input_gives_zero(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    empty = spark.read.parquet(os.path.join(path, "executions.parquet")).limit(0)
    got = profile.approx_execution_totals(empty).first()
    assert (got["num_executions"], got["num_venues"]) == (0, 0)
