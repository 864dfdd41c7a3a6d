"""The execution report on the hand-worked example and its variations."""

import pytest

import golden
from fillscope.operators import coverage, profile, validation
from fillscope.plans import quality
from fillscope.plans.quality import execution_quality


def _report(spark, **kw):
    ex, md, rd = golden.frames(spark, **{k: v for k, v in kw.items() if k in ("executions", "marketdata", "refdata")})
    opts = {k: v for k, v in kw.items() if k in ("neighbours", "zero_spread")}
    return execution_quality(ex, md, rd, **opts)


def test_positional_report_matches_hand_worked_values(spark):
    got = golden.by_trade(_report(spark))
    assert got == {k: [v] for k, v in golden.REPORT.items()}


def test_report_columns_follow_executions_columns(spark):
    df = _report(spark)
    assert df.columns == [
        *golden.EXECUTIONS_SCHEMA.names,
        "date",
        "side",
        "primary_ticker",
        "primary_mic",
        "time",
        "isin_venue",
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
    ]
    row = df.where("trade_id = 1").first()
    assert row["isin_venue"] == "AAA_XPAR"
    assert row["primary_ticker"] == "AAA.PA"
    assert str(row["date"]) == "2024-01-02"


def test_exact_neighbours(spark):
    got = golden.by_trade(_report(spark, neighbours="exact"))
    want = dict(golden.REPORT)
    for t in (3, 4, 5, 7):
        r = list(want[t])
        r[4:8] = [None] * 4
        r[9:11] = [None] * 2
        want[t] = tuple(r)
    r = list(want[6])
    r[4], r[6], r[9] = 102.0, 104.0, 103.0
    want[6] = tuple(r)
    assert got == {k: [v] for k, v in want.items()}


def test_null_spread_mode(spark):
    got = golden.by_trade(_report(spark, zero_spread="null"))
    assert got[4][0][-1] is None
    assert got[1][0][-1] == 0.75


def test_own_second_slippage(spark):
    ex, md, rd = golden.frames(spark)
    rows = {r["trade_id"]: r for r in quality.own_second_slippage(ex, md, rd).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[4]["slippage"] == float("-inf")
    assert rows[6]["best_bid"] is None


def test_dual_listing_repeats_trades(spark):
    refdata = [*golden.REFDATA, (4, "AAA", "EUR", "AAA.AS", "XAMS")]
    df = _report(spark, refdata=refdata)
    assert df.count() == 15
    assert sorted(r["primary_mic"] for r in df.where("trade_id = 1").collect()) == ["XAMS", "XPAR"]


def test_nan_quote_changes_nothing(spark):
    nan = float("nan")
    marketdata = [*golden.MARKETDATA, (1, golden.at(2), "XPAR", golden.CT, nan, nan)]
    assert golden.by_trade(_report(spark, marketdata=marketdata)) == {
        k: [v] for k, v in golden.REPORT.items()
    }


def test_removing_a_trade_moves_positional_neighbours(spark):
    executions = [e for e in golden.EXECUTIONS if e[0] != 6]
    got = golden.by_trade(_report(spark, executions=executions))
    for t in (3, 4, 5):
        assert got[t][0][5] == 105.0


def test_no_quotes_gives_empty_report_with_full_schema(spark):
    df = _report(spark, marketdata=[])
    assert df.count() == 0
    assert len(df.columns) == len(golden.EXECUTIONS_SCHEMA.names) + 16


def test_profile_and_coverage(spark):
    ex, md, rd = golden.frames(spark)
    totals = profile.execution_totals(ex).first()
    assert (totals["num_executions"], totals["num_venues"]) == (12, 3)
    activity = [(r["venue"], r["num_trades"]) for r in profile.venue_activity(ex).collect()]
    assert activity == [("XAMS", 2), ("XBRU", 1), ("XPAR", 9)]
    assert profile.continuous_count(ex).first()["num_continuous"] == 11
    traded = coverage.traded_keys(validation.in_phase(ex))
    quoted = coverage.quoted_keys_of(quality.keyed_quotes(md, rd))
    counts = coverage.coverage_counts(traded, quoted).first()
    assert tuple(counts) == (5, 2, 2)


def _with_ids(ids):
    rows = list(golden.EXECUTIONS)
    for pos, new_id in ids.items():
        r = list(rows[pos])
        r[0] = new_id
        rows[pos] = tuple(r)
    return rows


@pytest.mark.parametrize(
    "ids, fails",
    [
        ({1: 1}, True),  # trade 2 takes id 1: a continuous repeat
        ({10: 1}, False),  # auction trade 11 takes id 1: checked after the filter
        ({0: None}, False),  # one null id passes
        ({0: None, 1: None}, True),  # two null ids fail
    ],
)
def test_uniqueness_check(spark, ids, fails):
    ex = spark.createDataFrame(_with_ids(ids), golden.EXECUTIONS_SCHEMA)
    continuous = validation.in_phase(ex)
    if fails:
        with pytest.raises(ValueError):
            validation.require_unique(continuous, ["trade_id"])
    else:
        assert validation.require_unique(continuous, ["trade_id"]) is continuous


def test_auction_repeat_keeps_counts(spark):
    ex = spark.createDataFrame(_with_ids({10: 1}), golden.EXECUTIONS_SCHEMA)
    assert profile.execution_totals(ex).first()["num_executions"] == 11
    assert sum(r["num_trades"] for r in profile.venue_activity(ex).collect()) == 12
