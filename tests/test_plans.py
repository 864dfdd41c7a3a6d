"""Plan checks: everything stays in the JVM, filters reach the scans, no task gets a whole key."""

import contextlib
import io
import os
import re

import pytest

from fillscope import jobs


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


REPORT_JOBS = [
    jobs.execution_quality,
    jobs.execution_quality_exact,
    jobs.own_second_slippage,
    jobs.quote_context,
    jobs.quote_neighbours,
    jobs.best_quote_per_second,
    jobs.fill_markouts,
    jobs.order_shortfall,
    jobs.venue_best_execution,
    jobs.quoted_spread_by_day,
    jobs.order_life_benchmark,
    jobs.off_market_fills,
    jobs.consolidated_quotes,
    jobs.market_lead_lag,
    jobs.burst_impact,
    jobs.slippage_quantiles,
    jobs.daily_profit,
    jobs.self_crossing_fills,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "Python" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [jobs.execution_quality, jobs.own_second_slippage])
def test_phase_and_state_filters_reach_the_scans(spark, folder, job):
    plan = _plan(job(spark, folder))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", plan))
    assert "EqualTo(phase,CONTINUOUS_TRADING)" in pushed
    assert "EqualTo(market_state,CONTINUOUS_TRADING)" in pushed


def test_key_set_scan_reads_only_key_columns(spark, folder):
    plan = _plan(jobs.coverage_counts(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    quote_schemas = [s for s in schemas if "listing_id" in s]
    assert quote_schemas
    for s in quote_schemas:
        assert "best_bid_price" not in s and "best_ask_price" not in s


def test_neighbour_windows_are_partitioned_by_key_and_more(spark, folder):
    plan = _plan(jobs.execution_quality(spark, folder), mode="simple")
    windows = re.findall(r"Window \[.*", plan)
    assert windows
    for w in windows:
        spec = re.search(r"windowspecdefinition\(([^)]*)\)", w).group(1)
        # Every window partitions by isin and venue before ordering.
        assert spec.startswith("isin") and "venue" in spec, w


@pytest.fixture()
def no_broadcast(spark):
    """Plan as at full size: nothing small enough to broadcast, no run-time re-planning."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job", [jobs.execution_quality, jobs.quote_context])
def test_quotes_are_reduced_before_their_shuffle(spark, folder, no_broadcast, job):
    """With a probe set too large to broadcast, the per-second quote aggregation
    combines map-side and the probe filter joins after it, so raw quote updates
    never pass through a shuffle."""
    lines = [l for l in _plan(job(spark, folder), mode="simple").splitlines() if l.strip()]
    partial = [i for i, l in enumerate(lines) if "partial_max(bid" in l]
    assert partial
    for i in partial:
        assert "Exchange hashpartitioning(isin" in lines[i - 1], lines[i - 1]
    raw_shuffles = [
        l for l in lines if "Exchange" in l and "hashpartitioning" in l and "best_bid_price" in l
    ]
    assert not raw_shuffles


@pytest.mark.parametrize("job", [jobs.execution_quality, jobs.execution_quality_exact])
def test_whole_fills_are_never_shuffled_by_instrument_alone(spark, folder, no_broadcast, job):
    """Notes travel once by instrument and second, so a busy instrument fills no single task."""
    nodes = _plan(job(spark, folder)).split("\n\n")
    wide = [n for n in nodes if re.match(r"\(\d+\) Exchange", n.strip()) and "trader_note" in n]
    keys = [re.sub(r"#\d+", "", re.search(r"hashpartitioning\((.*), \d+\)", n).group(1)) for n in wide]
    assert [k for k in keys if "venue" in k] == ["isin, venue, coalesce(time, 1970-01-01 00:00:00), isnull(time)"]


@pytest.mark.parametrize("job", [jobs.probe_times, jobs.quote_context_exact])
def test_fills_become_distinct_seconds_before_they_meet_by_instrument(spark, folder, no_broadcast, job):
    """What is shuffled by ``(isin, venue)`` alone has been made distinct by second first."""
    lines = [l for l in _plan(job(spark, folder), mode="simple").splitlines() if l.strip()]
    depth = [re.search(r"[A-Z*]", l).start() for l in lines]
    gathered = [i for i, l in enumerate(lines) if re.search(r"hashpartitioning\(isin#\d+L?, venue#\d+, \d+\)", l)]
    assert gathered
    for i in gathered:
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        below = "\n".join(lines[i + 1 : end])
        assert "tradetime" not in below or re.search(r"hashpartitioning\(isin#\d+, venue#\d+, time#\d+", below), below


@pytest.fixture()
def small_broadcasts(spark):
    """Plan as for large tables: only what is known to be small may be broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "30KB")
    yield
    spark.conf.set(key, before)


def _shuffled(df) -> list[str]:
    """The shuffles of a plan, each with its columns."""
    return [n for n in _plan(df).split("\n\n") if re.match(r"\(\d+\) Exchange", n.strip())]


@pytest.mark.parametrize(
    "job, wide",
    [
        (jobs.traded_quotes, "best_bid_price"),
        (jobs.quoted_trades, "trader_note"),
        (jobs.uncovered_executions, "trader_note"),
    ],
)
def test_rows_filtered_by_a_small_key_set_are_not_shuffled(spark, folder, small_broadcasts, job, wide):
    """The key set is written down first, so its true size is known and it is broadcast."""
    assert not [n for n in _shuffled(job(spark, folder)) if wide in n]


def test_probe_quotes_reads_quotes_once(spark, folder):
    plan = _plan(jobs.probe_quotes(spark, folder))
    scans = [s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan) if "event_timestamp" in s or "listing_id" in s]
    assert len(scans) == 1


def test_coverage_by_venue_counts_before_it_shuffles(spark, folder, no_broadcast):
    lines = [l for l in _plan(jobs.coverage_by_venue(spark, folder), mode="simple").splitlines() if l.strip()]
    counted = [i for i, l in enumerate(lines) if "partial_count(1)" in l]
    assert counted and all("Exchange hashpartitioning(isin" in lines[i - 1] for i in counted)


def test_duplicate_rows_shuffles_only_suspects(spark, folder, small_broadcasts):
    """Whole rows meet the repeated hashes in a broadcast join before anything is shuffled."""
    lines = _plan(jobs.duplicate_execution_rows(spark, folder), mode="simple").splitlines()
    shuffles = [i for i, l in enumerate(lines) if "Exchange hashpartitioning" in l]
    joins = [i for i, l in enumerate(lines) if "BroadcastHashJoin" in l and "LeftSemi" in l]
    assert len(shuffles) == len(joins) == 1 and shuffles[0] < joins[0]
