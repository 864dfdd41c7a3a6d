"""Streaming jobs: many micro-batches, a stop and a resume, same final result as batch."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_over
from fillscope.operators import profile, seconds, validation
from fillscope.plans import quality
from fillscope.streaming import jobs as stream_jobs
from fillscope.streaming.landing import BATCH_ID

SOURCE = "odd"
PARTS = 4


def _split(src: str, dst_dir: str, parts: int, first: int) -> list:
    """Write the first ``first`` of ``parts`` slices of a table, in stored order.

    Returns the remaining slices so a test can add them later.
    """
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    slices = [table.slice(i * size, size) for i in range(parts)]
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(first):
        pq.write_table(slices[i], os.path.join(dst_dir, f"part-{i:03d}.parquet"))
    return [(i, slices[i]) for i in range(first, parts)]


def _add(dst_dir: str, rest) -> None:
    for i, t in rest:
        pq.write_table(t, os.path.join(dst_dir, f"part-{i:03d}.parquet"))


@pytest.fixture()
def streamed_tables(data_root, scratch):
    """A tables folder whose fills and quotes are folders holding half their files."""
    src = os.path.join(data_root, SOURCE)
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    shutil.copy(os.path.join(src, "refdata.parquet"), tables)
    rest = {}
    for name in ("executions", "marketdata"):
        rest[name] = _split(
            os.path.join(src, f"{name}.parquet"),
            os.path.join(tables, f"{name}.parquet"),
            PARTS,
            PARTS // 2,
        )
    return tables, rest, src


def _run_twice(job, spark, tables, rest, work):
    """Run on half the files, add the rest, resume, then run once more with nothing new."""
    job(spark, tables, work_dir=work, max_files_per_trigger=1).collect()
    for name, slices in rest.items():
        _add(os.path.join(tables, f"{name}.parquet"), slices)
    job(spark, tables, work_dir=work, max_files_per_trigger=1).collect()
    return job(spark, tables, work_dir=work, max_files_per_trigger=1)


STREAM_CASES = {
    "venue_activity_stream": (stream_jobs.venue_activity_stream, profile.VENUE_ACTIVITY_SQL),
    "duplicate_trade_ids_stream": (
        stream_jobs.duplicate_trade_ids_stream,
        validation.DUPLICATE_TRADE_IDS_SQL,
    ),
    "best_quote_per_second_stream": (
        stream_jobs.best_quote_per_second_stream,
        seconds.BEST_QUOTE_PER_SECOND_SQL,
    ),
    "own_second_slippage_stream": (
        stream_jobs.own_second_slippage_stream,
        quality.OWN_SECOND_SLIPPAGE_SQL,
    ),
    "execution_quality_stream": (stream_jobs.execution_quality_stream, quality.EXECUTION_QUALITY_SQL),
    "execution_quality_exact_stream": (
        stream_jobs.execution_quality_exact_stream,
        quality.EXECUTION_QUALITY_EXACT_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_resumes_to_batch_result(spark, streamed_tables, scratch, name):
    tables, rest, src = streamed_tables
    job, sql = STREAM_CASES[name]
    result = _run_twice(job, spark, tables, rest, os.path.join(scratch, "work"))
    assert_same_rows(result, duckdb_over(src), sql)


@pytest.mark.parametrize("name", ["execution_quality_stream", "execution_quality_exact_stream"])
def test_a_run_scores_only_what_new_rows_can_change(spark, streamed_tables, scratch, name):
    """One quote that comes late revises its own surroundings and leaves other scores alone."""
    tables, rest, src = streamed_tables
    for table, slices in rest.items():
        _add(os.path.join(tables, f"{table}.parquet"), slices)
    job, _ = STREAM_CASES[name]
    work = os.path.join(scratch, "work")
    before = job(spark, tables, work_dir=work).where("best_bid IS NOT NULL AND time IS NOT NULL")
    fill = before.orderBy("trade_id", "time").first()
    quotes = pq.read_table(os.path.join(src, "marketdata.parquet"))
    refdata = pq.read_table(os.path.join(src, "refdata.parquet")).to_pylist()
    listings = [r["Id"] for r in refdata if r["ISIN"] == fill.isin]
    late = {  # made up for this test: a bid above all others of that second
        "listing_id": listings[0], "event_timestamp": fill.time, "primary_mic": fill.venue,
        "market_state": "CONTINUOUS_TRADING", "best_bid_price": fill.best_bid + 1000, "best_ask_price": None,
    }
    _add(os.path.join(tables, "marketdata.parquet"), [(90, pa.Table.from_pylist([late], quotes.schema))])
    after = job(spark, tables, work_dir=work)
    same = (F.col("isin") == fill.isin) & (F.col("venue") == fill.venue) & (F.col("time") == F.lit(fill.time))
    assert {r.best_bid for r in after.where(same).collect()} == {fill.best_bid + 1000}
    revised = spark.read.parquet(os.path.join(work, "revised"))
    last = revised.agg(F.max(BATCH_ID)).first()[0]
    revised = revised.where(F.col(BATCH_ID) == last).collect()
    assert {(r.isin, r.venue) for r in revised} == {(fill.isin, fill.venue)}
    if name != "execution_quality_stream":
        assert all(abs((r.time - fill.time).total_seconds()) <= 1 for r in revised)


@pytest.mark.parametrize("name", ["own_second_slippage_stream", "execution_quality_exact_stream"])
def test_quote_seconds_without_fills_are_not_revised(spark, streamed_tables, scratch, name):
    """Quotes outnumber fills by far; only seconds that hold a fill are kept as touched, in any run."""
    tables, rest, src = streamed_tables
    work = os.path.join(scratch, "work")
    _run_twice(STREAM_CASES[name][0], spark, tables, rest, work)
    unit = ["isin", "venue", "time"]
    revised, fills = (spark.read.parquet(os.path.join(work, f)).select(BATCH_ID, *unit) for f in ("revised", "trades"))
    assert revised.count() > 0
    assert revised.select(*unit).exceptAll(revised.select(*unit).distinct()).count() > 0  # late quotes revise earlier fills
    assert revised.select(*unit).subtract(fills.select(*unit)).count() == 0


def test_stream_reads_a_single_table_file(spark, data_root, scratch):
    """A table stored as one file streams as one batch and gives the batch result."""
    folder = os.path.join(data_root, "sf0.001")
    result = stream_jobs.venue_activity_stream(spark, folder, work_dir=os.path.join(scratch, "w"))
    assert_same_rows(result, duckdb_over(folder), profile.VENUE_ACTIVITY_SQL, ordered=True)



@pytest.mark.parametrize(
    "name, folder",
    [
        ("venue_activity_stream", "venue_activity"),
        ("duplicate_trade_ids_stream", "trade_id_counts"),
        ("best_quote_per_second_stream", "quote_seconds"),
    ],
)
def test_rerun_batch_is_not_counted_twice(spark, streamed_tables, scratch, name, folder):
    """A batch landed but not committed (a crash in between) runs again on restart;
    its landed partial is replaced, so the merged result still equals the batch one."""
    tables, rest, src = streamed_tables
    job, sql = STREAM_CASES[name]
    work = os.path.join(scratch, "work")
    for table, slices in rest.items():
        _add(os.path.join(tables, f"{table}.parquet"), slices)
    job(spark, tables, work_dir=work, max_files_per_trigger=1).collect()
    commits = os.path.join(work, "checkpoints", folder, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    assert f"{BATCH_ID}={last}" in os.listdir(os.path.join(work, folder))
    # A crash before the commit leaves neither the commit file nor its checksum.
    for leftover in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, leftover)):
            os.remove(os.path.join(commits, leftover))
    result = job(spark, tables, work_dir=work, max_files_per_trigger=1)
    assert_same_rows(result, duckdb_over(src), sql, ordered=name == "venue_activity_stream")
