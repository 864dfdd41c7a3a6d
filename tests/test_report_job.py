"""The whole job, the CSV sink and the checks done while loading."""

import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import golden
from compare import assert_same_rows, duckdb_over
from fillscope import jobs
from fillscope.plans import quality
from fillscope.plans.report import execution_report
from fillscope.sources import read_csv, read_table, write_csv
from fillscope.sources.tables import market_tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_every_value(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    report = jobs.execution_quality(spark, folder)
    path = os.path.join(scratch, "report")
    back = jobs.sink_csv(spark, folder, output_path=path)
    _same(back, report)
    assert back.where(F.col("slippage") == float("-inf")).count() > 0
    assert back.where(F.col("trader_note").isNotNull()).count() > 0
    assert_same_rows(back, duckdb_over(folder), quality.EXECUTION_QUALITY_SQL)


def test_csv_text_format(spark, scratch):
    # Made-up fill notes with separators, quotes, line breaks and blanks.
    notes = ['says "hi", twice', "line one\nline two", "  padded  ", "", None, "naïve café"]
    rows = [(i, n) for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, "id long, note string").withColumn(
        "at", F.lit("2024-01-02 09:00:01.000123").cast("timestamp_ntz")
    ).withColumn("x", F.lit(float("-inf")))
    path = os.path.join(scratch, "notes")
    write_csv(df.coalesce(1), path)
    text = open(glob.glob(os.path.join(path, "part-*.csv"))[0], encoding="utf-8").read()
    assert text.startswith("id,note,at,x\n")
    assert '"says ""hi"", twice"' in text
    assert '"line one\nline two"' in text
    assert "  padded  " in text
    assert "2024-01-02 09:00:01.000123" in text
    assert "-Infinity" in text
    back = read_csv(spark, path, df.schema)
    _same(back, df)


def test_rerun_replaces_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "report")
    first = jobs.sink_csv(spark, folder, output_path=path).count()
    second = jobs.sink_csv(spark, folder, output_path=path).count()
    assert first == second


def test_whole_job(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    run = execution_report(spark, market_tables(spark, folder), os.path.join(scratch, "out"))
    con = duckdb_over(folder)
    assert (run.num_executions, run.num_venues) == con.execute(
        "SELECT count(DISTINCT trade_id), count(DISTINCT venue) FROM executions"
    ).fetchone()
    assert run.num_continuous == con.execute(
        "SELECT count(*) FROM executions WHERE phase = 'CONTINUOUS_TRADING'"
    ).fetchone()[0]
    assert_same_rows(run.report, con, quality.EXECUTION_QUALITY_SQL)


def _tables_with_repeat(data_root, scratch):
    """A copy of the sf0.01 tables where one continuous fill is reported twice."""
    src = os.path.join(data_root, "sf0.01")
    dst = os.path.join(scratch, "tables")
    os.makedirs(dst)
    for name in ("marketdata", "refdata"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), dst)
    ex = pq.read_table(os.path.join(src, "executions.parquet"))
    phase = ex.column("phase").to_pylist()
    first = phase.index("CONTINUOUS_TRADING")
    pq.write_table(pa.concat_tables([ex, ex.slice(first, 1)]), os.path.join(dst, "executions.parquet"))
    return dst


def test_whole_job_fails_on_repeated_continuous_trade_id(spark, data_root, scratch):
    tables = _tables_with_repeat(data_root, scratch)
    with pytest.raises(ValueError, match="not unique"):
        execution_report(spark, market_tables(spark, tables), os.path.join(scratch, "out"))
    with pytest.raises(ValueError):
        jobs.clean_executions(spark, tables)


def test_odd_tables_repeat_continuous_ids(spark, data_root, scratch):
    """The odd tables repeat some continuous trade ids, so the job must refuse them."""
    folder = os.path.join(data_root, "odd")
    with pytest.raises(ValueError, match="not unique"):
        execution_report(spark, market_tables(spark, folder), os.path.join(scratch, "out"))


def test_clean_executions_passes_on_unique_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb_over(folder)
    assert_same_rows(jobs.clean_executions(spark, folder), con,
                     "SELECT * FROM executions WHERE phase = 'CONTINUOUS_TRADING'")


def test_colliding_names_fail(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    pq.write_table(pa.table({"Id": [1], "ID": [2]}), path)
    with pytest.raises(ValueError, match="collide"):
        read_table(spark, path)


def test_upper_case_names_give_same_report(spark, scratch):
    ex, md, rd = golden.frames(spark)
    folder = os.path.join(scratch, "upper")
    for name, df in (("executions", ex), ("marketdata", md), ("refdata", rd)):
        df.toDF(*[c.upper() for c in df.columns]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    t = market_tables(spark, folder)
    got = golden.by_trade(quality.execution_quality(t.executions, t.marketdata, t.refdata))
    assert got == {k: [v] for k, v in golden.REPORT.items()}


def test_mixed_time_types_fail(spark):
    ex, md, rd = golden.frames(spark)
    zoned = ex.withColumn("tradetime", F.col("tradetime").cast("timestamp"))
    with pytest.raises(TypeError, match="differ"):
        quality.execution_quality(zoned, md, rd)


def test_text_times_are_parsed(spark):
    ex, md, rd = golden.frames(spark)
    as_text = ex.withColumn("tradetime", F.date_format("tradetime", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    got = golden.by_trade(quality.execution_quality(as_text, md, rd))
    assert got == {k: [v] for k, v in golden.REPORT.items()}
