"""The whole job: profile, validate, enrich, score and write the execution report."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from fillscope.operators.profile import continuous_count, execution_totals, venue_activity
from fillscope.operators.validation import in_phase, require_unique
from fillscope.plans.quality import execution_quality
from fillscope.sources.csv import read_csv, write_csv
from fillscope.sources.tables import MarketTables

log = logging.getLogger(__name__)


@dataclass
class ReportRun:
    """What one run of the job produced."""

    num_executions: int
    num_venues: int
    venue_activity: list[Row]
    num_continuous: int
    path: str
    report: DataFrame


def execution_report(
    spark: SparkSession,
    tables: MarketTables,
    output_path: str,
    neighbours: str = "positional",
    zero_spread: str = "signed",
) -> ReportRun:
    """Run the job end to end and write the report to ``output_path`` as CSV.

    1. Profile all fills: distinct executions and venues, fills per venue and date.
    2. Count continuous-trading fills and fail if a ``trade_id`` repeats among them
       (two nulls count as a repeat).
    3. Score the covered continuous fills (:func:`execution_quality`), failing if
       trade and quote times differ in type.
    4. Write the report as a CSV folder with a header, replacing earlier output.

    The returned ``report`` reads the written folder back with the report's types,
    so the report is computed once.
    """
    executions, marketdata, refdata = tables
    totals = execution_totals(executions).first()
    activity = venue_activity(executions).collect()
    num_continuous = continuous_count(executions).first()["num_continuous"]
    log.info(
        "executions: %d distinct, %d venues, %d venue-days, %d continuous",
        totals["num_executions"],
        totals["num_venues"],
        len(activity),
        num_continuous,
    )
    require_unique(in_phase(executions), ["trade_id"])

    report = execution_quality(executions, marketdata, refdata, neighbours, zero_spread)
    write_csv(report, output_path)
    log.info("execution report written to %s", output_path)
    return ReportRun(
        num_executions=totals["num_executions"],
        num_venues=totals["num_venues"],
        venue_activity=activity,
        num_continuous=num_continuous,
        path=output_path,
        report=read_csv(spark, output_path, report.schema),
    )
