"""Session settings the jobs read, and the ones we recommend for running them.

The library never changes session settings. It reads where the shared folder is: the
session's checkpoint directory (``spark.checkpoint.dir``), or where that is unset, its
warehouse. Every executor must reach it. Jobs that write intermediate results (stream
checkpoints, landed batches, the report's CSV when no path is given) take a fresh
sub-folder of it per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings we run the jobs with. Adaptive execution re-plans joins from real sizes
# (turning joins against small key sets into broadcast joins) and splits skewed
# shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, or else a folder in its warehouse."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs").rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/fillscope/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then read one fixed result: a lost executor costs a re-read, not a
    recomputation, and Spark plans with the table's true size.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, name: str) -> None:
    """Write ``df`` to a new folder under the shared folder and let the catalog's ``name`` mean it.

    ``name`` becomes a view of plain Parquet files, so readers see either the old rows or the new ones.
    Earlier files stay, and a table of that name is not touched: the job then fails.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
