"""Stream sources and durable, exactly-once sinks shared by the streaming jobs.

No input row may be dropped for lateness: a quote or fill can arrive any time
after rows with later timestamps. An event-time watermark would drop such rows, so
none is used, and no state store is kept either (it would have to hold every group
ever seen, growing with all history). Instead:

* every aggregate the jobs keep combines associatively (count, max, min), so each
  micro-batch aggregates only its own rows and :func:`land_batch_aggregates` writes
  that partial result to ``<out>/_batch_id=<n>``, replacing the folder if the batch
  is re-run after a failure (a re-run batch reads the same logged offsets), so a
  restarted query never counts a row twice. Readers merge the partials with the
  same aggregate (sum of counts, max of maxima, min of minima); a late row simply
  lands in a later batch and joins its group when read;
* fills land the same way, each batch as it is.

Each query runs with ``availableNow``: it processes everything present, in as
many micro-batches as the source allows, and stops; run again on the same
folders it resumes from the last committed batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillscope.sources.tables import lowercase_columns

BATCH_ID = "_batch_id"


def stream_source(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream of files, with lower-cased column names.

    ``path`` is a folder of Parquet files (new files are picked up as they appear)
    or a single Parquet file. The schema comes from the files already there.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = posixpath.basename(path.rstrip("/"))
    some_row = batch.select("_metadata.file_path").first()
    some_file = some_row[0] if some_row else "".join(batch.inputFiles()[:1])
    if unquote(some_file).endswith(f"/{'/'.join(path.rstrip('/').split('/')[-2:]).lstrip('/')}"):
        # A single file: watch its folder, restricted to that file name.
        stream = reader.option("pathGlobFilter", name).parquet(posixpath.dirname(path.rstrip("/")))
    else:
        stream = reader.parquet(path)
    return lowercase_columns(stream)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0, numPartitions=1).select(*columns)


def land_batches(
    rows: DataFrame,
    make: Callable[[DataFrame], dict[str, DataFrame]],
    out_dir: str,
    checkpoint_dir: str,
    name: str,
) -> None:
    """Run a row stream to completion, landing the tables that ``make`` gives for each micro-batch.

    Each table has a folder of its name in ``out_dir``, with one sub-folder per batch.
    """
    spark = rows.sparkSession
    # A committed empty batch -1 lets readers load the folders before any data lands.
    for table, df in make(empty_table(spark, rows.schema)).items():
        empty_table(spark, df.schema).write.mode("ignore").parquet(f"{out_dir}/{table}/{BATCH_ID}=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for table, df in make(batch).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{table}/{BATCH_ID}={batch_id}")

    query = (
        rows.writeStream.queryName(name)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def land_batch_aggregates(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    name: str,
) -> None:
    """Land ``aggregate`` of each micro-batch in ``out_dir``.

    ``aggregate`` is a grouped aggregation whose results merge by aggregating again,
    or returns the rows as they are.
    """
    folder, table = out_dir.rsplit("/", 1)
    land_batches(rows, lambda batch: {table: aggregate(batch)}, folder, checkpoint_dir, name)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All landed rows, with the batch in ``BATCH_ID``."""
    return spark.read.parquet(out_dir)


def read_batch_aggregates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The partial aggregates landed by :func:`land_batch_aggregates`, one row per batch
    and group; the caller merges them."""
    return read_batches(spark, out_dir).drop(BATCH_ID)
