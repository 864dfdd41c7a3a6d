"""CSV sink for the execution report, and the matching reader.

The written folder holds one header line per part file and one record per row.
Null is an empty field, an empty string is ``""``, timestamps keep their
microseconds, dates are ``yyyy-MM-dd`` and negative infinity is ``-Infinity``.
Text holding the separator, a quote or a line break is quoted with inner quotes
doubled, and leading and trailing blanks are kept, so reading the folder back with
the report's schema returns exactly the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_READ_NULL_MARKER = "\u0000"

_SHARED_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing whatever ``path`` held.

    Each task writes its own part file, so the write is as parallel as the data.
    """
    df.write.mode("overwrite").options(
        **_SHARED_OPTIONS, nullValue="", emptyValue='""', lineSep="\n"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with the given column types.

    Records may span lines (quoted line breaks), so each part file is read by one
    task; the writer produces one part per task, which keeps the read parallel.

    The parser hands an unquoted empty field over as the null marker and a quoted
    one (``""``) as the empty string. The marker is a lone NUL character rather
    than the empty string, so that ``""`` comes back as an empty string, not null.
    """
    return (
        spark.read.schema(schema)
        .options(**_SHARED_OPTIONS, nullValue=_READ_NULL_MARKER, multiLine="true", mode="FAILFAST")
        .csv(path)
    )
