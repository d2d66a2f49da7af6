"""CSV reader and writer for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
ROWS_PER_FILE = 500_000

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, escaping quotes by doubling them.

    Nulls are written as empty fields and empty strings as ``""``. If ``rows`` is sorted, file names follow that order.
    """
    rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on malformed rows or a header that does not match ``schema``."""
    # With the default nullValue, the reader would also parse quoted empty strings as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, enforceSchema=False
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")
