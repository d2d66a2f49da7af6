"""Read the affiliate system's paginated JSON responses from a directory.

A directory contains raw response bodies, either one per ``page-<number>.json`` file or bundled into
``part-*.json`` files with one ``{"page_id": ..., "body": "..."}`` per line, to avoid millions of small files.
Monthly results are partitioned into ``month_year=<YYYY-MM>/`` subdirectories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.operators.columns import create_empty_df
from brokerloom.periods import DayRange
from brokerloom.schemas import BIGINT, TEXT, schema
from brokerloom.sources.files import Folder

PAGE_SCHEMA = schema(page_id=BIGINT, body=TEXT)
MONTHLY_PAGE_SCHEMA = schema(page_id=BIGINT, body=TEXT, month_year=TEXT)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``page_id`` and ``body`` of every page in a directory."""
    return _read_folders(spark, [path]).drop("path")


def read_monthly_pages(spark: SparkSession, path: str, days: DayRange) -> DataFrame:
    """Read the pages for months that overlap ``days``, adding ``month_year``. Other partitions are not listed."""
    root = Folder(spark, path)
    month_paths = [
        root / name
        for month in days.months()
        if root.has(name := f"month_year={month}")
    ]
    if not month_paths:
        return create_empty_df(spark, MONTHLY_PAGE_SCHEMA)
    month = F.regexp_extract("path", r"month_year=(\d{4}-\d\d)/[^/]*$", 1)
    return (
        _read_folders(spark, month_paths).withColumn("month_year", month).drop("path")
    )


def _read_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    bundled_pages = spark.read.json(
        paths, schema=PAGE_SCHEMA, mode="FAILFAST", pathGlobFilter="part-*"
    )
    single_pages = spark.read.text(
        paths, wholetext=True, pathGlobFilter="page-[0-9]*.json"
    )
    page_id_sql = r"bigint(regexp_extract(_metadata.file_name, '\\d+', 0))"
    return bundled_pages.selectExpr(
        "page_id", "body", "_metadata.file_path AS path"
    ).union(single_pages.selectExpr(page_id_sql, "value", "_metadata.file_path"))
