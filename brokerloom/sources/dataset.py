"""Readers for a dataset directory, which stores each platform table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerloom import schemas
from brokerloom.books import BrokerTables
from brokerloom.operators.skew import repartition_if_small

TABLE_SCHEMAS = {
    **{name: entity.schema for name, entity in schemas.ENTITIES.items()},
    **{
        f"staged_{name}": entity.staged_schema
        for name, entity in schemas.ENTITIES.items()
    },
    "export_files": schemas.EXPORT_FILES,
    "export_lines": schemas.EXPORT_LINES,
    "affiliate_pages": schemas.AFFILIATE_PAGES,
    "roi_pages": schemas.ROI_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_unparsed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read staged rows, export lines or pages, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), unique_key=TABLE_SCHEMAS[name].names[0]
    )


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> BrokerTables:
    """Read the dataset's users, deposits and trades tables."""
    return BrokerTables(
        **{name: read_table(spark, data_dir, name) for name in schemas.ENTITIES}
    )


def read_staged(spark: SparkSession, data_dir: str) -> BrokerTables:
    """Read the daily extracts staged for loading, with export columns still as strings."""
    return BrokerTables(
        **{
            name: read_unparsed(spark, data_dir, f"staged_{name}")
            for name in schemas.ENTITIES
        }
    )
