"""Helpers for comparing a DataFrame with the result of a DuckDB query over a dataset directory."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from brokerloom.sources.dataset import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return conn.sql(query).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, including duplicate counts. Doubles are compared exactly."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:2]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )
    assert not ordered or actual_rows == expected_rows, "The rows are in another order"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
