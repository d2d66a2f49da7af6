"""Projections that rename, select, cast and flatten columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from brokerloom.functions.csv_text import BYTE_ORDER_MARK
from brokerloom.functions.names import quoted
from brokerloom.schemas import TEXT, columns_of_type


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [
        name.replace(BYTE_ORDER_MARK, "").strip().lower().replace(" ", "_")
        for name in rows.columns
    ]
    return rows if names == rows.columns else rows.toDF(*names)


def select_and_rename(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in ``mapping`` order, skipping any that are missing."""
    existing = set(rows.columns)
    return rows.selectExpr(
        *(
            f"{quoted(old)} AS {quoted(new)}"
            for old, new in mapping.items()
            if old in existing
        )
    )


def cast_existing_columns(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the listed columns, skipping any that are missing. In ANSI mode an invalid cast fails the job."""
    return _replace_columns(
        rows,
        {
            name: f"CAST({quoted(name)} AS {dtype.simpleString()})"
            for name, dtype in types.items()
        },
    )


def fill_nulls_with_zero(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return _replace_columns(
        rows, {name: f"coalesce({quoted(name)}, 0)" for name in columns}
    )


def fill_null_strings(rows: DataFrame) -> DataFrame:
    """Replace nulls in string columns with empty strings, matching the daily loads."""
    return _replace_columns(
        rows,
        {
            name: f"coalesce({quoted(name)}, '')"
            for name in columns_of_type(rows.schema, TEXT)
        },
    )


def _replace_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in rows.columns
        )
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a schema by name, filling missing columns with null and dropping extra ones."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    source_cols = {name: quoted(name) for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({source_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicates are kept."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def flatten_structs(rows: DataFrame, leave: Collection[str] = ()) -> DataFrame:
    """Flatten structs into one column per leaf, named by dotted path. Arrays and ``leave`` columns are kept as is."""

    def iter_leaf_paths(
        struct: StructType, prefix: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in struct:
            if isinstance(field.dataType, StructType) and (
                prefix or field.name not in leave
            ):
                yield from iter_leaf_paths(field.dataType, (*prefix, field.name))
            else:
                yield (*prefix, field.name)

    paths = iter_leaf_paths(rows.schema, ())
    return rows.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted('.'.join(path))}"
            for path in paths
        )
    )


def with_pushdown_barrier(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns that downstream filters can use without recomputing them.

    Predicate pushdown inlines a projected expression into every pushed filter, but the optimizer does not
    inline the output of a generator.
    """
    values = F.struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return rows.select("*", F.inline(F.array(values)))
