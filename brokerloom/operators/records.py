"""Parse JSON pages into records. Pages and records each come in three formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerloom.functions import json_text
from brokerloom.functions.json_text import (
    elements,
    is_object,
    get_object_field,
    get_object_fields,
)
from brokerloom.operators.columns import (
    with_pushdown_barrier,
    flatten_structs,
    union_by_name,
)
from brokerloom.operators.screening import ValidationResult
from brokerloom.schemas import TEXT
from brokerloom.session import materialize_with_count


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one VARIANT ``item`` per record, with a 1-based ``record_no``.

    A valid body is an array, an object with a ``data`` array, or a single object without ``data``. Any other
    body produces one row with ``record_no`` 0; only these rows retain the ``body``.
    """
    page = F.col("page")
    data = get_object_field(page, "data")
    items = F.coalesce(
        elements(page),
        elements(data),
        F.when(is_object(page) & data.isNull(), F.array(page)),
    )
    parsed = with_pushdown_barrier(
        pages, page=json_text.parse_json_document(F.col("body"))
    )
    if pages.sparkSession.conf.get(json_text.ALLOW_DUPLICATE_KEYS_CONF) != "true":
        fallback = json_text.parse_json_with_duplicate_keys(
            F.when(page.isNull(), F.col("body"))
        )
        parsed = with_pushdown_barrier(parsed, retried=fallback).withColumn(
            "page", F.coalesce(page, "retried")
        )
    parsed = with_pushdown_barrier(parsed, items=items)
    other_cols = [name for name in pages.columns if name != "body"]
    exploded = parsed.withColumn(
        "body", F.expr("IF(items IS NULL, body, NULL)")
    ).selectExpr(
        *other_cols,
        "body",
        "posexplode(coalesce(items, array(CAST(NULL AS VARIANT)))) AS (place, item)",
    )
    return exploded.selectExpr(
        *other_cols, "IF(item IS NULL, 0, place + 1) AS record_no", "item", "body"
    )


def parse_page_records(pages: DataFrame) -> ValidationResult:
    """Parse page records into VARIANT objects in ``record``, keeping the pages' other columns.

    A record with a ``data`` field is unwrapped one level; the field holds an object or a string containing a
    Python dict literal. Invalid pages are rejected as ``bad_page``, and records that yield no object as
    ``bad_record``. Only literals that the JVM cannot parse fall back to Python.
    """
    item, content, literal = map(F.col, ("item", "content", "literal"))
    data = get_object_field(item, "data")
    items = with_pushdown_barrier(
        explode_page_items(pages),
        content=F.coalesce(data, item),
        literal=F.when(data.isNotNull() & ~is_object(data), data.try_cast("string")),
    )
    from_jvm = F.when(is_object(content), content).otherwise(
        json_text.parse_simple_dict_literal(literal)
    )
    items = with_pushdown_barrier(items, from_jvm=from_jvm)
    items = with_pushdown_barrier(
        items,
        from_python=json_text.parse_dict_literal(F.when(F.isnull("from_jvm"), literal)),
    )
    id_cols = [*(name for name in pages.columns if name != "body"), "record_no"]
    return ValidationResult(
        items.selectExpr(
            *id_cols,
            "coalesce(from_jvm, from_python) AS record",
            f"struct({', '.join(id_cols)}, IF(record_no = 0, body, to_json(item)) AS text) AS raw",
            "CASE WHEN record_no = 0 THEN 'bad_page' WHEN record IS NULL THEN 'bad_record' END AS reason",
        )
    )


def extract_json_fields(records: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Replace ``record`` with one string column per dotted path. Arrays and objects become compact JSON."""
    schema = _build_schema_from_paths(path.split(".") for path in paths)
    other_cols = [name for name in records.columns if name != "record"]
    extracted = with_pushdown_barrier(records, picked=F.col("record").try_cast(schema))
    return flatten_structs(extracted.select(*other_cols, "picked.*"), leave=other_cols)


def _build_schema_from_paths(paths: Iterable[list[str]]) -> StructType:
    subpaths_by_field: dict[str, list[list[str]]] = {}
    for name, *subpath in paths:
        subpaths_by_field.setdefault(name, []).append(subpath)
    struct = StructType()
    for name, subpaths in subpaths_by_field.items():
        struct.add(name, _build_schema_from_paths(subpaths) if all(subpaths) else TEXT)
    return struct


def explode_leaf_fields(records: DataFrame) -> DataFrame:
    """Explode each record into one row per non-object field, at any depth and without a predefined schema.

    ``path`` is the dotted field path. Arrays are treated as leaves, with their length in ``number_value``. Each
    iteration expands one level of nesting and passes only the nested objects to the next.
    """
    id_cols = [name for name in records.columns if name != "record"]
    objects = records.selectExpr(
        *id_cols, "CAST(NULL AS STRING) AS path", "record AS object"
    )
    levels, has_nested = [], True
    while has_nested:
        level = objects.select(
            *id_cols, "path", F.explode(get_object_fields(F.col("object")))
        )
        level = level.selectExpr(*id_cols, "concat_ws('.', path, key) AS path", "value")
        level, has_nested = materialize_with_count(
            level.withColumn("nested", is_object(F.col("value"))), "nested"
        )
        levels.append(level.filter("NOT nested"))
        objects = level.filter("nested").withColumnRenamed("value", "object")

    leaves = union_by_name(levels).withColumn(
        "type", F.substring_index(F.schema_of_variant("value"), "<", 1)
    )
    return leaves.selectExpr(
        *id_cols,
        "path",
        """CASE type WHEN 'STRING' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
                     WHEN 'VOID' THEN 'missing' ELSE 'number' END AS kind""",
        "IF(kind IN ('text', 'boolean'), string(value), NULL) AS text_value",
        """CASE kind WHEN 'number' THEN try_cast(value AS DOUBLE)
                     WHEN 'list' THEN size(try_cast(value AS ARRAY<VARIANT>)) END AS number_value""",
    )
