"""Column expressions for parsing JSON documents and Python dict literals into VARIANT values."""

from __future__ import annotations

import ast
import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

END_SENTINEL = "end of document 5f0c1d7e"
# JSON allows duplicate keys, with the last value taking precedence. Spark only accepts them with this session config.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Python constants and their JSON equivalents.
PYTHON_TO_JSON_KEYWORDS = {"None": "null", "True": "true", "False": "false"}
# Tokens that JSON would accept or interpret differently from Python after quote replacement.
PYTHON_FALLBACK_TOKENS = ('"', "\\'", "\\/", *PYTHON_TO_JSON_KEYWORDS.values())


def parse_json_document(text: Column) -> Column:
    """Parse exactly one complete JSON document, returning null for any other input.

    Spark's parser ignores content after the first value, so the text is wrapped in an array with a trailing
    sentinel. The sentinel is the second element only if nothing follows the document.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]'))
    ).try_cast("array<variant>")

    def extract_document(items: Column) -> Column:
        return F.when(
            F.get(items, 1).try_cast("string") == END_SENTINEL, F.get(items, 0)
        )

    # Bind the array to a lambda variable so it is parsed once despite being referenced twice.
    return F.get(F.transform(F.array(wrapped), extract_document), 0)


def parse_json_with_duplicate_keys(text: Column) -> Column:
    """Python UDF fallback for ``parse_json_document`` in sessions without ``ALLOW_DUPLICATE_KEYS_CONF``."""

    # Both functions are nested so they are pickled by value for the executors.
    def deduplicate_keys(document: str) -> str | None:
        try:
            return json.dumps(json.loads(document))
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf(StringType())
    def deduplicate_keys_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                document and deduplicate_keys(document)
                for document in documents.to_pylist()
            ],
            pa.string(),
        )

    return F.try_parse_json(deduplicate_keys_udf(text))


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Never returns null."""
    return value.try_cast("struct<>").isNotNull()


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def get_object_fields(value: Column) -> Column:
    """Return a JSON object's fields as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def get_object_field(value: Column, name: str) -> Column:
    """Return a field of a JSON object. A missing field yields SQL null, but a JSON null does not."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def parse_simple_dict_literal(text: Column) -> Column:
    """Parse a Python dict literal in the JVM. On null, callers should fall back to ``parse_dict_literal``.

    Most literals differ from JSON only in their quotes and three keywords. Each replacement keyword is prefixed with
    a tab, which JSON allows between values but not inside strings, so a quoted ``'None'`` is never silently altered.
    """
    json_text = F.replace(text, F.lit("'"), F.lit('"'))
    for python_keyword, json_keyword in PYTHON_TO_JSON_KEYWORDS.items():
        json_text = F.replace(
            json_text, F.lit(python_keyword), F.lit(f"\t{json_keyword}")
        )
    is_simple = text.startswith("{") & text.endswith("}")
    for token in PYTHON_FALLBACK_TOKENS:
        is_simple &= ~text.contains(token)
    return F.when(is_simple, parse_json_document(json_text))


def parse_dict_literal(text: Column) -> Column:
    """Parse any Python dict literal with ``ast.literal_eval``, which executes no code. Other input yields null."""

    # Both functions are nested so they are pickled by value for the executors.
    def literal_to_json(literal: str) -> str | None:
        try:
            value = ast.literal_eval(literal)
            if not isinstance(value, dict):
                return None
            return json.dumps(
                value,
                skipkeys=True,
                default=lambda v: list(v) if isinstance(v, set) else str(v),
            )
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None

    @F.arrow_udf(StringType())
    def literal_to_json_udf(literals: pa.Array) -> pa.Array:
        return pa.array(
            [literal and literal_to_json(literal) for literal in literals.to_pylist()],
            pa.string(),
        )

    return F.try_parse_json(literal_to_json_udf(text))
