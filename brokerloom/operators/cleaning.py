"""Rule-based parsing of raw string columns, using projections with no shuffles or Python UDFs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from brokerloom.functions import parsing
from brokerloom.functions.names import quoted
from brokerloom.operators.columns import with_pushdown_barrier, normalize_headers
from brokerloom.operators.screening import ValidationResult
from brokerloom.schemas import (
    BIGINT,
    DEPOSITS,
    DOUBLE,
    TEXT,
    TIMESTAMP_NTZ,
    TRADES,
    USERS,
    columns_of_type,
)


@dataclass(frozen=True)
class ParseRule:
    """A column parser, and whether a parse failure rejects the row or only sets the value to null."""

    parse: Callable[[Column], Column]
    rejects_row: bool = False


INTEGER_RULE = ParseRule(parsing.whole_number)
DECIMAL_RULE = ParseRule(parsing.decimal_number)
DOLLAR_AMOUNT_RULE = ParseRule(parsing.dollar_amount, rejects_row=True)
GROUPED_AMOUNT_RULE = ParseRule(parsing.grouped_amount, rejects_row=True)
UTC_TIMESTAMP_RULE = ParseRule(parsing.utc_time)
LOCAL_TIMESTAMP_RULE = ParseRule(parsing.clock_time)
NAIVE_TIMESTAMP_RULE = ParseRule(parsing.zoneless_time, rejects_row=True)
TEXT_OR_EMPTY_RULE = ParseRule(parsing.text_or_empty)


def build_rules_by_type(
    schema: StructType, rules: Mapping[DataType, ParseRule]
) -> dict[str, ParseRule]:
    """Map each column in a schema to the rule for its data type, if there is one."""
    return {
        field.name: rules[field.dataType] for field in schema if field.dataType in rules
    }


FACT_RULES = {
    BIGINT: INTEGER_RULE,
    DOUBLE: DOLLAR_AMOUNT_RULE,
    TIMESTAMP_NTZ: UTC_TIMESTAMP_RULE,
}
TABLE_RULES = {
    "users": build_rules_by_type(
        USERS, FACT_RULES | {TIMESTAMP_NTZ: NAIVE_TIMESTAMP_RULE}
    )
    | {"id": INTEGER_RULE},
    "deposits": build_rules_by_type(DEPOSITS, FACT_RULES),
    "trades": build_rules_by_type(TRADES, FACT_RULES),
}
INFERRED_RULES = {"integer": INTEGER_RULE, "number": DECIMAL_RULE}

# The lenient loader detects timestamp columns by name substring and numeric columns by exact name.
TIMESTAMP_NAME_HINTS = ("date", "created", "updated")
NUMERIC_COLUMN_RULES = {
    "user_id": INTEGER_RULE,
    "aff": INTEGER_RULE,
    "balance": DECIMAL_RULE,
}


def clean(table: str, raw_df: DataFrame) -> ValidationResult:
    """Parse raw ``users``, ``deposits`` or ``trades`` rows into typed columns.

    An invalid amount or registration timestamp rejects the row as ``bad_value``; an invalid id, count or
    other timestamp becomes null. Missing columns are skipped and unknown columns pass through.
    """
    parsed = apply_rules(
        normalize_headers(raw_df).selectExpr("*", "struct(*) AS raw"),
        TABLE_RULES[table],
    )
    validated = parsed.withColumn("reason", F.expr("IF(unreadable, 'bad_value', NULL)"))
    validated = validated.drop("unreadable", "unique_id")
    return ValidationResult(
        validated.withColumnRenamed("id", "user_id") if table == "users" else validated
    )


def apply_rules(df: DataFrame, rules: Mapping[str, ParseRule]) -> DataFrame:
    """Parse the columns in ``rules`` in place and add ``unreadable``, true if a parse failure rejects the row.

    Columns with the same rule are parsed as one array, which keeps the plan and the generated code small.
    """
    strict, lenient, projections, failure_conditions = {}, {}, {}, []
    for group_index, (rule, names) in enumerate(
        _group_columns_by_rule(df, rules).items()
    ):
        parsed_col, raw_array_sql = f"_parsed_{group_index}", _string_array_sql(names)
        (strict if rule.rejects_row else lenient)[parsed_col] = F.transform(
            F.expr(raw_array_sql), rule.parse
        )
        projections |= {
            name: f"{parsed_col}[{index}] AS {quoted(name)}"
            for index, name in enumerate(names)
        }
        if rule.rejects_row:
            failure_conditions.append(
                f"size(array_compact({parsed_col})) < size(array_compact({raw_array_sql}))"
            )
    # Only strict columns go behind the pushdown barrier, so a quarantine query does not parse the rest.
    parsed = (with_pushdown_barrier(df, **strict) if strict else df).withColumns(
        lenient
    )
    return parsed.selectExpr(
        *(projections.get(name, quoted(name)) for name in df.columns),
        f"{' OR '.join(failure_conditions) or 'false'} AS unreadable",
    )


def find_parse_errors(table: str, raw_df: DataFrame, row_key: str) -> DataFrame:
    """Return one row per value that ``clean`` cannot parse, with its row key, column, raw value and effect."""

    def build_rule_errors(rule: ParseRule, names: Sequence[str]) -> Column:
        effect = "row_rejected" if rule.rejects_row else "set_null"

        def build_error(name: Column, raw_value: Column) -> Column:
            error = F.struct(
                name.alias("column_name"),
                raw_value.alias("raw_value"),
                F.lit(effect).alias("effect"),
            )
            return F.when(raw_value.isNotNull() & rule.parse(raw_value).isNull(), error)

        return F.zip_with(
            F.lit(list(names)), F.expr(_string_array_sql(names)), build_error
        )

    columns_by_rule = _group_columns_by_rule(raw_df, TABLE_RULES[table])
    all_errors = F.concat(
        *(build_rule_errors(rule, names) for rule, names in columns_by_rule.items())
    )
    return raw_df.select(row_key, F.inline(F.array_compact(all_errors)))


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column that contains only integers, or only numbers, to the matching type.

    Inference scans all rows once. Intended for exploration: phone numbers, for example, lose leading zeros.
    """
    names = columns_of_type(raw_df.schema, TEXT)
    if not names:
        return raw_df
    unpivoted = raw_df.selectExpr(
        f"posexplode({_string_array_sql(names)}) AS (place, text)"
    )
    widest_types = unpivoted.groupBy("place").agg(
        F.max(parsing.value_type_rank(F.col("text")))
    )
    types = {
        names[index]: parsing.VALUE_TYPES[rank]
        for index, rank in widest_types.collect()
    }
    rules = {
        name: INFERRED_RULES[type_name]
        for name, type_name in types.items()
        if type_name in INFERRED_RULES
    }
    return apply_rules(raw_df, rules).drop("unreadable")


def coerce_for_load(df: DataFrame) -> DataFrame:
    """Leniently coerce any table's types based on its column names, so that no value can fail a load."""
    rules = {
        field.name: rule for field in df.schema if (rule := _get_lenient_rule(field))
    }
    return apply_rules(df, rules).drop("unreadable")


def _get_lenient_rule(field: StructField) -> ParseRule | None:
    if field.dataType == TIMESTAMP_NTZ:
        return None
    if field.name == "registered" or any(
        hint in field.name.lower() for hint in TIMESTAMP_NAME_HINTS
    ):
        return LOCAL_TIMESTAMP_RULE
    if isinstance(field.dataType, NumericType):
        return None
    return NUMERIC_COLUMN_RULES.get(field.name, TEXT_OR_EMPTY_RULE)


def _group_columns_by_rule(
    df: DataFrame, rules: Mapping[str, ParseRule]
) -> dict[ParseRule, list[str]]:
    columns_by_rule = defaultdict(list)
    for name in df.columns:
        if name in rules:
            columns_by_rule[rules[name]].append(name)
    return columns_by_rule


def _string_array_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(f'string({quoted(name)})' for name in names)})"
