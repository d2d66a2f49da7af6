"""Small test datasets. All people, addresses and malformed values are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brokerloom.books import BrokerTables
from brokerloom.schemas import BIGINT, DOUBLE, ENTITIES, TEXT, TIMESTAMP_NTZ
from brokerloom.sources.dataset import TABLE_SCHEMAS, table_path


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are filled with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(row_dicts, schema), schema)


def books(spark: SparkSession, **tables: list[dict]) -> BrokerTables:
    return BrokerTables(
        **{
            name: make_df(spark, entity.schema, tables.get(name, []))
            for name, entity in ENTITIES.items()
        }
    )


def staged(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a staging DataFrame with rows numbered in the given order. ``batch_no`` defaults to 1."""
    numbered_rows = (
        {"row_id": row_id, "batch_no": 1} | row for row_id, row in enumerate(rows)
    )
    return make_df(spark, ENTITIES[table_name].staged_schema, numbered_rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_landing_export(
    landing_dir: Path,
    report: str,
    chunk_start: str,
    text: str,
    name: str = "export.csv",
) -> None:
    """Write one CSV export to a landing directory."""
    path = landing_dir / f"report={report}" / f"chunk_start={chunk_start}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int) -> str:
    """Write a low-cardinality dataset with frequent ties, duplicates, nulls and exact boundary values."""
    generator = _EdgeCaseRowGenerator(seed)
    files, lines = generator.exports()
    return write_dataset(
        data_dir,
        users=[
            generator.stored("users") | {"user_id": user_id} for user_id in range(1, 61)
        ],
        deposits=generator.with_repeats(
            [generator.stored("deposits") for _ in range(700)]
        ),
        trades=generator.with_repeats([generator.stored("trades") for _ in range(900)]),
        **{f"staged_{name}": generator.staged(name) for name in ENTITIES},
        export_files=files,
        export_lines=lines,
        affiliate_pages=generator.pages(generator.affiliate),
        roi_pages=generator.pages(generator.monthly_result),
    )


def write_extreme_dataset(data_dir: Path) -> str:
    """Write a dataset with ids and sentinel timestamps at their type limits, and a deeply nested record."""
    ids = [2**63 - 1, -(2**63), 0]
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2025, 4, 20),
    ]
    events = [{"user_id": user_id, "time": ts} for user_id in ids for ts in timestamps]
    nested = {"leaf": 1}
    for _ in range(8):
        nested = {"a.b": nested, "": None}
    return write_dataset(
        data_dir,
        users=[
            {"user_id": user_id, "aff": user_id, "registered": ts}
            for user_id, ts in zip(ids, timestamps[1:])
        ],
        deposits=[
            event
            | {"transaction_id": transaction_id, "transaction_created": event["time"]}
            | {"transaction_type": transaction_type, "transaction_amount": 1e9 + 0.01}
            for transaction_id, event in enumerate(events)
            for transaction_type in ("deposit", "withdrawal")
        ],
        trades=[
            event | {"position_id": event["user_id"], "position_created": event["time"]}
            for event in events
        ],
        affiliate_pages=[{"page_id": ids[0], "body": json.dumps(nested)}],
    )


BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *(
            "2024-08-01",
            "2024-09-30 21:00",
            "2024-12-31 21:00",
            "2025-03-09 02:30",
            "2025-03-26",
            "2025-04-01",
        ),
        *(
            "2025-05-01",
            "2025-05-16",
            "2025-05-24",
            "2025-05-25",
            "2025-05-26",
            "2025-05-29",
            "2025-05-31",
        ),
        "2025-05-31 21:00",
    )
]
TIME_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(minutes=30),
    timedelta(hours=48),
    timedelta(days=-7),
    timedelta(days=-30),
]
BOUNDARY_OFFSETS = [timedelta(0)] * 3 + [timedelta.resolution, -timedelta.resolution]
AMOUNTS = [
    None,
    0.0,
    0.1,
    0.2,
    -0.3,
    0.01,
    0.000001,
    5.0,
    -5.0,
    10.0,
    20.0,
    12345.675,
    -250.5,
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "None",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\n\nlf",
    "back\\",
    " pad ",
    "Ñandú",
]
COLUMN_CHOICES = {
    "transaction_type": ["deposit"] * 4
    + ["DEPOSIT", "deposit ", "withdrawal", "Withdrawal", "refund", "", None],
    "payment_method": ["card", "CARD", "instant_transfer", "", None],
    "paygate": ["gate", "", None],
    "transaction_platform_group": ["mobile", "Mobile", "web", None],
    "instrument_type": ["forex", "CFD", "turbo-option", "", None],
    "aff_model": ["revshare", "CPA", "hybrid", None],
    "training_balance": [None, 10000.0, 10000.01, 9999.99],
    "aff": [None, 1, 1, 2, 3, 4],
    "aff_id": [None, 1, 2],
    "deposits_count": [None, 0, 1, 2],
}
IDENTIFIER_COLUMNS = ("email", "phone", "android_advertising_id", "idfa")
VALID_RAW_VALUES = {
    DOUBLE: [
        None,
        "$12.50",
        "-$5.25",
        "$-5.25",
        "$1,234.50",
        " 7 ",
        "1.25E+01",
        ".5",
        "+3.",
    ],
    TIMESTAMP_NTZ: [
        "2025-04-01",
        "2025-05-26 00:00:00",
        "2025-06-09T02:30:00.1234567",
        " 2025-06-10 01:00:00 ",
    ],
}
EDGE_CASE_RAW_VALUES = {
    BIGINT: [
        None,
        "",
        "x",
        "1.5",
        "9223372036854775807",
        "9223372036854775808",
        "0x10",
    ],
    DOUBLE: ["", "$", "#REF!", "1e999", "NaN", "1d", "1 2"],
    TIMESTAMP_NTZ: [
        *(None, "", "2025", "2025-02-30", "2025-06-01 24:00:00"),
        *("2025-06-01T01:00:00Z", "2025-06-01 01:00:00.5-03:30"),
    ],
}
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"data": [{"id": 1',
    '"text"',
    "7",
    '{"data": null}',
    '{"data": {}}',
    "[] x",
]
MALFORMED_RECORDS = [
    None,
    0,
    [1],
    "{}",
    {"data": None},
    {"data": "{'id': "},
    {"data": "[1]"},
    {"data": '{"a": null}'},
]


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability

    def with_repeats(self, rows: list) -> list:
        return rows + self._random.sample(rows, len(rows) // 10)

    def _value(self, name: str, data_type: object) -> object:
        if name in COLUMN_CHOICES:
            return self._pick(COLUMN_CHOICES[name])
        if name in IDENTIFIER_COLUMNS:
            shared_id = f"id{self._random.randrange(45)}@example.test"
            return self._pick(
                [None, "", "000-0", shared_id, shared_id.upper(), f"{shared_id} "]
            )
        if name == "user_id":
            return self._pick([1] * 5 + [None] + self._random.sample(range(1, 70), 9))
        if data_type == BIGINT:
            return self._random.randrange(600)
        if data_type == TIMESTAMP_NTZ:
            return (
                None
                if self._sometimes(0.08)
                else self._pick(BASE_TIMESTAMPS)
                + self._pick(TIME_OFFSETS)
                + self._pick(BOUNDARY_OFFSETS)
            )
        return self._pick(AMOUNTS if data_type == DOUBLE else TEXTS)

    def stored(self, table_name: str) -> dict:
        return {
            field.name: self._value(field.name, field.dataType)
            for field in ENTITIES[table_name].schema
        }

    def _raw(self, table_name: str) -> dict:
        row = {"unique_id": self._pick([None, "a", "b"])}
        for field in ENTITIES[table_name].schema:
            value = self._value(field.name, field.dataType)
            if field.dataType != TEXT and self._sometimes(
                0.01 if field.dataType == DOUBLE else 0.1
            ):
                value = self._pick(EDGE_CASE_RAW_VALUES[field.dataType])
            elif field.dataType in VALID_RAW_VALUES:
                value = self._pick(VALID_RAW_VALUES[field.dataType])
            elif field.dataType == BIGINT and value is not None:
                value = self._pick(["{}", "{}.0", " {} "]).format(value)
            row[field.name] = value
        return row | {"id": row["user_id"]}

    def staged(self, table_name: str) -> list[dict]:
        rows = self.with_repeats([self._raw(table_name) for _ in range(90)])
        return [
            row | {"row_id": row_id, "batch_no": self._pick([2, 3, 7])}
            for row_id, row in enumerate(rows)
        ]

    def exports(self) -> tuple[list[dict], list[dict]]:
        files, lines = [], []
        for report, entity in ENTITIES.items():
            row_pool = [self._raw(report) for _ in range(80)]
            for file_index in range(10):
                columns = self._random.sample(
                    entity.export_columns,
                    len(entity.export_columns) - self._pick([0, 0, 2]),
                )
                columns += self._pick([[], ["campaign_tag"], columns[:1]])
                header_fields = [
                    self._pick([str.upper, str.title, " {} ".format])(
                        name.replace("_", " ")
                    )
                    for name in columns
                ]
                header = self._pick(["", "\ufeff"]) + self._csv(header_fields)
                start = date(2024, 8, 1) + timedelta(
                    days=self._pick([-5, 0, 0, 3, 5, 150, 300, 305])
                )
                files.append(
                    {
                        "export_id": len(files),
                        "report": report,
                        "chunk_start": start,
                        "chunk_end": start,
                        "attempt": 1,
                    }
                    | {
                        "fetched_at": BASE_TIMESTAMPS[-1],
                        "header_text": {0: None, 1: "", 2: "  "}.get(
                            file_index, header
                        ),
                    }
                )
                records = [
                    [row.get(name) for name in columns]
                    for row in self._random.choices(row_pool, k=25)
                ]
                records += [
                    records[0][:3],
                    [None] * len(columns),
                    [None],
                    [" "],
                    header_fields,
                ]
                records += [records[0] + [None]] if file_index in (3, 4) else []
                lines += [
                    (files[-1]["export_id"], self._csv(record)) for record in records
                ]
        lines.append((len(files), "a line,of no known file"))
        self._random.shuffle(lines)
        return files, [
            {"line_id": i, "export_id": export_id, "line_text": text}
            for i, (export_id, text) in enumerate(lines)
        ]

    def _csv(self, fields: list[str | None]) -> str:
        def format_field(field: str | None) -> str:
            text = self._pick(["", "", "NULL", "null"]) if field is None else field
            needs_quotes = any(char in text for char in ',"\r\n') or self._sometimes(
                0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(map(format_field, fields))

    def affiliate(self) -> dict:
        return {
            "id": self._pick([1, 2, "3", 4.0, 5, 5.5, None, "x", True]),
            "manager_id": self._pick([None, 7, "8"]),
            "program": self._pick([None, "cpa", "CPA", ""]),
            "first_name": self._pick([*TEXTS, "O'Neil", "True story", "null"]),
            "phone": self._pick([None, "007", 123, False, ["a", 1]]),
            "payout": self._pick(
                [{}, {"minimum": {"amount": "1,000.00", "exact": 2.5}, "days": None}]
            ),
        }

    def monthly_result(self) -> dict:
        amounts = [None, "1,234.50", "-7.00", 0.005, 0.015, 0, "0.00"] * 4 + [
            "pending",
            "",
        ]
        money_fields = ("pnl", "our_profit", "aff_profit", "deposits_amount")
        counts = [None, 0, 1, "2", 3.0, 40, 2.5, "n/a"]
        return {
            "group_by": self._pick(
                [None, *({"aff_id": aff_id} for aff_id in (1, 2, "3", 4, 9))]
            ),
            **{
                name: self._pick(counts)
                for name in (
                    "hits",
                    "uniques",
                    "registrations",
                    "ftd",
                    "deposits_count",
                )
            },
            **{name: {"amount": self._pick(amounts)} for name in money_fields},
            "inout": self._pick([None, 5, {}]),
            "roi": self._pick([None, 1.5, "-2.5", "1,000", "n/a"]),
            "month_year": "2020-01",
        }

    def pages(self, record_factory) -> list[dict]:
        def make_record() -> object:
            payload = record_factory()
            return self._pick(
                [payload, {"data": payload}, {"data": repr(payload)}] * 3
                + [{}, self._pick(MALFORMED_RECORDS)]
            )

        def make_body() -> str:
            records = [make_record() for _ in range(self._random.randrange(6))]
            page = self._pick(
                [records, {"data": records, "totalCount": 99}, record_factory()]
            )
            return json.dumps(
                page, indent=self._pick([None, 1]), ensure_ascii=self._sometimes(0.5)
            )

        months = [
            "2024-09",
            "2024-10",
            "2025-01",
            "2025-03",
            "2025-04",
            "2025-05",
            "2025-06",
        ]
        bodies = self.with_repeats([make_body() for _ in range(50)]) + MALFORMED_BODIES
        return [
            {
                "page_id": page_id,
                "month_year": self._pick(months),
                "fetched_at": BASE_TIMESTAMPS[-1],
                "body": body,
            }
            for page_id, body in enumerate(bodies)
        ]
