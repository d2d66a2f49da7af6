"""Test reading landed CSV and JSON files and writing CSV. All malformed files are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import date
from pathlib import Path

import pytest

from brokerloom.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from brokerloom.jobs.csv_exports import (
    export_affiliate_directory,
    export_affiliate_roi,
    export_users,
)
from brokerloom.operators.exports import (
    extract_raw_facts,
    extract_raw_users,
    find_rejected_lines,
)
from brokerloom.operators.records import parse_page_records, explode_leaf_fields
from brokerloom.periods import DayRange
from brokerloom.sources.archive import exports_from_archive, restore_exports
from brokerloom.sources.dataset import read_table, read_tables
from brokerloom.sources.exports import open_landed_exports
from brokerloom.sources.pages import PAGE_SCHEMA
from tests.datasets import make_df, write_landing_export, collect_sorted

AUGUST = DayRange(date(2024, 8, 1), date(2024, 8, 31))


def read_csv_rows(csv_dir: Path) -> list[dict]:
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_landing_export(
        tmp_path,
        "deposits",
        "2024-08-01",
        "User ID,Paygate\r\n1,NA\r\n2,NULL\r\n3\r\n4,x,\r\n,\r\n",
    )
    write_landing_export(
        tmp_path,
        "deposits",
        "2024-08-06",
        '\N{BOM}"PAYGATE",Extra, user id ,Paygate\nNA,e,1,z\n"a,""b",,5,',
    )
    write_landing_export(tmp_path, "deposits", "2024-08-11", "")
    with open_landed_exports(spark, str(tmp_path), "deposits", AUGUST) as exports:
        deposits_df = extract_raw_facts(exports, "deposits")
        assert collect_sorted(deposits_df, "user_id", "paygate") == [
            ("1", "NA"),
            ("2", None),
            ("3", None),
            ("5", 'a,"b'),
        ]
        assert collect_sorted(find_rejected_lines(exports), "line_text", "reason") == [
            ("4,x,", "too_long")
        ]


def test_files_outside_the_date_range_are_not_opened(spark, tmp_path):
    write_landing_export(tmp_path, "trades", "2024-08-01", "User ID\n1")
    write_landing_export(
        tmp_path,
        "trades",
        "2024-09-01",
        "not gzip, so reading it would fail",
        name="broken.csv.gz",
    )
    with open_landed_exports(spark, str(tmp_path), "trades", AUGUST) as exports:
        assert collect_sorted(extract_raw_facts(exports, "trades"), "user_id") == [
            ("1",)
        ]


def test_subdirectory_is_treated_as_one_export_alongside_single_files(spark, tmp_path):
    for name, text in {
        "a.csv": "ID\n1",
        "b/1.csv": "ID\n2",
        "b/2.csv": "ID\n3,surplus",
        "c/1.csv": "ID\n4",
    }.items():
        write_landing_export(tmp_path, "users", "2024-08-01", text, name)
    with open_landed_exports(spark, str(tmp_path), "users", AUGUST) as exports:
        assert collect_sorted(
            extract_raw_users(exports, find_rejected_lines(exports)), "id"
        ) == [("1",), ("4",)]


def test_files_outside_a_chunk_directory_raise_an_error(spark, tmp_path):
    write_landing_export(tmp_path, "users", "someday", "ID\n1")
    with pytest.raises(ValueError, match="someday"), open_landed_exports(
        spark, str(tmp_path), "users", AUGUST
    ):
        pass


@pytest.mark.parametrize("block_bytes", [37, 400])
def test_multiline_records_are_reassembled_across_input_splits(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    choice = random.Random(0).choice
    values = ["plain", "a\nb", '"\n\n"\r\n', "a line in the middle\n" * 8, 'x"y']
    records = sorted(
        (str(user_id), choice(values), choice(values)) for user_id in range(25)
    )
    rows = [("ID", "City\n", "Brand"), *records]
    text = "\n".join(
        ",".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows
    )
    write_landing_export(tmp_path, "users", "2024-08-01", text)
    with open_landed_exports(spark, str(tmp_path), "users", AUGUST) as exports:
        assert (
            collect_sorted(
                extract_raw_users(exports, find_rejected_lines(exports)),
                "id",
                "city",
                "brand",
            )
            == records
        )


def test_file_truncated_inside_quotes_does_not_affect_other_records(spark, tmp_path):
    write_landing_export(
        tmp_path, "trades", "2024-08-01", 'User ID,Asset\n1,a\n2,"cut\nof'
    )
    write_landing_export(tmp_path, "trades", "2024-08-06", "User ID,Asset\n3,c\n")
    with open_landed_exports(spark, str(tmp_path), "trades", AUGUST) as exports:
        assert collect_sorted(
            extract_raw_facts(exports, "trades"), "user_id", "asset"
        ) == [("1", "a"), ("3", "c"), ("of", None)]
        assert collect_sorted(find_rejected_lines(exports), "line_text", "reason") == [
            ('2,"cut', "unclosed_quote")
        ]


@pytest.mark.parametrize(
    ("first_row", "kept"), [('0,bar 5"', 1000), ('0,"never closed', 999)]
)
def test_malformed_quote_in_first_row_does_not_drop_other_rows(
    spark, tmp_path, configure, first_row, kept
):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    write_landing_export(
        tmp_path,
        "trades",
        "2024-08-01",
        "\n".join(["User ID,Asset", first_row, *(f"{n},x" for n in range(1, 1000))]),
    )
    with open_landed_exports(spark, str(tmp_path), "trades", AUGUST) as exports:
        assert (
            extract_raw_facts(exports, "trades").count(),
            find_rejected_lines(exports).count(),
        ) == (kept, 1000 - kept)


@pytest.mark.parametrize("block_bytes", [61, 10_000])
def test_record_boundaries_match_sequential_parsing_with_valid_and_malformed_quotes(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    # Map each synthetic line to (whether it opens a quoted field, its effect on an already open field).
    transitions = {
        "plain": (False, "stays"),
        'a "" b': (False, "stays"),
        '1,"open': (True, "breaks"),
        'shut",2': (False, "closes"),
        'shut","open': (True, "stays"),
        '"': (True, "closes"),
        '"whole",3': (False, "breaks"),
    }
    lines = random.Random(block_bytes).choices(
        list(transitions), weights=[12, 2, 3, 3, 2, 1, 1], k=400
    )
    expected_records, start = [], 0
    while start < len(lines):
        end_index = next(
            (
                i
                for i in range(start + 1, len(lines))
                if transitions[lines[i]][1] != "stays"
            ),
            None,
        )
        stop = (
            end_index + 1
            if transitions[lines[start]][0]
            and end_index
            and transitions[lines[end_index]][1] == "closes"
            else start + 1
        )
        expected_records.append(("\n".join(lines[start:stop]),))
        start = stop
    write_landing_export(
        tmp_path, "trades", "2024-08-01", "\n".join(["User ID", *lines])
    )
    with open_landed_exports(spark, str(tmp_path), "trades", AUGUST) as exports:
        assert collect_sorted(exports.lines, "line_text") == sorted(expected_records)


def test_quote_inside_unquoted_field_does_not_merge_lines(spark, tmp_path):
    write_landing_export(
        tmp_path, "trades", "2024-08-01", 'User ID,Asset\n1,5" bar\n2,b'
    )
    with open_landed_exports(spark, str(tmp_path), "trades", AUGUST) as exports:
        assert collect_sorted(
            extract_raw_facts(exports, "trades"), "user_id", "asset"
        ) == [("1", '5" bar'), ("2", "b")]


@pytest.mark.usefixtures("as_if_large")
def test_malformed_export_restored_as_part_files_is_skipped_entirely(
    spark, awkward_dir, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 32)
    monkeypatch.setattr("brokerloom.sources.archive.MIN_PART_LINES", 10)
    monkeypatch.setattr("brokerloom.sources.exports.MAX_BROADCAST_LINE_IDS", 0)
    full_range = DayRange(date(2024, 1, 1), date(2026, 1, 1))
    archive = exports_from_archive(
        *read_tables(spark, awkward_dir, "export_files", "export_lines")
    ).only(["users"], full_range)
    restore_exports(archive, str(tmp_path / "landing"))
    with open_landed_exports(
        spark, str(tmp_path / "landing"), "users", full_range
    ) as landed:
        assert landed.file_count > archive.files.count()
        assert collect_sorted(
            extract_raw_users(landed, find_rejected_lines(landed))
        ) == collect_sorted(extract_raw_users(archive, find_rejected_lines(archive)))


@pytest.mark.parametrize(
    ("literal", "record"),
    [
        ("{'a': None, 'b': [True, False]}", {"a": None, "b": [True, False]}),
        (
            "{'a': None, 'c': 'None', 'd': 'True x'}",
            {"a": None, "c": "None", "d": "True x"},
        ),
        (
            r"""{'a': "O'Neil", 'b': 'it\'s \xe9 \/'}""",
            {"a": "O'Neil", "b": "it's é \\/"},
        ),
        (" {'a': (1, 2), 3: 0x10,}", {"a": [1, 2], "3": 16}),
        ("{'a': null}", None),
        ("{'a': 1}, {'b': 2}", None),
        ("{'a': len('code')}", None),
    ],
)
def test_literal_parsing_matches_python(spark, literal, record):
    records_df = parse_page_records(
        make_df(spark, PAGE_SCHEMA, [(1, json.dumps([{"data": literal}]))])
    ).rows
    assert (
        json.loads(
            records_df.selectExpr("coalesce(to_json(record), 'null')").first()[0]
        )
        == record
    )


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_json_key_keeps_last_value_and_trailing_text_rejects_page(
    spark, configure, allowed
):
    configure(ALLOW_DUPLICATE_KEYS_CONF, allowed)
    records = parse_page_records(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(1, '{"a": 1, "a": 2}'), (2, '{"a": 1} x'), (3, "[1], [2]"), (4, "[]")],
        )
    )
    assert collect_sorted(explode_leaf_fields(records.accepted())) == [
        (1, 1, "a", "number", None, 2.0)
    ]
    assert collect_sorted(records.rejected()) == [
        (2, 0, '{"a": 1} x', "bad_page"),
        (3, 0, "[1], [2]", "bad_page"),
    ]
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == allowed


def test_affiliate_directory_is_exported_by_descending_id_from_single_page_files(
    spark, tmp_path
):
    (pages_dir := tmp_path / "pages").mkdir()
    (pages_dir / "page-1.json").write_text(
        json.dumps({"data": [{"id": 1}, {"data": "{'id': 30}"}, 5]}, indent=2)
    )
    (pages_dir / "page-2.json").write_text('{"id": "4"}')
    export_affiliate_directory(spark, str(pages_dir), str(tmp_path / "out"))
    assert [row["id"] for row in read_csv_rows(tmp_path / "out/csv")] == [
        "30",
        "4",
        "1",
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out/quarantine"))) == [
        (1, 3, "5", "bad_record")
    ]


def test_roi_export_uses_display_headers_and_partition_month(spark, tmp_path):
    for month in ("2024-07", "2024-08"):
        (partition_dir := tmp_path / f"pages/month_year={month}").mkdir(parents=True)
        record = {
            "group_by": {"aff_id": 7},
            "pnl": {"amount": "1,234.50"},
            "month_year": "2020-01",
        }
        (partition_dir / "page-1.json").write_text(json.dumps([record]))
    export_affiliate_roi(spark, str(tmp_path / "pages"), str(tmp_path / "out"), AUGUST)
    (row,) = read_csv_rows(tmp_path / "out/csv")
    assert ",".join(row) == (
        "Month,Affiliate,Hits,Uniques,Installs,Registrations,FTD,PNL,In-Out,Our Profit,Aff Profit,ROI,ROAS,Clicks,"
        "Deposit count,Deposit sum"
    )
    assert (row["Month"], row["Affiliate"], row["PNL"]) == ("2024-08", "7", "1234.5")


def test_user_export_is_ordered_across_files_sorted_by_name(
    spark, awkward_dir, tmp_path, as_if_large
):
    users_df = read_table(spark, awkward_dir, "users")
    export_users(users_df, str(tmp_path / "out"))
    rows = read_csv_rows(tmp_path / "out")
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    assert [int(row["row_no"]) for row in rows] == list(range(1, users_df.count() + 1))
    assert sorted((int(row["user_id"]), row["city"]) for row in rows) == collect_sorted(
        users_df.fillna(""), "user_id", "city"
    )
