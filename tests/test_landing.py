"""Tests for reading landing zone CSVs. Files are synthetic, and some are deliberately malformed."""

import csv
import io
import random
from pathlib import Path

import pytest

from cartlake.plans import conversion
from cartlake.sources import csv_records, landing, line_breaks
from cartlake.sources.tables import LANDING_FILES, Tables
from cartlake.sources.zones import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.support.disk import write_landing_csv
from tests.support.tables import write_tables


def well_formed_records(content):
    """Parse with Python's CSV reader and return records whose field count matches the header."""
    stream = io.StringIO(
        content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline=""
    )
    header, *records = filter(None, csv.reader(stream))
    return [
        dict(zip(header, record)) for record in records if len(record) == len(header)
    ]


def make_archive_row(file_id, dataset, content):
    return {
        "file_id": file_id,
        "dataset": dataset,
        "landed_at": "2023-01-01",
        "content": content,
    }


def test_files_are_restored_byte_for_byte(spark, awkward_dir, lake):
    landing.restore_archived_files(
        Tables(spark, awkward_dir).raw(LANDING_FILES), lake.landing
    )
    restored = [
        (int(p.stem), p.read_bytes().decode()) for p in Path(lake.landing).glob("*/*/*")
    ]
    assert_same_rows(
        restored, sql_rows("SELECT file_id, content FROM landing_files", awkward_dir)
    )


def test_dataset_name_cannot_cause_path_traversal(spark, tmp_path, lake):
    names = ["..", "../../x", "/", "", "😀" * 300]
    data_dir = write_tables(
        tmp_path, landing_files=[make_archive_row(*f, "a") for f in enumerate(names)]
    )
    landing.restore_archived_files(
        Tables(spark, data_dir).raw(LANDING_FILES), lake.landing
    )
    assert len(list(Path(lake.landing).rglob("*.csv"))) == len(names)


@pytest.mark.parametrize("whole_file_bytes", [landing.WHOLE_FILE_BYTES, 700, 0])
def test_records_match_python_csv_reader(
    spark, awkward_dir, lake, configure, many_partitions, whole_file_bytes
):
    conversion.restore_landing(Tables(spark, awkward_dir), lake)
    configure({"spark.sql.files.maxPartitionBytes": "600"})
    columns = [
        "order_id",
        "price",
        "carrier",
        "customer_state",
        "review_comment_message",
    ]
    records_df = landing.read_records(spark, lake.landing, whole_file_bytes)
    expected = [
        (file_id, *(record.get(column) or None for column in columns))
        for file_id, content in sql_rows(
            "SELECT file_id, content FROM landing_files", awkward_dir
        )
        for record in well_formed_records(content)
    ]
    valid_df = records_df.filter(csv_records.is_well_formed())
    assert_same_rows(
        valid_df.select("file_id", *csv_records.field_columns(columns)), expected
    )


@pytest.mark.parametrize("whole_file_bytes", [landing.WHOLE_FILE_BYTES, 0])
def test_unclosed_quote_does_not_affect_other_records(spark, lake, whole_file_bytes):
    write_landing_csv(
        lake.landing, "orders", "2023010100", 1, "a,b", '1,"x', 'y"', '2,"open', "3,z"
    )
    records_df = landing.read_records(spark, lake.landing, whole_file_bytes).dropna()
    assert_same_rows(
        records_df.select("record"), [('1,"x\ny"',), ('2,"open',), ("3,z",)]
    )


def test_whole_file_and_split_reads_agree_on_stray_quotes(
    spark, lake, configure, many_partitions
):
    lines = ['1,tv 32" led', "2,plain", "3,plain", '4,"x,y"', "5,z"]
    write_landing_csv(lake.landing, "orders", "2023010100", 0, "a,b", *lines)
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "x", ',"', '",']
    for file_id in range(1, 9):
        header = rng.choice(["a,b", "a,b\r", 'a,"b', ""])
        write_landing_csv(
            lake.landing,
            "orders",
            "2023010100",
            file_id,
            header,
            "".join(rng.choices(tokens, k=900)),
        )
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    whole_df, split_df = (
        landing.read_records(spark, lake.landing, limit) for limit in (1 << 20, 0)
    )
    records = whole_df.dropna().collect()
    assert [
        row.record for row in records if row.file_id == 0 and len(row.fields) == 2
    ] == lines
    assert_same_rows(split_df.dropna(), records)


def test_distant_stray_quotes_do_not_create_oversized_record(spark, lake, monkeypatch):
    monkeypatch.setattr(line_breaks, "MAX_RECORD_BYTES", 100)
    records = [
        '0,"open',
        *(f"{n},x" for n in range(1, 50)),
        '50,32"',
        '51,"two\nlines"',
    ]
    write_landing_csv(lake.landing, "orders", "2023010100", 1, "a,b", *records)
    actual_df = landing.read_records(spark, lake.landing, 100).dropna().select("record")
    assert_same_rows(actual_df, [(record,) for record in records])


def test_header_accepts_any_distinct_lowercase_names(spark, lake):
    extra_column_lists = [[], [f"c{n}" for n in range(1000)], ["2023"], ["_1"]]
    for n, extra_columns in enumerate(extra_column_lists):
        write_landing_csv(
            lake.landing,
            "orders",
            "2023010100",
            n,
            ",".join([*extra_columns, "id"]),
            "," * len(extra_columns) + "o",
        )
    assert_same_rows(
        landing.scan_landing_csv(spark, lake.landing, ["id"]),
        [(n, "o") for n in range(4)],
    )
    staged_df = conversion.convert_landing(spark, lake.landing, lake)["orders"]
    assert (len(staged_df.columns), staged_df.filter("id = 'o'").count()) == (1004, 4)


@pytest.mark.parametrize(
    "job", [conversion.validate_landing_files, conversion.infer_landing_types]
)
def test_distributing_large_archived_files_preserves_results(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(conversion, "LARGE_FILE_BYTES", 700)
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_long_fields_and_carriage_returns_are_preserved(spark, lake):
    long_text = 'say "no",\n' * 50_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    write_landing_csv(
        lake.landing, "orders", "2023010100", 7, "a,b", f"{quoted},ends in\r"
    )
    df = landing.scan_landing_csv(spark, lake.landing, ["b", "a", "absent"])
    assert df.collect() == [(7, "ends in\r", long_text, None)]


def test_conversion_quarantines_malformed_records_and_overwrites_on_rerun(spark, lake):
    write_landing_csv(
        lake.landing,
        "orders",
        "2023010100",
        1,
        "order_id,carrier",
        "o1,alfa",
        "o2",
        "o3,a,b",
    )
    write_landing_csv(
        lake.landing, "orders", "2023010106", 2, "channel,order_id", "app,o4"
    )
    write_landing_csv(
        lake.landing, "orders", "2023010106", 3, "order_id,order_id", "o5,o6"
    )
    for _ in range(2):
        staged_df = conversion.convert_landing(spark, lake.landing, lake)["orders"]
    assert staged_df.columns == ["file_id", "carrier", "channel", "order_id"]
    assert_same_rows(staged_df, [(1, "alfa", None, "o1"), (2, None, "app", "o4")])
    assert_same_rows(
        read_table(spark, lake.quarantine("orders_malformed")).drop("header"),
        [
            (1, "o2", "too_few_fields"),
            (1, "o3,a,b", "too_many_fields"),
            (3, "o5,o6", "unusable_header"),
        ],
    )


def test_invalid_files_do_not_block_valid_files(spark, tmp_path):
    invalid = [
        "",
        "\n\n",
        '"',
        "\x00\x01\x02",
        "A,a\n1,2",
        ",,\n1,2,3",
        '{"a": [1, 2]}',
        "," * 30_000,
    ]
    invalid += ["O2,1,12.50\nO3,2,9.90"]
    archive = [
        make_archive_row(file_id, "orders", content)
        for file_id, content in enumerate(invalid)
    ]
    archive += [
        make_archive_row(100, "orders", "order_id\no1"),
        make_archive_row(101, "other", "x\n1"),
    ]
    data_dir = write_tables(tmp_path, landing_files=archive)

    assert conversion.validate_landing_files(spark, data_dir).count() == len(archive)
    is_order_id = "dataset = 'orders' AND column_name = 'order_id'"
    report_df = conversion.convert_to_parquet(spark, data_dir)
    assert report_df.filter(is_order_id).collect() == [
        ("orders", "order_id", 1, 1, 1, 2)
    ]
    assert (
        conversion.infer_landing_types(spark, data_dir)
        .filter(is_order_id)
        .first()
        .n_values
        == 1
    )
