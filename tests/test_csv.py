"""Tests for CSV parsing and validation. The malformed files are synthetic test data."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, get

from tallyhouse.functions import csv_text
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import (
    get_invalid_records,
    validate_records,
    read_records,
    split_records,
    parse_valid_records,
)
from tallyhouse.sources.schemas import conform_to_schema, build_schema
from tests.brute_force import read_csv
from tests.samples import make_df
from tests.support import assert_same_rows, get_physical_plan, rows

SCHEMA = build_schema(
    [
        {"name": "ID", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "Code", "type": "STRING", "mode": "REQUIRED"},
        {"name": "Amount", "type": "NUMERIC"},
        {"name": "Seen", "type": "DATETIME", "mode": "NULLABLE"},
    ]
)


def generate_random_csv(seed: int, length: int) -> str:
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "\N{EURO SIGN}",
        " ",
        "\\",
    ]
    return "".join(random.Random(seed).choices(tokens, k=length))


def parse_records(records_df, file_col):
    fields = csv_text.fields(col("record"))
    has_unclosed_quote = csv_text.has_unclosed_quote(col("record"))
    return records_df.filter("record IS NOT NULL").select(
        file_col, "record_no", fields.alias("texts"), has_unclosed_quote
    )


def get_expected_records(file_contents):
    return [
        (file_key, record_no, *record)
        for file_key, text in file_contents.items()
        for record_no, record in enumerate(read_csv(text))
    ]


def validate_csv(spark, text):
    files_df = make_df(
        spark, [("T", text), ("t", text)], "source_table string, content string"
    )
    return validate_records(split_records(files_df), {"T": SCHEMA})


def test_random_csv_matches_reference_parser(spark):
    file_contents = {seed: generate_random_csv(seed, seed % 40) for seed in range(2000)}
    records_df = split_records(
        make_df(spark, list(file_contents.items()), "file_id bigint, content string")
    )
    assert_same_rows(
        parse_records(records_df, "file_id"), get_expected_records(file_contents)
    )


@pytest.mark.parametrize("task_bytes", ["400", "1000", "1000000"])
def test_records_are_independent_of_input_partition_size(
    spark, tmp_path, configure, task_bytes
):
    file_contents = {
        f"file:{tmp_path}/{seed}.csv": generate_random_csv(seed, 60 * seed)
        for seed in range(24)
    }
    file_contents[f"file:{tmp_path}/cut.csv"] = "a,b\r\n1,2\r"
    file_contents[f"file:{tmp_path}/blank.csv"] = "\n\r\n\n"
    for path, text in file_contents.items():
        (tmp_path / path.rpartition("/")[2]).write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    records_df = read_records(spark, [str(tmp_path)])
    assert_same_rows(
        parse_records(records_df, "file_path"), get_expected_records(file_contents)
    )


def test_reads_folder_recursively_with_explicit_schema(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "a.csv").write_bytes(b'\xef\xbb\xbfh\r\nbad\r\n1,"x\r\ny",,\r\n')
    (tmp_path / "nested" / "b.csv").write_bytes(b"h\n2,z,0.5,")
    typed_df = csv_files.read_typed(spark, [str(tmp_path)], SCHEMA).drop("file_path")
    assert rows(typed_df) == [
        (1, 2, "z", Decimal("0.5"), None),
        (2, 1, "x\r\ny", None, None),
    ]


def test_fields_have_no_length_limit(spark):
    value = 'a "word",\r\n' * 200_000
    text = 'header\n1,"' + value.replace('"', '""') + '",,\n'
    assert parse_valid_records(validate_csv(spark, text), SCHEMA).first().code == value


def test_fields_are_not_trimmed_and_only_empty_fields_are_null(spark):
    text = 'any header\r\n1,NA,0.0,2021-03-14 02:30:00.25\r\n\r\n2,"","",\n3,NULL ,,\n4,a"b\\,,'
    assert rows(
        parse_valid_records(validate_csv(spark, text), SCHEMA, ["record_no"])
    ) == [
        (1, 1, "NA", Decimal(0), datetime(2021, 3, 14, 2, 30, 0, 250000)),
        (2, 2, "", None, None),
        (3, 3, "NULL ", None, None),
        (4, 4, 'a"b\\', None, None),
    ]


def test_invalid_record_reports_first_error_without_affecting_other_records(spark):
    validated_df = validate_csv(
        spark,
        'h\n1,a,\nx,,y,\n1,,y,\n"",a,,\n1,a, 2,\n6,good,,\n1,a,,,\n1,"open,,\n2,b,,\n',
    )
    assert rows(
        get_invalid_records(validated_df).select("record_no", "reason", "field")
    ) == [
        (1, "field_count", None),
        (2, "type", "id"),
        (3, "required", "code"),
        (4, "required", "id"),
        (5, "type", "amount"),
        (7, "field_count", None),
        (8, "open_quote", None),
    ]
    assert rows(parse_valid_records(validated_df, SCHEMA)) == [(6, "good", None, None)]


def test_regex_fast_path_matches_full_validation(spark, monkeypatch):
    rng = random.Random(3)
    valid_values = "1", "a", "1.5", "2020-02-28 23:59:59"
    edge_cases = (
        "",
        '""',
        '"1"',
        '"1"2',
        '"1',
        '"a""',
        '"a,\nb"c"',
        "9" * 19,
        "1.",
        "\r",
        "2021-02-29 00:00:00",
        "1,1",
    )
    records = (
        ",".join(rng.choice([text] * 24 + list(edge_cases)) for text in valid_values)
        for _ in range(3000)
    )
    files_df = make_df(
        spark,
        [("T", f"h\n{record}") for record in records],
        "source_table string, content string",
    )
    fast_path_rows = rows(validate_records(split_records(files_df), {"T": SCHEMA}))
    monkeypatch.setattr(csv_files, "_sure_pattern", lambda field: "(?!)")
    assert fast_path_rows == rows(
        validate_records(split_records(files_df), {"T": SCHEMA})
    )


def test_records_round_trip_unchanged(spark):
    samples = [
        ([generate_random_csv(seed, seed % 5), None, generate_random_csv(-seed, 3)],)
        for seed in range(300)
    ]
    record = csv_text.join_fields(
        *(csv_text.quote(get("texts", position)) for position in range(3))
    )
    serialized_df = make_df(spark, samples, "texts array<string>").select(
        record.alias("content")
    )
    assert_same_rows(
        split_records(serialized_df).select(csv_text.fields(col("record"))), samples
    )


def test_conform_to_schema_casts_and_rejects_nulls_in_required_fields(spark):
    input_schema = "seen string, amount string, code string, id string"
    assert rows(
        conform_to_schema(
            make_df(spark, [(None, "1.5", "a", "2")], input_schema), SCHEMA
        )
    ) == [(2, "a", Decimal("1.5"), None)]
    with pytest.raises(Exception, match="required field code is null"):
        conform_to_schema(
            make_df(spark, [(None, None, None, "2")], input_schema), SCHEMA
        ).collect()


def test_unsupported_types_and_modes_are_rejected():
    for field in (
        {"name": "a", "type": "RECORD"},
        {"name": "a", "type": "STRING", "mode": "REPEATED"},
    ):
        with pytest.raises(ValueError, match="field a"):
            build_schema([field])


def test_small_files_are_split_into_records_without_sort_or_shuffle(spark, tmp_path):
    for i in range(5):
        (tmp_path / f"{i}.csv").write_text('h\n1,"a\nb"\n')
    records_df = read_records(spark, [str(tmp_path)])
    assert rows(records_df.drop("file_path")) == [(0, "h")] * 5 + [(1, '1,"a\nb"')] * 5
    assert "Sort" not in get_physical_plan(
        records_df
    ) and "Exchange" not in get_physical_plan(records_df)


def test_whole_file_and_line_based_reads_match_on_edge_cases(
    spark, tmp_path, monkeypatch
):
    bom = b"\xef\xbb\xbf"
    contents = [
        b"",
        bom,
        bom + b"\n",
        bom + b"h\r\n1",
        b"\r\n\n",
        b"h\n\xff",
        b'h\n"open\n',
        "h\nÅ…\r\n".encode(),
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"a b%2F{i}.csv").write_bytes(content)

    def read_binary_records():
        return rows(
            read_records(spark, [str(tmp_path)]).withColumn(
                "record", col("record").cast("binary")
            )
        )

    whole_file_rows = read_binary_records()
    monkeypatch.setattr(csv_files, "_SMALL_FILE_BYTES", 0)
    assert whole_file_rows == read_binary_records()
