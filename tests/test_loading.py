"""Tests for full loads and merges. All records, including the invalid ones, are synthetic."""

import gzip
import json
from codecs import BOM_UTF8
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.errors import BadInputError
from tallyhouse.plans.loading import changes, inference, raw_zone
from tallyhouse.sources.csv_files import split_records
from tallyhouse.sources.schemas import read_schema
from tests.samples import csv_records, make_csv_text, make_df, sources
from tests.support import rows


def write_export(folder, **files):
    """Write an export and return its manifest path. Notes has a schema file; AddressType uses its built-in schema."""
    fields = [
        {"name": "Id", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "Note", "type": "STRING"},
    ]
    for table in ("Notes", "AddressType"):
        (folder / table).mkdir(parents=True)
        for file_idx, text in enumerate(files.get(table, [])):
            (folder / table / f"{file_idx}.csv").write_text(text)
    (folder / "notes.json").write_text(json.dumps(fields))
    manifest = [
        {"table": "Notes", "files": ["Notes"], "schema": "notes.json"},
        {"table": "AddressType", "files": ["AddressType"]},
    ]
    (folder / "manifest.json").write_text(json.dumps(manifest))
    return folder / "manifest.json"


def test_rejected_load_preserves_table_and_reports_first_bad_record(
    spark, warehouse, tmp_path
):
    first_manifest = write_export(
        tmp_path / "a", Notes=['h\n1,"two\nlines"\n', "h\n", "h\n2,\n2,\n"]
    )
    for _ in range(2):
        notes, address_types = raw_zone.load_raw_zone(
            raw_zone.read_manifest(spark, first_manifest), warehouse
        )
        assert notes == raw_zone.LoadResult(
            "Notes", n_files=3, n_records=3, replaced=True, n_loaded=3
        )
        assert address_types == raw_zone.LoadResult("AddressType")

    second_manifest = write_export(
        tmp_path / "b",
        Notes=["h\n5,fine\n,no id\n"],
        AddressType=[make_csv_text("AddressType", {})],
    )
    notes, address_types = raw_zone.load_raw_zone(
        raw_zone.read_manifest(spark, second_manifest), warehouse
    )
    assert not notes.replaced and notes.first_bad.endswith(
        "Notes/0.csv record 2: required id"
    )
    assert rows(warehouse.source("Notes")) == [(1, "two\nlines"), (2, None), (2, None)]
    assert (address_types.replaced, address_types.n_loaded) == (True, 1)


def test_bad_records_are_quarantined_with_raw_text(spark, warehouse, tmp_path):
    export = raw_zone.read_manifest(
        spark, write_export(tmp_path, Notes=['h\n1,a\nx,"b\nc"\n'])
    )
    quarantined = raw_zone.quarantine_bad_records(export, warehouse).read()
    assert rows(quarantined.select("record_no", "record", "reason", "field")) == [
        (2, 'x,"b\nc"', "type", "id")
    ]


def test_header_drift_distinguishes_reordered_from_mismatched_columns(spark, tmp_path):
    files = ['ID,"Note"\n1,a\n', "id,note", "Note,Id\n2,3\n", "Id,Remark,\n", ""]
    variants = raw_zone.detect_header_drift(
        raw_zone.read_manifest(spark, write_export(tmp_path, Notes=files))
    )
    assert rows(variants.select("verdict", "n_files", "missing", "unknown")) == [
        ("differs", 1, ["note"], ["", "remark"]),
        ("matches", 2, [], []),
        ("reordered", 1, [], []),
    ]


def order(order_id, revision, comment):
    return {"salesorderid": order_id, "revisionnumber": revision, "comment": comment}


def test_order_merge_applies_only_higher_revisions_and_is_idempotent(
    spark, warehouse, like_a_cluster
):
    outlier_id = 5_000_000_000
    headers = [
        order(1, 1, "first"),
        order(1, 2, "stored"),
        order(2, 1, "stored"),
        order(outlier_id, 1, "far"),
    ]
    source = sources(spark, SalesOrderHeader=headers)
    table = changes.upsert_rows(changes.ORDERS, source("SalesOrderHeader"), warehouse)
    outlier_file = (
        table.read()
        .filter(f"salesorderid = {outlier_id}")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    updates = csv_records(
        spark,
        "SalesOrderHeader",
        [
            order(1, 2, "same revision"),
            order(2, 3, None),
            order(3, 1, "earlier file"),
            "cut,short",
        ],
        [order(2, 2, "stale"), order(3, 1, "earlier record"), order(3, 1, "wins")],
    )
    merged = changes.merge_changes(changes.ORDERS, updates, warehouse)
    expected = [
        (1, "stored", "kept"),
        (2, None, "updated"),
        (3, "wins", "inserted"),
        (outlier_id, "far", "kept"),
    ]
    assert rows(merged.select("salesorderid", "comment", "action")) == expected
    assert outlier_file in table.read().inputFiles()
    assert rows(
        warehouse.quarantine("SalesOrderHeader_changes").read().select("record")
    ) == [("cut,short",)]

    replayed = changes.merge_changes(changes.ORDERS, updates, warehouse)
    assert rows(replayed.select("salesorderid", "comment", "action")) == [
        (*row[:2], "kept") for row in expected
    ]


def test_failed_merge_leaves_table_readable(spark, warehouse):
    initial_df = sources(spark, SalesOrderHeader=[order(1, 1, "stored")])(
        "SalesOrderHeader"
    )
    table = changes.upsert_rows(changes.ORDERS, initial_df, warehouse)
    failing_df = table.read().selectExpr(
        "* EXCEPT (modifieddate)", "string(raise_error('lost')) AS modifieddate"
    )
    with pytest.raises(Exception, match="lost"):
        changes.upsert_rows(changes.ORDERS, failing_df, warehouse)
    assert rows(table.read().select("comment")) == [("stored",)]


def test_changed_columns_use_exact_comparison(spark, warehouse):
    source = sources(
        spark, Person=[{"firstname": "Ana", "title": None, "suffix": None}]
    )
    changes.upsert_rows(changes.PERSONS, source("Person"), warehouse)
    updated_person = {
        "firstname": "Ana ",
        "title": '""',
        "modifieddate": "2021-01-01 00:00:00.000",
    }
    updates = csv_records(spark, "Person", [updated_person, {"businessentityid": 2}])
    merged = changes.merge_changes(changes.PERSONS, updates, warehouse)
    assert rows(merged.select("businessentityid", "action", "changed_columns")) == [
        (1, "updated", ["title", "firstname"]),
        (2, "inserted", []),
    ]


def test_late_arriving_price_change_is_inserted_at_its_effective_time(spark, warehouse):
    def make_version(day, price):
        return {"modifieddate": f"2021-01-{day} 00:00:00", "listprice": Decimal(price)}

    def update_history(*files):
        table = changes.update_price_history(
            products, csv_records(spark, "Product", *files), warehouse
        )
        return rows(
            table.read().selectExpr(
                "day(valid_from)", "day(valid_to)", "int(listprice)", "is_current"
            )
        )

    products = sources(spark, Product=[make_version(10, 4)])("Product")
    assert update_history(
        [make_version(10, 5), make_version(30, 5), make_version(99, 1)]
    ) == [(10, None, 5, True)]
    for _ in range(2):
        assert update_history([make_version(20, 7)]) == [
            (10, 20, 5, False),
            (20, 30, 7, False),
            (30, None, 5, True),
        ]
    assert warehouse.staging(
        "ProductPriceHistory"
    ).read().first().valid_from >= datetime(2021, 1, 10)


def test_load_handles_compression_and_byte_order_marks(spark, warehouse, tmp_path):
    manifest = write_export(tmp_path)
    csv_bytes = b'Id,Note\r\n1,"a\r\nb"\r\n'
    variants = {
        "a.csv.gz": gzip.compress(csv_bytes),
        "b.csv": BOM_UTF8 + csv_bytes,
        "c.csv": BOM_UTF8 + b"\n" + csv_bytes,
    }
    for name, content in variants.items():
        (tmp_path / "Notes" / name).write_bytes(content)
    export = raw_zone.read_manifest(spark, manifest)
    raw_zone.load_raw_zone(export, warehouse)
    assert rows(raw_zone.detect_header_drift(export).select("verdict", "n_files")) == [
        ("matches", 3)
    ]

    (tmp_path / "Notes" / "misnamed.csv").write_bytes(gzip.compress(csv_bytes, mtime=0))
    export = raw_zone.read_manifest(spark, manifest)
    assert raw_zone.load_raw_zone(export, warehouse)[0].first_bad.endswith(
        "misnamed.csv record 0: encoding"
    )
    with pytest.raises(BadInputError, match="misnamed.csv"):
        raw_zone.load_valid_records(export, warehouse)
    assert rows(spark.table("raw_zone.Notes")) == [(1, "a\r\nb")] * 3


def test_infers_schema_from_records_with_most_common_header(spark, tmp_path):
    header = "Id,Zip,Price,Flag,Day,\n"
    texts = [
        "Other\n1",
        header + "1,007,-0.5,TRUE,2020-02-29,\n" * 19,
        header + 'x,1,2,0,"",\nshort\n"open',
    ]
    files = [
        *((n, "T", text) for n, text in enumerate(texts)),
        (7, "U", "b"),
        (8, "U", "a"),
        (9, "V", '"open'),
    ]
    records = split_records(
        make_df(spark, files, "file_id bigint, source_table string, content string")
    )
    fields = inference.infer_fields(records)
    assert rows(fields) == [
        ("T", 1, "Id", "INTEGER", "REQUIRED", 20, 0, 1),
        ("T", 2, "Zip", "STRING", "REQUIRED", 20, 0, 0),
        ("T", 3, "Price", "NUMERIC", "REQUIRED", 20, 0, 0),
        ("T", 4, "Flag", "BOOLEAN", "REQUIRED", 20, 0, 0),
        ("T", 5, "Day", "DATE", "NULLABLE", 20, 1, 0),
        ("T", 6, "", "STRING", "NULLABLE", 20, 20, 0),
        ("U", 1, "b", "STRING", "NULLABLE", 0, 0, 0),
    ]
    assert inference.write_schemas(fields, str(tmp_path / "new drafts")) == 2
    assert read_schema(tmp_path / "new drafts" / "T.json").names == [
        "id",
        "zip",
        "price",
        "flag",
        "day",
        "",
    ]
