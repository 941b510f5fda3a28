"""Table writes are atomic and rewrite only the affected partitions or files."""

from types import SimpleNamespace

import pytest

from tallyhouse import Warehouse
from tallyhouse.operators.merge import KeyedTable
from tallyhouse.session import get_shared_folder
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import IdempotencyToken
from tests.samples import make_df
from tests.support import rows


@pytest.fixture
def table(warehouse):
    return warehouse.raw("numbers")


def months(spark, *values):
    return make_df(spark, list(values), "month string, id bigint")


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert rows(table.read()) == [(0,), (1,)]
    assert len(table.unused_folders()) == 2


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS other"))
    assert (rows(snapshot_df), rows(table.read())) == ([(0,), (1,)], [(10,), (11,)])


def test_append_is_idempotent_only_with_same_token(spark, table):
    for token in (IdempotencyToken("job", "1"), None, IdempotencyToken("job", "1")):
        table.append(spark.range(1), stamp=token)
    table.compact()
    table.append(spark.range(1), stamp=IdempotencyToken("job", "1"))
    assert rows(table.read()) == [(0,), (0,)]
    assert len(table.read().inputFiles()) == 1


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="raw_zone.numbers"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_missing_table_error_includes_name_and_empty_table_keeps_schema(spark, table):
    with pytest.raises(FileNotFoundError, match="raw_zone.numbers"):
        table.read()
    table.replace(months(spark), "month")
    assert (table.read().dtypes, table.read().count()) == (
        [("month", "string"), ("id", "bigint")],
        0,
    )


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    table.replace(months(spark, ("020101", 1), ("202002", 2), ("202003", 3)), "month")
    untouched_files = table.read({"020101"}).inputFiles()
    table.replace_parts(months(spark, ("202002", 20)), ["202002", "202003"], "month")
    assert rows(table.read()) == [("020101", 1), ("202002", 20)]
    assert len(untouched_files) == 1 and set(untouched_files) < set(
        table.read().inputFiles()
    )


def test_published_view_exposes_current_rows_under_qualified_name(spark, tmp_path):
    table = Warehouse(
        spark, f"{tmp_path}/it's here", staging_zone="renamed_zone"
    ).staging("Months")
    table.replace(months(spark), "month")
    table.publish()
    assert spark.table("renamed_zone.Months").count() == 0
    table.replace(months(spark, ("202001", 1), ("202002", 2)), "month")
    table.replace_parts(months(spark, ("202002", 20)), ["202002"], "month")
    for other_warehouse in (
        Warehouse(spark, str(tmp_path / "other")),
        Warehouse.scratch(spark),
    ):
        same_name_table = other_warehouse.table("renamed_zone", "Months")
        same_name_table.replace(spark.range(1))
        same_name_table.append(spark.range(1))
    same_name_table.publish()
    assert rows(spark.sql("SELECT * FROM renamed_zone.Months")) == [
        ("202001", 1),
        ("202002", 20),
    ]


def test_scratch_warehouse_views_are_isolated(spark):
    tables = [Warehouse.scratch(spark).raw("numbers") for _ in range(2)]
    for row_count, table in enumerate(tables, start=1):
        table.replace(spark.range(row_count))
        table.publish()
    assert [spark.table(table.view).count() for table in tables] == [1, 2]


@pytest.mark.parametrize("partition_by", ["part", None])
def test_upsert_applies_only_strictly_newer_rows(spark, table, partition_by):
    schema = "key int, version int, note string, part int"
    keyed_table = KeyedTable(table, ["key"], partition_by)
    keyed_table.upsert(
        make_df(spark, [(1, 5, "old", 0), (2, 5, "old", 0), (9, 1, "old", 1)], schema),
        ["version"],
    )
    updates_df = make_df(
        spark,
        [(1, 5, "tie", 0), (2, 6, "new", 0), (2, None, "null", 0), (3, 0, "new", 0)],
        schema,
    )
    keyed_table.upsert(updates_df, ["version"])
    assert rows(table.read().select("key", "note")) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (9, "old"),
    ]


def test_merge_rewrites_only_affected_files_with_sparse_keys(
    spark, table, like_a_cluster
):
    def make_sparse_key_df(start, end, note):
        return spark.range(start, end).selectExpr(
            "id * id * id * 1000003 AS key", f"'{note}' AS note"
        )

    keyed_table = KeyedTable(table, ["key"])
    keyed_table.overwrite(make_sparse_key_df(0, 800, "old"))
    files_before = set(table.read().inputFiles())
    keyed_table.overwrite(make_sparse_key_df(790, 810, "new"))
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )

    table.publish()
    pre_compaction_df = spark.table("raw_zone.numbers")
    table.compact("key")
    for df in (pre_compaction_df, table.read()):
        assert rows(df.groupBy("note").count()) == [("new", 20), ("old", 790)]


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create("1.json", "second")
    assert (folder.names(), folder.read("1.json")) == (["1.json"], "first")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_column_named_write_is_allowed_and_readable_in_new_session(
    spark, warehouse, table
):
    table.replace(spark.range(1).selectExpr("'<a>yes</a>' AS write"))
    with pytest.raises(ValueError, match="reserved"):
        table.replace(spark.range(1).toDF("tallyhouse_write"))
    reopened_warehouse = Warehouse(
        spark.newSession(), warehouse.root, database_prefix="later_"
    )
    reopened_warehouse.open_for_sql()
    assert rows(table.read()) == [("<a>yes</a>",)]
    assert (
        "yes"
        in reopened_warehouse.spark.sql(
            "SELECT xml_to_json(write) FROM later_raw_zone.numbers"
        ).first()[0]
    )
