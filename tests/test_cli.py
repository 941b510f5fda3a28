"""End-to-end CLI tests using synthetic CSV exports and station pages."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tests.samples import make_csv_text, write_input_folder, page
from tests.support import rows


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_list_command_prints_queries(capsys):
    assert main(["list"]) == 0
    assert "fact_sales" in capsys.readouterr().out


def test_query_command_writes_result(spark, tmp_path):
    folder = write_input_folder(tmp_path / "in", SalesTerritory=[{"name": "North"}])
    assert (
        main(
            [
                "query",
                "dim_territory",
                "--input",
                folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().territorio == "North"


def test_pipeline_from_csv_load_to_sql_query(run, tmp_path, capsys):
    for source in SOURCE_SCHEMAS:
        (tmp_path / f"{source}.csv").write_text(
            make_csv_text(source, {}, *(["bad"] if source == "Store" else []))
        )
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        json.dumps(
            [{"table": source, "files": [f"{source}.csv"]} for source in SOURCE_SCHEMAS]
        )
    )

    assert run("load", "--manifest", manifest) == 1
    assert run("run", "--manifest", manifest, "--run-id", "first") == 0
    assert run("build", "--table", "DimCliente", "--strict") == 0
    assert run("refresh-fact", "--since", "2021-01-01") == 0
    assert run("store", "foreign_key_audit", "analytics_zone.Orphans") == 0
    statement = """
        SELECT concat(items, ' on ', raw_zone.parse_date('2020-02-29')),
               (SELECT count(*) || ' audits' FROM analytics_zone.Orphans)
        FROM analytics_zone.TablonVentas"""
    assert run("sql", statement) == 0
    output = capsys.readouterr().out
    for expected in (
        "record 2: field_count",
        "1 days rewritten",
        "1 on 2020-02-29",
        "12 audits",
    ):
        assert expected in output


def test_merge_and_table_maintenance_commands(run, warehouse, tmp_path, capsys):
    content = make_csv_text(
        "SalesOrderHeader", {"revisionnumber": 2}, {"salesorderid": 2}
    )
    delta = {
        "file_id": 1,
        "feed": "delta",
        "source_table": "SalesOrderHeader",
        "content": content,
    }
    folder = write_input_folder(
        tmp_path / "in", SalesOrderHeader=[{}], csv_files=[delta]
    )
    assert run("merge", "orders", "--input", folder) == 0
    assert run("compact", "raw_zone.CurrentOrders", "--order-by", "salesorderid") == 0
    assert run("unused") == 0
    assert rows(
        warehouse.source("CurrentOrders").select("salesorderid", "revisionnumber")
    ) == [(1, 2), (2, 1)]
    assert capsys.readouterr().out.count("CurrentOrders/tallyhouse_write=") == 2


def test_weather_commands(run, warehouse, tmp_path):
    folder = write_input_folder(
        tmp_path / "in", station_pages=[page(1, "2020-01-01|S/D|1|1|T")]
    )
    stations_path = tmp_path / "stations.json"
    stations_path.write_text(json.dumps([{"station_id": "007", "alt": "10"}]))
    backfill_args = (
        "--stations",
        stations_path,
        "--first",
        "2020-01",
        "--last",
        "2020-02",
        "--input",
        folder,
    )

    assert run("ingest", "daily", "--input", folder, "--no-data", "null") == 0
    assert (
        run("backfill", *backfill_args, "--strict"),
        run("backfill", *backfill_args),
    ) == (1, 0)
    readings_df = warehouse.source("daily_readings").select(
        "temperature_max", "precipitation"
    )
    assert rows(readings_df) == [(None, 0.0), (0.0, 0.1)]
    assert run("series", "daily", "--input", folder, "--since", "2022-01-02") == 0
    assert warehouse.staging("DailySeries").read().isEmpty()
    for command in (
        ("series", "daily"),
        ("build-stations",),
        ("stream", "board"),
        ("export", tmp_path / "csv"),
    ):
        assert run(*command, "--input", folder) == 0
    assert (
        warehouse.staging("DailySeries").read().count()
        == warehouse.analytics("StationBoard").read().count()
        == 1
    )

    # The warehouse has no station pages, so these queries must read the stored series and station tables.
    for query in ("monthly_climate", "temperature_lapse_model"):
        assert run("store", query, f"analytics_zone.{query}") == 0
    assert rows(
        warehouse.analytics("monthly_climate").read().select("month", "n_days")
    ) == [("202001", 1)]
