"""Tests for the dimension, fact and wide tables. All persons, contacts and orders are synthetic."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat_ws

from tallyhouse.errors import BadInputError, JobStopped
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loading.raw_zone import Export
from tallyhouse.plans.warehouse import build, dimensions, facts
from tallyhouse.plans.warehouse.queries import csv_to_warehouse
from tallyhouse.sources.inputs import SOURCE_TO_TABLE
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tests.brute_force import read_csv
from tests.samples import csv_records, write_input_folder, sources
from tests.support import assert_same_rows, run_reference_query, rows


def header(key, day=1, hour=0, **overrides):
    return {"salesorderid": key, "orderdate": datetime(2021, 1, day, hour), **overrides}


def line(key, product_id, amount, **overrides):
    return {
        "salesorderid": key,
        "productid": product_id,
        "linetotal": Decimal(amount),
        **overrides,
    }


def test_person_dimension_has_row_per_email_and_phone_with_latest_address(spark):
    source = sources(
        spark,
        Person=[{"businessentityid": 1}, {"businessentityid": 2}],
        EmailAddress=[{"emailaddress": "a@example.org"}, {"emailaddress": None}],
        PersonPhone=[{"phonenumber": "1"}, {"phonenumber": "2"}],
        BusinessEntityAddress=[
            {"addressid": 9, "modifieddate": "2021-10-01"},
            {"addressid": 7, "modifieddate": "2021-9-01"},
            {"addressid": 8, "modifieddate": "2021-9-01"},
            {"addressid": None, "modifieddate": "2021-9-01"},
        ],
        Address=[{"addressid": key, "city": f"city {key}"} for key in (7, 8, 9)],
        StateProvince=[{"countryregioncode": None}],
        CountryRegion=[{"countryregioncode": None, "name": "nowhere"}],
    )
    assert rows(
        dimensions.persons(source).select(
            "personaid", "correo", "telefono", "ciudad", "pais"
        )
    ) == [
        *(
            (1, email, phone, "city 8", None)
            for email in (None, "a@example.org")
            for phone in "12"
        ),
        (2, None, None, None, None),
    ]


def test_store_dimension_fans_out_only_on_accounts_without_person(spark):
    accounts = [
        {"storeid": 1},
        {"storeid": 1},
        {"storeid": 2, "personid": 5},
        {"storeid": 2, "personid": 6},
    ]
    source = sources(
        spark,
        Store=[{"businessentityid": 1}, {"businessentityid": 2}],
        Customer=accounts,
    )
    assert rows(dimensions.stores(source).select("distribuidorid")) == [
        (1,),
        (1,),
        (2,),
    ]


def test_sales_fact_keeps_duplicates_and_orders_without_lines(spark):
    source = sources(
        spark,
        SalesOrderHeader=[
            header(1),
            header(1),
            header(1, status=5),
            header(2),
            header(2),
        ],
        SalesOrderDetail=[line(1, 8, "0.000000001"), line(1, 7, 2), line(3, 7, 9)],
    )
    small_line = (8, 1, Decimal("0.000000001"))
    large_line = (7, 1, Decimal(2))
    assert rows(
        facts.build_sales_fact(source).select(
            "ventaid", "estado", "items", "montototal", "detalle"
        )
    ) == [
        (
            1,
            1,
            4,
            Decimal("4.000000002"),
            [large_line, large_line, small_line, small_line],
        ),
        (1, 5, 2, Decimal("2.000000001"), [large_line, small_line]),
        (2, 1, 2, None, [(None, None, None)] * 2),
    ]


def test_unmatched_join_keys_become_structs_of_nulls_in_wide_table(spark, warehouse):
    source = sources(
        spark,
        SalesOrderHeader=[header(1, territoryid=4), header(2, customerid=99)],
        SalesOrderDetail=[line(1, 7, 2), line(1, 8, 3)],
        Product=[
            {"productid": 7, "name": "oar"},
            {"productid": 8, "finishedgoodsflag": False},
        ],
        SalesTerritory=[{"territoryid": 4}],
        Customer=[{"personid": 1}],
        Person=[{}],
        EmailAddress=[{}, {}],
    )
    audits = {
        audit.table_name: (audit.n_rows, audit.n_keys)
        for audit in build.StarSchemaBuilder(warehouse, source).run()
    }
    assert [audits[name] for name in (build.FACT, build.WIDE, build.STORES)] == [
        (2, 2),
        (3, 2),
        (0, 0),
    ]
    wide_df = spark.sql("""
        SELECT ventaid, detalle.producto.productoid, cliente.clienteid, territorio.territorioid, vendedor IS NULL
        FROM analytics_zone.TablonVentas""")
    assert rows(wide_df) == [(1, [None, 7], 1, 4, False)] * 2 + [
        (2, [None], None, None, False)
    ]


def test_unparseable_surveys_are_counted_and_fail_strict_build(spark, warehouse):
    surveys = [
        "<StoreSurvey>",
        "<StoreSurvey><YearOpened>soon</YearOpened></StoreSurvey>",
        "<Other/>",
        None,
    ]
    source = sources(
        spark,
        Store=[
            {"businessentityid": n, "demographics": xml}
            for n, xml in enumerate(surveys, 5)
        ],
    )
    builder = build.StarSchemaBuilder(warehouse, source)
    builder.rebuild(build.STORES)
    files_before = builder.read(build.STORES).inputFiles()
    assert builder.unreadable_surveys == {build.STORES: 2}
    with pytest.raises(BadInputError, match="2 store surveys .* that of 5"):
        build.StarSchemaBuilder(warehouse, source, strict=True).rebuild(build.STORES)
    assert builder.read(build.STORES).inputFiles() == files_before


def test_read_range_prunes_day_partitions(spark, warehouse):
    headers = [
        header(day * 100 + hour, day, hour) for day in (1, 2, 3, 4) for hour in (0, 12)
    ]
    builder = build.StarSchemaBuilder(
        warehouse, sources(spark, SalesOrderHeader=headers)
    )
    builder.rebuild(build.FACT)
    result_df = facts.read_range(
        builder.table(build.FACT), datetime(2021, 1, 2, 12), datetime(2021, 1, 4)
    )
    assert rows(result_df.select("ventaid")) == [(212,), (300,), (312,)]
    assert len(result_df.inputFiles()) == 2


def test_incremental_refresh_rewrites_only_affected_day_partitions(spark, warehouse):
    recently_modified = {"modifieddate": "2022-06-01"}
    headers = [header(1, 1), header(2, 2), header(3, 2)]
    lines = [line(1, 7, 1), line(2, 7, 1), line(4, 7, 1)]
    builder = build.StarSchemaBuilder(
        warehouse, sources(spark, SalesOrderHeader=headers, SalesOrderDetail=lines)
    )
    builder.rebuild(build.FACT)
    fact_table = builder.table(build.FACT)
    first_day_files = fact_table.read({"2021-01-01"}).inputFiles()

    headers = [*headers, header(4, 3, **recently_modified)]
    lines = [*lines, line(2, 8, 5, **recently_modified)]
    source = sources(spark, SalesOrderHeader=headers, SalesOrderDetail=lines)
    for _ in range(2):
        assert facts.refresh_days(fact_table, source, "2022-06-01") == {
            "2021-01-02",
            "2021-01-03",
        }
        assert_same_rows(builder.read(build.FACT), facts.build_sales_fact(source))
    assert set(first_day_files) < set(fact_table.read().inputFiles())


def test_fact_refresh_propagates_to_wide_table(spark, warehouse):
    def make_builder(*lines):
        source = sources(
            spark,
            SalesOrderHeader=[header(1, 1), header(2, 2)],
            SalesOrderDetail=list(lines),
        )
        return build.StarSchemaBuilder(warehouse, source)

    make_builder(line(1, 7, 1)).rebuild_all()
    wide_table = warehouse.analytics(build.WIDE)
    first_day_files = wide_table.read({"2021-01-01"}).inputFiles()
    assert make_builder(
        line(1, 7, 1), line(2, 7, 5, modifieddate="2022-06-01")
    ).refresh("2022-06-01") == {"2021-01-02"}
    assert rows(wide_table.read().select("ventaid", "montototal")) == [(1, 1), (2, 5)]
    assert set(first_day_files) < set(wide_table.read().inputFiles())


def test_interrupted_run_resumes_without_rewriting_tables(spark, warehouse):
    records_df = union_all(
        [
            csv_records(spark, "SalesOrderHeader", [header(1), "bad"]),
            csv_records(spark, "SalesOrderDetail", [line(1, 7, 2)]),
            csv_records(
                spark, "Customer", [{"storeid": 3}, {"storeid": 3}, {"storeid": 4}]
            ),
        ]
    )
    written_tables = []

    def interrupt_twice(table):
        written_tables.append(table.name)
        if table.name in ("Customer", build.PERSONS):
            raise JobStopped

    def run_pipeline():
        return build.load_and_build(
            Export(records_df, SOURCE_SCHEMAS), warehouse, "monday", interrupt_twice
        )

    for _ in range(2):
        with pytest.raises(JobStopped):
            run_pipeline()
    assert run_pipeline()[-1] == build.KeyAudit(
        build.WIDE, "analytics_zone", 2, 1, Decimal(6)
    )
    assert len(written_tables) == len(set(written_tables)) == 1 + 20 + 8
    assert rows(
        warehouse.quarantine("csv_records").read().select("record_no", "reason")
    ) == [(2, "field_count")]


def test_csv_to_warehouse_matches_reference_on_independently_parsed_files(
    spark, folder, tmp_path
):
    parsers = {
        "bigint": int,
        "decimal(38,9)": Decimal,
        "boolean": lambda text: text.lower() in ("true", "1"),
        "timestamp_ntz": datetime.fromisoformat,
    }

    def parse_value(field, text):
        data_type = field.dataType.simpleString()
        return (
            text
            if data_type == "string"
            else parsers[data_type](text) if text else None
        )

    rejected_keys = {
        row[:2] for row in rows(run_reference_query(folder, "schema_contract"))
    }
    tables = defaultdict(list)
    for file in pq.read_table(f"{folder}/csv_files.parquet").to_pylist():
        source = file["source_table"]
        if file["feed"] == "full" and source in SOURCE_TO_TABLE:
            for record_no, (raw_values, _) in enumerate(read_csv(file["content"])):
                if record_no and (file["file_id"], record_no) not in rejected_keys:
                    tables[source].append(
                        {
                            f.name: parse_value(f, text)
                            for f, text in zip(SOURCE_SCHEMAS[source], raw_values)
                        }
                    )
    assert_same_rows(
        csv_to_warehouse(spark, folder),
        run_reference_query(write_input_folder(tmp_path, **tables), "table_audits"),
    )


def test_day_partition_is_independent_of_session_time_zone(spark, configure):
    source = sources(
        spark, SalesOrderHeader=[{"orderdate": datetime(2021, 3, 14, 2, 30)}]
    )
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    actual = (
        facts.with_day_partition(facts.build_sales_fact(source))
        .select(concat_ws("|", "fechaventa", facts.DAY_COLUMN))
        .first()[0]
    )
    assert actual == "2021-03-14 02:30:00|2021-03-14"
