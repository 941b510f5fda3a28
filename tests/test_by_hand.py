"""Check reports and audits against hand-computed results for a small fictional company.

Order 1 has an earlier revision and a duplicate line, order 2 was exported twice, order 3 has neither
lines nor a territory, and order 9 has no header. The two salespeople tie on sales, as do the two products.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyhouse.catalog import discover_queries
from tests.samples import make_csv_text, write_input_folder, page
from tests.support import assert_same_rows

EVE = date(2020, 12, 31)
FIRST = date(2021, 1, 1)
SECOND = date(2021, 1, 2)
NOON = datetime(2020, 12, 31, 12)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_station_header(department, altitude):
    return (
        f"Departamento\xa0:|{department}|Altitud\xa0:|{altitude} m||",
        "Tipo\xa0:|CP||||",
    )


EMPLOYEES = table(
    "businessentityid organizationnode vacationhours",
    *[
        (1, "YWI=", 1),
        (2, "YWJjZA==", 99),
        (2, "YWJjZA==", 10),
        (3, "YWJ4eHl5", 100),
        (4, None, 1000),
    ],
)
TABLES = {
    "SalesTerritory": table("territoryid territorygroup", (1, "West"), (1, "North")),
    "StateProvince": table(
        "stateprovinceid name territoryid", (1, "Cusco", 1), (2, "Cusco", 1)
    ),
    "SalesPerson": table(
        "businessentityid commissionpct salesquota",
        (10, D("0.005"), D(101)),
        (11, D("0.1"), None),
    ),
    "Person": [
        {"demographics": "<IndividualSurvey><Gender>F</Gender></IndividualSurvey>"}
    ],
    "EmailAddress": table("emailaddressid", (1,), (2,)),
    "Customer": table("customerid personid storeid", (1, 1, None), (2, None, 5)),
    "Store": table(
        "businessentityid demographics",
        (5, "<StoreSurvey><AnnualSales>202</AnnualSales></StoreSurvey>"),
        (6, None),
    ),
    "ProductCategory": [{"name": "Gear"}],
    "ProductSubcategory": [{"name": "Bikes"}],
    "Product": table(
        "productid name finishedgoodsflag standardcost productsubcategoryid",
        *[(1, "One", True, D(2), 1), (2, "Two", False, D(2), None)],
    ),
    "SalesOrderHeader": table(
        "salesorderid revisionnumber orderdate customerid territoryid salespersonid onlineorderflag subtotal",
        (1, 1, NOON, 1, 2, None, True, D(999)),
        (1, 2, NOON, 1, 1, 10, True, D(101)),
        *[(2, 1, NOON, 2, 1, 11, False, D(101))] * 2,
        (3, 1, datetime(2021, 1, 2), 1, None, None, True, D(5)),
    ),
    "SalesOrderDetail": table(
        "salesorderdetailid salesorderid productid orderqty linetotal",
        *[(1, 1, 1, 3, D("50.5"))] * 2,
        *[(2, 1, 2, 1, D("50.49")), (3, 2, 2, 1, D("0.01")), (4, 9, 7, 1, D(4))],
    ),
    "csv_files": [
        {
            "file_id": 1,
            "feed": "full",
            "source_table": "Employee",
            "content": make_csv_text("Employee", *EMPLOYEES),
        }
    ],
    "station_pages": [
        page(
            1,
            "2020-12-31|20|10|S/D|T",
            "2020-12-30|22|S/D||1",
            "2019-12-01|24|||",
            about=make_station_header("Cusco", 1000),
        ),
        page(
            2,
            "2020-12-31|10|1|50|S/D",
            about=make_station_header("Puno", 3000),
            station="008",
        ),
        page(
            3,
            *[
                "2020/12/31|00:00|5|1|40|350|2",
                "2020/12/31|01:00|7|S/D|60|90|4",
                "2020/12/31|02:00|S/D|0.5||90|0",
            ],
            kind="hourly",
            station="009",
        ),
    ],
}

EXPECTED = {
    "territory_sales_rollup": [
        (0, None, None, None, 3, 2, 2, 207),
        (1, None, None, None, 1, 1, 1, 5),
        (1, "North", None, None, 2, 1, 2, 202),
        (2, None, None, None, 1, 1, 1, 5),
        (2, "North", 1, None, 2, 1, 2, 202),
        (3, None, None, "202101", 1, 1, 1, 5),
        (3, "North", 1, "202012", 2, 1, 2, 202),
    ],
    "category_margin": [
        ("202012", "Gear", "Bikes", 1, 3, D("50.5"), 6, D("44.5")),
        ("202012", None, None, 2, 2, D("50.5"), None, None),
    ],
    "top_products": [
        (1, 2020, 1, 1, "One", D("50.5"), 3, 1),
        (1, 2020, 2, 2, "Two", D("50.5"), 2, 2),
    ],
    "salesperson_commission": [
        (10, date(2020, 10, 1), 1, 101, D("0.51"), True, 1),
        (11, date(2020, 10, 1), 1, 101, D("10.10"), None, 1),
    ],
    "store_scorecard": [
        (5, "x", None, 202, None, 1, 1, 101, NOON, 0.5),
        (6, "x", None, None, None, 0, 0, 0, None, None),
    ],
    "daily_sales_trend": [
        *[
            (1, EVE, 2, 202, 202, 202, None),
            (1, FIRST, 0, 0, 202, 0, None),
            (1, SECOND, 0, 0, 202, 0, None),
        ],
        *[
            (None, EVE, 0, 0, 0, 0, None),
            (None, FIRST, 0, 0, 0, 0, None),
            (None, SECOND, 1, 5, 5, 5, None),
        ],
    ],
    "sales_weather_daily": [(1, EVE, 2, 202, 1, 20.0, 0.1)],
    "sales_by_demographics": [
        (level, None, None, None if level % 2 else "F", 1, 2, 106) for level in range(8)
    ],
    "customer_rfm": [(1, 0, 2, 106, 3, 3, 3), (2, 2, 1, 101, 1, 1, 1)],
    "cohort_retention": [("202012", 0, 2, 2, 1.0, 202), ("202012", 1, 2, 1, 0.5, 5)],
    "employee_org_rollup": [
        (1, b"ab", date(2020, 1, 1), 1, 2, 110),
        *(
            (key, node, date(2020, 1, 1), 0, 0, 0)
            for key, node in [(2, b"abcd"), (3, b"abxxyy"), (4, None)]
        ),
    ],
    "raw_key_audit": [
        ("raw_order_header.salesorderid", 5, 0, 3, 2, 1, 2),
        ("raw_order_detail.salesorderdetailid", 5, 0, 4, 1, 0, 2),
        ("raw_customer.personid", 2, 1, 1, 0, 0, 1),
        ("station_pages.url", 3, 0, 3, 0, 0, 1),
        ("BusinessEntityAddress.businessentityid", 0, 0, 0, 0, 0, 0),
        ("EmailAddress.businessentityid", 2, 0, 1, 1, 1, 2),
        ("PersonPhone.businessentityid", 0, 0, 0, 0, 0, 0),
    ],
    "foreign_key_audit": [
        ("raw_order_detail", "salesorderid", 5, 0, 1, 1),
        ("raw_order_detail", "productid", 5, 0, 1, 1),
        ("raw_order_header", "customerid", 5, 0, 0, 0),
        ("raw_order_header", "salespersonid", 5, 2, 0, 0),
        ("raw_order_header", "territoryid", 5, 1, 1, 1),
        ("raw_customer", "personid", 2, 1, 0, 0),
        ("raw_customer", "storeid", 2, 1, 0, 0),
        ("raw_contact", "addressid", 2, 2, 0, 0),
        ("raw_contact", "phonenumbertypeid", 2, 2, 0, 0),
        ("raw_address", "stateprovinceid", 0, 0, 0, 0),
        ("raw_product", "productsubcategoryid", 2, 1, 0, 0),
        ("raw_product", "productmodelid", 2, 2, 0, 0),
    ],
    "order_reconciliation": [
        (2, "amount", 1, 101, D("0.01"), D("100.99")),
        (3, "no_lines", 0, 5, None, None),
        (9, "no_header", 1, None, 4, None),
    ],
    "wide_sales_overcount": [
        ("202012", 2, 101, 3, 303, 8, D("908.98")),
        ("202101", 1, 0, 1, 0, 2, 0),
    ],
    "monthly_climate": [
        ("007", "201912", 1, 0, 0, 24.0, None, None, None, 22.0),
        ("007", "202012", 2, 2, 1, 21.0, 10.0, None, D("1.1"), 22.0),
        ("008", "202012", 1, 0, 0, 10.0, 1.0, 50.0, None, 10.0),
    ],
    "hourly_to_daily": [("009", EVE, 3, 7, 5, 50.0, D("1.5"), 2.0, 0)],
    "temperature_lapse_model": [(12, 4, 2, 28.0, -6.0, 2**0.5)],
}


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    return write_input_folder(tmp_path_factory.mktemp("company"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, company, ahead):
    return ahead(lambda name: discover_queries()[name](spark, company).toArrow())


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_malformed_export_leaves_products_unchanged(spark, tmp_path):
    export = {
        "file_id": 1,
        "feed": "full",
        "source_table": "Product",
        "content": make_csv_text("Product", "cut,short"),
    }
    folder = write_input_folder(
        tmp_path, Product=[{"name": "kept"}], csv_files=[export]
    )
    assert_same_rows(
        discover_queries()["products_reloaded"](spark, folder).select("name"),
        [("kept",)],
    )
