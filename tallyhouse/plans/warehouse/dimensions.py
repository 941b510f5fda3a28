"""Build the dimension tables from the source tables. The first column of each dimension is its key.

All joins have left join semantics: unmatched keys produce nulls and no rows are dropped. Duplicate
keys cause fan-out, which the post-build audit reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    col,
    explode_outer,
    lit,
    sequence,
)

from tallyhouse.operators.joins import (
    skew_left_join,
    left_join_all,
    skew_join,
    union_all,
)
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.plans.warehouse.surveys import PERSON_SURVEY, STORE_SURVEY, with_answers
from tallyhouse.sources.inputs import SourceReader

# Sorts an entity's address links from oldest to newest. `modifieddate` is compared as a string.
LINK_ORDER = ("modifieddate", "addressid", "addresstypeid")


def full_name(*parts: str) -> Column:
    """Concatenate name parts with single spaces. A null part becomes an empty string and keeps its separator."""
    return array_join(array(*parts), " ", "")


def get_latest_address_links(source: SourceReader) -> DataFrame:
    """Return the latest address link for each person and store."""
    links = latest_per_key(
        source("BusinessEntityAddress"), ["businessentityid"], LINK_ORDER
    )
    return links.select("businessentityid", "addressid", "addresstypeid")


def places(source: SourceReader) -> DataFrame:
    """Enrich each address with its province and country names."""
    provinces = source("StateProvince").selectExpr(
        "stateprovinceid", "name AS provincia", "countryregioncode"
    )
    countries = source("CountryRegion").selectExpr("countryregioncode", "name AS pais")
    return left_join_all(source("Address"), [provinces, countries]).selectExpr(
        "addressid",
        "addressline1 AS direcccion1",
        "addressline2 AS direccion2",
        "city AS ciudad",
        "provincia",
        "postalcode AS codigopostal",
        "pais",
    )


def get_phones(source: SourceReader) -> DataFrame:
    """Return all phone numbers with their type names."""
    phone_types = source("PhoneNumberType").select("phonenumbertypeid", "name")
    return left_join_all(source("PersonPhone"), [phone_types]).selectExpr(
        "businessentityid", "phonenumber AS telefono", "name AS tipotelefono"
    )


def get_emails(source: SourceReader) -> DataFrame:
    """Return all email addresses."""
    return source("EmailAddress").selectExpr(
        "businessentityid", "emailaddress AS correo"
    )


def build_contacts(source: SourceReader) -> DataFrame:
    """Return all email and phone combinations for each entity in the person, email or phone tables.

    Entities with no email or no phone are first padded with a null row so inner joins don't drop them.
    Unlike left joins, inner joins let Spark split a skewed key for an entity with many contacts.
    """
    join_key = "businessentityid"
    email_flag = 1
    phone_flag = 2
    flags_by_table = {
        "Person": 0,
        "EmailAddress": email_flag,
        "PersonPhone": phone_flag,
    }
    entities = union_all(
        source(name).select(join_key, lit(flag).alias("flags"))
        for name, flag in flags_by_table.items()
    )
    entities = entities.groupBy(join_key).agg(bit_or("flags").alias("flags"))

    def pad_missing_contacts(contacts: DataFrame, flag: int) -> DataFrame:
        missing_keys = entities.filter(col("flags").bitwiseAND(flag) == 0).select(
            join_key
        )
        return contacts.unionByName(missing_keys, allowMissingColumns=True)

    return pad_missing_contacts(get_emails(source), email_flag).join(
        pad_missing_contacts(get_phones(source), phone_flag), join_key
    )


def persons(source: SourceReader, answered: DataFrame | None = None) -> DataFrame:
    """Build the person dimension: one row per person, email and phone, with the latest address and survey answers.

    Pass `answered` to reuse person rows whose survey answers have already been parsed.
    """
    answered = with_answers(source, PERSON_SURVEY) if answered is None else answered
    address_types = source("AddressType").selectExpr(
        "addresstypeid", "name AS tipodireccion"
    )
    # Join the narrow tables first so the wide person rows are shuffled on only one key.
    latest_addresses = left_join_all(
        get_latest_address_links(source), [address_types, places(source)]
    )
    joined = skew_join(
        answered.join(latest_addresses, "businessentityid", "left"),
        build_contacts(source),
        "businessentityid",
    )
    return joined.withColumn(
        "nombrecompleto", full_name("title", "firstname", "middlename", "lastname")
    ).selectExpr(
        "businessentityid AS personaid",
        "nombrecompleto",
        "title AS abreviatura",
        "firstname AS primernombre",
        "middlename AS segundonombre",
        "lastname AS apellidopaterno",
        "suffix AS sufijo",
        "telefono",
        "tipotelefono",
        "correo",
        "emailpromotion AS correomarketing",
        "tipodireccion",
        "direcccion1",
        "direccion2",
        "ciudad",
        "provincia",
        "codigopostal",
        "pais",
        *PERSON_SURVEY.columns,
    )


def _with_person(df: DataFrame, person_dim: DataFrame) -> DataFrame:
    return skew_left_join(
        df, person_dim.withColumn("person", col("personaid")), "person"
    ).drop("person")


def build_customer_dimension(source: SourceReader, person_dim: DataFrame) -> DataFrame:
    """Return customers that have a person ID, enriched with all person dimension columns."""
    customers = source("Customer").filter("personid IS NOT NULL")
    return _with_person(
        customers.selectExpr("customerid AS clienteid", "personid AS person"),
        person_dim,
    )


def build_salesperson_dimension(
    source: SourceReader, person_dim: DataFrame
) -> DataFrame:
    """Return every salesperson, enriched with all person dimension columns."""
    salespersons = source("SalesPerson").selectExpr(
        "businessentityid AS vendedorid", "businessentityid AS person"
    )
    return _with_person(salespersons, person_dim)


def stores(source: SourceReader, answered: DataFrame | None = None) -> DataFrame:
    """Build the store dimension with survey answers.

    Each store gets one row per store-level account (null `personid`), or a single row if it has none.
    """
    answered = with_answers(source, STORE_SURVEY) if answered is None else answered
    store_account_counts = (
        source("Customer").filter("personid IS NULL").groupBy("storeid").count()
    )
    return (
        answered.join(
            store_account_counts, col("storeid") == col("businessentityid"), "left"
        )
        .withColumn("account", explode_outer(sequence(lit(1), "count")))
        .selectExpr(
            "businessentityid AS distribuidorid",
            "name AS distribuidor",
            *STORE_SURVEY.columns,
        )
    )


def build_territory_dimension(source: SourceReader) -> DataFrame:
    """Return the sales territories with columns renamed to match the warehouse schema."""
    return source("SalesTerritory").selectExpr(
        "territoryid AS territorioid",
        "name AS territorio",
        "countryregioncode AS codigopais",
        "territorygroup AS grupo",
        "salesytd AS ventasytd",
        "saleslastyear AS ventasultimoano",
        "costytd AS costoytd",
        "costlastyear AS costoultimoano",
    )


def subcategories(source: SourceReader) -> DataFrame:
    """Return each product subcategory with its category name."""
    categories = source("ProductCategory").selectExpr(
        "productcategoryid", "name AS categoria"
    )
    return left_join_all(source("ProductSubcategory"), [categories]).selectExpr(
        "productsubcategoryid", "name AS subcategoria", "categoria"
    )


def build_product_dimension(source: SourceReader) -> DataFrame:
    """Return finished goods with their subcategory, category and model names."""
    models = source("ProductModel").selectExpr("productmodelid", "name AS modelo")
    return left_join_all(
        source("Product").filter("finishedgoodsflag"), [subcategories(source), models]
    ).selectExpr(
        "productid AS productoid",
        "name AS producto",
        "productnumber AS codigoproducto",
        "finishedgoodsflag AS flagproductoterminado",
        "color",
        "standardcost AS costoestandar",
        "listprice AS preciolista",
        "subcategoria",
        "categoria",
        "modelo",
    )
