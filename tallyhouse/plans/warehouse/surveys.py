"""Parse person and store XML surveys into typed columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from tallyhouse.functions import xml_text
from tallyhouse.functions.amounts import DECIMAL
from tallyhouse.functions.typed_text import parse
from tallyhouse.sources.inputs import SourceReader


class SurveyField(NamedTuple):
    """Mapping from a survey XML element to a typed output column."""

    element: str
    column: str
    data_type: str


class Survey(NamedTuple):
    """Schema of the XML survey in a source table's `demographics` column."""

    label: str
    source: str
    root: str
    answers: tuple[SurveyField, ...]

    @property
    def columns(self) -> list[str]:
        return [answer.column for answer in self.answers]

    def json_path(self, answer: SurveyField) -> str:
        """Return the JSONPath to an answer's text in the document after conversion to JSON."""
        return f"$.{self.root}.{answer.element}._text"


# Map each survey's XML elements to dimension columns and data types.
PERSON_SURVEY = Survey(
    "person",
    "Person",
    "IndividualSurvey",
    (
        SurveyField("TotalPurchaseYTD", "totalcomprasytd", DECIMAL),
        SurveyField("DateFirstPurchase", "primerafechacompra", "date"),
        SurveyField("BirthDate", "fechanacimiento", "date"),
        SurveyField("MaritalStatus", "estadocivil", "string"),
        SurveyField("YearlyIncome", "ingresoanual", "string"),
        SurveyField("Gender", "genero", "string"),
        SurveyField("TotalChildren", "totalhijos", "bigint"),
        SurveyField("NumberChildrenAtHome", "numeroninosencasa", "bigint"),
        SurveyField("Education", "educacion", "string"),
        SurveyField("Occupation", "profesion", "string"),
        SurveyField("HomeOwnerFlag", "duenocasa", "bigint"),
        SurveyField("NumberCarsOwned", "numerocarros", "bigint"),
        SurveyField("CommuteDistance", "distanciatrabajo", "string"),
    ),
)
STORE_SURVEY = Survey(
    "store",
    "Store",
    "StoreSurvey",
    (
        SurveyField("AnnualSales", "ventasanuales", "bigint"),
        SurveyField("AnnualRevenue", "ingresosanuales", "bigint"),
        SurveyField("BankName", "banco", "string"),
        SurveyField("BusinessType", "tiponegocio", "string"),
        SurveyField("YearOpened", "anoapertura", "bigint"),
        SurveyField("Specialty", "especialidad", "string"),
        SurveyField("SquareFeet", "metroscuadrados", "bigint"),
        SurveyField("Brands", "marcas", "string"),
        SurveyField("Internet", "internet", "string"),
        SurveyField("NumberEmployees", "numeroempleados", "bigint"),
    ),
)
SURVEYS = (PERSON_SURVEY, STORE_SURVEY)


def with_answers(source: SourceReader, survey: Survey) -> DataFrame:
    """Read the survey's source table and replace the XML with one typed column per answer.

    An answer is null if it is missing, empty or invalid for its type, or if the document is null,
    malformed or has an unexpected root. `problems` lists parse errors as (answer, reason, value).
    The XML is parsed once per row, and not at all if no answer is used.
    """
    values, parse_errors = {}, []
    for position, (element, column, data_type) in enumerate(survey.answers):
        text = get("texts", position)
        # Strip the "Z" time zone suffix, which does not affect the calendar date.
        values[column] = parse(
            replace(text, lit("Z")) if data_type == "date" else text, data_type
        )
        if data_type != "string":
            parse_errors.append(
                when(
                    isnull(column) & isnotnull(text),
                    _error_struct("unfit", element, text),
                )
            )

    root = col("xml.root")
    errors = (
        when(isnull("demographics"), array())
        .when(root.isNull(), array(_error_struct("broken")))
        .when(root != survey.root, array(_error_struct("wrong_root")))
        .otherwise(array_compact(array(*parse_errors)))
    )
    return (
        source(survey.source)
        .withColumn(
            "xml",
            xml_text.extract_children(
                "demographics", [answer.element for answer in survey.answers]
            ),
        )
        .withColumn("texts", when(root == survey.root, col("xml.texts")))
        .withColumns(values)
        .withColumn("problems", errors)
        .drop("demographics", "additionalcontactinfo", "xml", "texts")
    )


def _error_struct(reason: str, answer: str = "", value: Column | None = None) -> Column:
    error = struct(lit(answer), lit(reason), lit(value))
    return error.cast("struct<answer: string, reason: string, value: string>")
