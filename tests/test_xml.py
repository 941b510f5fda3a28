"""Tests for XML survey parsing. The documents defined here, including the malformed ones, are synthetic."""

import json
from collections import defaultdict
from datetime import date
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from tallyhouse.functions import xml_text
from tallyhouse.plans.quality.queries import xml_path_profile
from tallyhouse.plans.quality.sales import find_survey_errors
from tallyhouse.plans.warehouse.queries import xml_to_json
from tallyhouse.plans.warehouse.surveys import PERSON_SURVEY, with_answers
from tests.samples import make_df, sources
from tests.support import assert_same_rows, rows

DOCUMENTS = [
    """<?xml version="1.0" encoding="UTF-16"?><IndividualSurvey xmlns="urn:x">
         <TotalPurchaseYTD> -1.5 </TotalPurchaseYTD><BirthDate>1970-05-06Z</BirthDate>
         <Gender>M</Gender><Gender>F<Note>ignored</Note> &amp; "007"<![CDATA[<]]></Gender><gender>x</gender>
       </IndividualSurvey>""",
    """<IndividualSurvey>
         <BirthDate>1970-02-30Z</BirthDate><TotalChildren>two</TotalChildren><Gender/>
       </IndividualSurvey>""",
    "<IndividualSurvey><Other><Gender>M</Gender></Other></IndividualSurvey>",
    "<individualsurvey><Gender>M</Gender></individualsurvey>",
    "<IndividualSurvey><Gender>M</Gender></IndividualSurvey>trailing",
    "",
    None,
]


def persons(spark):
    return sources(
        spark,
        Person=[
            {"businessentityid": n, "demographics": xml}
            for n, xml in enumerate(DOCUMENTS)
        ],
    )


def test_answers_are_typed_and_unparseable_values_are_null(spark):
    answers_df = with_answers(persons(spark), PERSON_SURVEY)
    assert rows(
        answers_df.select(
            "businessentityid", "totalcomprasytd", "fechanacimiento", "genero"
        )
    ) == [
        (0, Decimal("-1.5"), date(1970, 5, 6), 'F & "007"<'),
        *((n, None, None, None) for n in range(1, len(DOCUMENTS))),
    ]


def test_survey_errors_report_invalid_fields_and_documents(spark):
    assert rows(find_survey_errors(persons(spark)).drop("source")) == [
        (1, "BirthDate", "unfit", "1970-02-30Z"),
        (1, "TotalChildren", "unfit", "two"),
        (3, "", "wrong_root", None),
        (4, "", "broken", None),
        (5, "", "broken", None),
    ]


def test_register_to_json_replaces_existing_sql_udf(spark):
    spark.udf.register("as_json", lambda text: "old")
    xml_text.register_to_json(spark, "as_json")
    json_text = spark.sql(
        """SELECT as_json('<a x="1">t<b>1</b><c/><b> "2" </b></a>')"""
    ).first()[0]
    assert json.loads(json_text) == {
        "a": {"_text": "t", "b": [{"_text": "1"}, {"_text": '"2"'}], "c": {}}
    }


def test_parses_deep_nesting_and_rejects_external_entities(spark):
    xxe_xml = '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hostname">]><a>&e;</a>'
    documents_df = make_df(
        spark, [(0, "<a>" * 5000 + "</a>" * 5000), (1, xxe_xml)], "id int, xml string"
    )
    nested_row, xxe_row = rows(
        documents_df.select(
            "id", xml_text.to_json("xml").alias("json"), xml_text.extract_leaves("xml")
        )
    )
    assert nested_row[1].count("{") == 5001 and len(nested_row[2]) == 1
    assert xxe_row == (1, None, None)


def read_xml_documents(folder, table, column):
    for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        try:
            yield row["businessentityid"], minidom.parseString(
                row[column] or ""
            ).documentElement
        except ExpatError:
            yield row["businessentityid"], None


def parts(element):
    text = "".join(
        node.data for node in element.childNodes if isinstance(node, minidom.Text)
    ).strip(" \t\r\n")
    return text, [
        node for node in element.childNodes if isinstance(node, minidom.Element)
    ]


def element_to_object(element):
    text, children = parts(element)
    children_by_name = defaultdict(list)
    for child in children:
        children_by_name[child.localName].append(element_to_object(child))
    text_field = {"_text": text} if text else {}
    return {
        name: values if values[1:] else values[0]
        for name, values in children_by_name.items()
    } | text_field


def test_xml_to_json_matches_dom_parser(spark, folder):
    rows_by_key = {
        (row.source, row.businessentityid): row
        for row in xml_to_json(spark, folder).collect()
    }
    answer_paths = {
        "person": ("IndividualSurvey", "TotalPurchaseYTD"),
        "store": ("StoreSurvey", "AnnualSales"),
    }
    for source, (root_name, answer_name) in answer_paths.items():
        for key, root in read_xml_documents(folder, f"raw_{source}", "demographics"):
            row = rows_by_key.pop((source, key))
            expected = {root.localName: element_to_object(root)} if root else {}
            first_answer = expected.get(root_name, {}).get(answer_name)
            assert (row.root, json.loads(row.json or "{}")) == (
                root and root.localName,
                expected,
            )
            assert row.first_answer == (
                first_answer.get("_text") if isinstance(first_answer, dict) else None
            )
    assert not rows_by_key


def test_path_profile_matches_dom_traversal(spark, folder):
    leaves_by_path = defaultdict(list)

    def collect_leaves(source, key, element, path):
        text, children = parts(element)
        for child in children:
            collect_leaves(source, key, child, f"{path}/{child.localName}")
        if not children:
            leaves_by_path[source, path].append((key, text))

    for source, table, column in (
        ("person", "raw_person", "demographics"),
        ("contact", "raw_person", "additionalcontactinfo"),
        ("store", "raw_store", "demographics"),
    ):
        for key, root in read_xml_documents(folder, table, column):
            if root:
                collect_leaves(source, key, root, root.localName)
    expected = []
    for source_and_path, leaves in leaves_by_path.items():
        keys, texts = zip(*leaves)
        stats = (
            len(set(keys)),
            len(texts),
            texts.count(""),
            len(set(texts) - {""}),
            max(map(len, texts)),
        )
        expected.append((*source_and_path, *stats))
    assert_same_rows(xml_path_profile(spark, folder), expected)
