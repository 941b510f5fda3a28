"""Duplicate detection for households and addresses in the master data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, regexp_replace, trim

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.sources.inputs import SourceReader


def find_households(source: SourceReader) -> DataFrame:
    """Group persons into connected components linked by shared email addresses or phone numbers.

    Persons who share a contact are linked to the one with the lowest id instead of pairwise, so even
    a phone number shared by a third of all persons adds only one edge per person.
    """
    persons = source("Person").selectExpr("businessentityid AS node")
    contacts = _normalize_contacts(source).join(persons, "node", "left_semi")
    hubs = contacts.groupBy("kind", "value").agg(F.min("node").alias("hub"))
    edges = skew_join(contacts, hubs, ["kind", "value"]).selectExpr(
        "node AS a", "hub AS b"
    )

    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return persons.join(
        skew_join(components, component_stats, "component"), "node", "left"
    ).select(
        col("node").alias("businessentityid"),
        coalesce("smallest", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _normalize_contacts(source: SourceReader) -> DataFrame:
    """Trim and lowercase emails and strip non-digits from phone numbers. Drop empty values so they never match."""
    emails = source("EmailAddress").select(
        "businessentityid", lit("email"), lower(trim("emailaddress"))
    )
    digits = regexp_replace("phonenumber", "[^0-9]", "")
    phones = source("PersonPhone").select("businessentityid", lit("phone"), digits)
    return emails.union(phones).toDF("node", "kind", "value").filter("value <> ''")


def find_duplicate_addresses(
    source: SourceReader, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return all address pairs in the same city with similar first lines, after normalising case and whitespace."""
    line = trim(regexp_replace(lower("addressline1"), r"\s+", " "))
    addresses = source("Address").select(
        col("addressid").alias("id"), "stateprovinceid", "city", line.alias("text")
    )
    return find_similar_pairs(addresses, ["stateprovinceid", "city"], threshold).toDF(
        "address_a", "address_b", "similarity"
    )
