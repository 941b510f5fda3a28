"""Extract child and leaf elements from XML documents, or convert the documents to JSON.

Spark's `from_xml` ignores the root name and tag case and accepts malformed documents, while `xpath`
fails the job on them. These functions instead parse each document once with the standard library
parser, in Arrow batches. Null or malformed documents return null.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Sequence
from functools import partial
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _get_direct_text(element: Element) -> str:
    text = element.text or ""
    if len(element):
        text += "".join(child.tail or "" for child in element)
    return text.strip(" \t\n\f\r")


def _collect_children(
    root: Element, names: Sequence[str]
) -> tuple[str, list[str | None]]:
    text_by_name = {_get_local_name(child): _get_direct_text(child) for child in root}
    return _get_local_name(root), [text_by_name.get(name) or None for name in names]


def _collect_leaves(root: Element) -> list[tuple[str, str, bool]]:
    leaves = []
    seen_paths = set()
    stack = [(_get_local_name(root), root)]
    while stack:
        path, element = stack.pop()
        if len(element):
            stack.extend(
                (f"{path}/{_get_local_name(child)}", child)
                for child in reversed(element)
            )
        else:
            leaves.append((path, _get_direct_text(element), path not in seen_paths))
            seen_paths.add(path)
    return leaves


def _render_json(root: Element) -> str:
    """Render the tree as JSON iteratively, bottom-up, so deep nesting cannot overflow the stack."""
    quote = json.JSONEncoder(ensure_ascii=False).encode
    rendered: dict[Element, str] = {}
    for element in reversed(list(root.iter())):
        text = _get_direct_text(element)
        members = {"_text": [quote(text)]} if text else {}
        for child in element:
            members.setdefault(_get_local_name(child), []).append(rendered.pop(child))
        pairs = (
            quote(name)
            + ":"
            + (values[0] if len(values) == 1 else "[" + ",".join(values) + "]")
            for name, values in members.items()
        )
        rendered[element] = "{" + ",".join(pairs) + "}"
    return "{" + quote(_get_local_name(root)) + ":" + rendered[root] + "}"


def _make_xml_udf(
    convert: Callable[[Element], object], return_type: pa.DataType
) -> Callable[..., Column]:
    def parse_document(document: str | None) -> object:
        try:
            return (
                None if document is None else convert(ElementTree.fromstring(document))
            )
        except ElementTree.ParseError:
            return None

    def read_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document) for document in documents.to_pylist()],
            return_type,
        )

    return arrow_udf(read_xml, from_arrow_type(return_type))


def extract_children(document: Column | str, names: Sequence[str]) -> Column:
    """Extract the root name and the trimmed direct text of each child listed in `names`.

    Names are case-sensitive and exclude the namespace. If a child repeats, the last occurrence is used;
    missing or empty children are null. Returns a struct with `root` and a `texts` array.
    """
    return_type = pa.struct([("root", pa.string()), ("texts", pa.list_(pa.string()))])
    return _make_xml_udf(partial(_collect_children, names=tuple(names)), return_type)(
        document
    )


def extract_leaves(document: Column | str) -> Column:
    """Extract each leaf element's `path`, trimmed `value` and `is_first` flag (first occurrence of that path)."""
    leaf_type = pa.struct(
        [("path", pa.string()), ("value", pa.string()), ("is_first", pa.bool_())]
    )
    return _make_xml_udf(_collect_leaves, pa.list_(leaf_type))(document)


def to_json(document: Column | str) -> Column:
    """Convert XML to JSON: elements become objects, repeated elements become arrays, and text goes under `_text`."""
    return _make_xml_udf(_render_json, pa.string())(document)


def register_to_json(spark: SparkSession, name: str = "xml_to_json") -> None:
    """Register `to_json` as a session-scoped SQL UDF, replacing any existing function called `name`."""
    spark.udf.register(name, _make_xml_udf(_render_json, pa.string()))
