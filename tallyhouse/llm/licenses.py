"""Detect license notices and SPDX tags in text with a single Aho-Corasick pass.

Phrases are matched word by word, ignoring case and any punctuation, comment markers or line breaks
between words. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.corpus import map_batches, texts
from tallyhouse.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    classify_license,
    to_postfix,
)
from tallyhouse.llm.words import SPACE_BYTE, NOT_ALPHANUMERIC, Words, split_words

# Common license notice phrases, mapped to their license family.
LICENSE_BY_NOTICE = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "general public license": "gpl",
    "general public licence": "gpl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

# Matches an SPDX tag's value on the same line, stopping at the next tag.
_TAG_VALUE_PATTERN = re.compile(
    rb"[ \t]*:[ \t]*((?:(?!spdx.license.identifier)[\w.:+() \t-])*+)", re.IGNORECASE
)
_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "license": pa.string()}
)
_EXPRESSION_TYPE = pa.struct(
    {"word": pa.int64(), "postfix": pa.string(), "terms": pa.string()}
)
_FINDINGS_TYPE = pa.struct(
    {
        "notices": pa.list_(_NOTICE_TYPE),
        "tags": pa.list_(_EXPRESSION_TYPE),
        "licenses": pa.list_(pa.string()),
        "terms": pa.string(),
        "restriction": pa.float64(),
    }
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, notices array<struct<word: bigint, phrase: string, license: string>>, "
    "tags array<struct<word: bigint, postfix: string, terms: string>>, licenses array<string>, terms string, "
    "restriction double"
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = LICENSE_BY_NOTICE
) -> DataFrame:
    """Return one row of license findings per row of `docs`, without a shuffle.

    Each row has `doc_id`, `n_words`, all `notices` and `tags` (including overlapping matches) with their
    starting word index, and the sorted `licenses` they reference. `terms` is the most restrictive category
    found, and `restriction` scores it from 0 (unstated, as for null or empty text) to 1 (proprietary).
    When computing `terms`, the leftmost-longest of overlapping notices is used, any license overrides
    "all rights reserved", and a malformed tag counts as unknown.

    The `notices` argument maps lowercase, space-separated phrases to licenses.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return map_batches(
        texts(docs), partial(_scan_batch, automaton, dict(notices)), _RESULT_SCHEMA
    )


def _find_phrases(
    automaton: ahocorasick.Automaton, words: Words
) -> dict[int, list[tuple[int, int, str]]]:
    """Map each matching document's index to (first word, last word, phrase) tuples, with batch-level word indices."""
    keep_mask = words.data != SPACE_BYTE
    keep_mask[words.ends] = True
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    matches_by_doc = defaultdict(list)
    for end, phrase in automaton.iter(
        " " + words.data[keep_mask].tobytes().decode("latin-1")
    ):
        last = int(space_offsets.searchsorted(end)) - 1
        first = last - phrase.count(" ")
        doc_idx = int(words.offsets.searchsorted(last, "right")) - 1
        if first >= words.offsets[doc_idx]:
            matches_by_doc[doc_idx].append((first, last, phrase))
    return matches_by_doc


def _scan_batch(
    automaton: ahocorasick.Automaton, notices: dict[str, str], batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = split_words(batch["text"], NOT_ALPHANUMERIC)
    contents = batch["text"].cast(pa.binary())
    findings = [_build_findings(b"", [], notices)] * len(batch)
    for doc_idx, phrases in _find_phrases(automaton, words).items():
        word_offset, byte_offset = words.offsets[doc_idx], words.text_starts[doc_idx]
        matches = [
            (
                first - word_offset,
                last - word_offset,
                words.ends[last] - byte_offset,
                phrase,
            )
            for first, last, phrase in phrases
        ]
        findings[doc_idx] = _build_findings(contents[doc_idx].as_py(), matches, notices)
    columns = dict(
        zip(
            (field.name for field in _FINDINGS_TYPE),
            pa.array(findings, _FINDINGS_TYPE).flatten(),
        )
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_words": words.counts} | columns
    )


def _build_findings(
    text: bytes,
    matches: list[tuple[int, int, int, str]],
    license_by_notice: dict[str, str],
) -> dict:
    """Build a document's license findings from (first word, last word, end byte offset, phrase) matches."""
    notices = []
    tags = []
    licenses = set()
    categories = set()
    last_covered_word = -1
    for first, last, end, phrase in sorted(
        matches, key=lambda match: (match[0], -match[1])
    ):
        if phrase != SPDX_TAG:
            notices.append(
                {"word": first, "phrase": phrase, "license": license_by_notice[phrase]}
            )
            licenses.add(license_by_notice[phrase])
            if first > last_covered_word:
                categories.add(classify_license(license_by_notice[phrase]))
                last_covered_word = last
        elif tag_match := _TAG_VALUE_PATTERN.match(text, end):
            try:
                postfix = to_postfix(tag_match[1].decode())
                category, tag_licenses = evaluate(postfix)
            except ValueError:
                postfix, category, tag_licenses = [], LicenseCategory.UNKNOWN, []
            tags.append(
                {
                    "word": first,
                    "postfix": " ".join(postfix) or None,
                    "terms": category.name.lower(),
                }
            )
            licenses.update(tag_licenses)
            categories.add(category)
    # "All rights reserved" is often boilerplate before a license grant, so other licenses take precedence.
    if not any(tag["terms"] == "proprietary" for tag in tags):
        categories = categories - {LicenseCategory.PROPRIETARY} or categories
    category = max(categories, default=LicenseCategory.UNSTATED)
    summary = {
        "licenses": sorted(licenses),
        "terms": category.name.lower(),
        "restriction": category / max(LicenseCategory),
    }
    return {"notices": notices, "tags": tags} | summary
