"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import pii, queries
from tests.llm.samples import EDGE_CASE_ROWS, delivered, documents
from tests.support import assert_same_rows, get_physical_plan


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_scan(text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.65])
    labels = rng.choice([1, -1], (50_000, 1), p=[0.4, 0.6])
    votes = np.where(rng.random((50_000, 3)) < reliabilities, labels, -labels) * (
        rng.random((50_000, 3)) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    priors, estimated, _ = pii.estimate_reliabilities(
        np.ones((len(patterns), 1)), patterns, counts
    )
    assert [*priors, *estimated[0]] == pytest.approx([0.4, *reliabilities], abs=0.02)


def test_votes_determine_redaction_of_ambiguous_spans(spark):
    cases = [
        (
            "😀 Dear Maria Olvenko, call (415) 555-0134.",
            "😀 Dear [name], call [local_phone].",
        ),
        ("We crossed the Golden Gate at noon.", None),
        ("SSN 123-45-6789", "SSN [ssn]"),
        ("part number 000-12-3456", None),
        ("order 100-200-3000", None),
        ("visa card 4111 1111 1111 1112 expires", "visa card [card] expires"),
        ("tracking 9400111899223100", None),
        ("4111111111111111@example.org or +1 (415) 555-0134", "[email] or [phone]"),
        (None, None),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    candidates = pii.find_candidates(docs)
    redacted = pii.redact(docs, pii.fit(candidates))
    expected = [
        (doc_id, expected_text or text)
        for doc_id, (text, expected_text) in enumerate(cases)
    ]
    assert_same_rows(redacted.select("doc_id", "text"), expected)
    assert redacted.columns == docs.columns
    assert not any(
        keyword in get_physical_plan(redacted)
        for keyword in ("Python", "InArrow", "Pandas", "Exchange")
    )


def test_handles_empty_input(spark):
    assert pii.find_personal_data(documents(spark, [])).isEmpty()


def test_long_inputs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "7" * 400_000,
        "a@b" + ".c" * 200_000,
        "a@b.c " * 20_000,
    ]
    span_counts = pii.find_personal_data(
        documents(spark, list(enumerate(texts)))
    ).selectExpr("doc_id", "size(spans)")
    assert_same_rows(span_counts, [(0, 0), (1, 0), (2, 0), (3, 1), (4, 20_000)])


def test_query_matches_reference_rules(spark, folder, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"@..+-_ (é😀\n1",
        "a@b.c",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "+49 30 1234",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(1500)
    ]
    rows += [*delivered(folder), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.personal_data(spark, str(tmp_path))
    assert_same_rows(
        result.drop("spans"),
        [(doc_id, *brute_force_pii_scan(text)) for doc_id, text in rows],
    )
    for row in result.collect():
        assert all(
            row.spans.count(f"{kind}:") >= row[f"n_{kind}"] for kind in REFERENCE_RULES
        )
