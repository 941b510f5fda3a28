"""Extract candidate PII spans from text and collect votes on each from three labelers.

The `regex` labeler validates a span's format, the `gazetteer` checks its parts against short lookup lists,
and the `context` labeler checks the preceding words. Each votes 1 (PII), -1 (not PII) or 0 (abstain).
All logic is implemented as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    concat,
    get,
    isnotnull,
    least,
    left,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

LABELERS = ("regex", "gazetteer", "context")
# Categorical features the span classifier uses alongside the votes, mapped to their cardinality.
TRAITS = {"size": 4, "digit_share": 3, "left": 3, "right": 3}

_CONTEXT_CHARS = 32

# Word lists for the gazetteer and context labelers, written as regex alternations.
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|live|mail[0-9]*|outlook|proton|protonmail|web|yahoo|yandex"
_ROLE_MAILBOXES = "abuse|admin|contact|hello|info|no-?reply|office|postmaster|press|sales|support|webmaster"
_RESERVED_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
_CARD_ISSUERS = "2[2-7]|3[0-9]|4|5[1-5]|6011|62|65"
_CALLING_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-8]"
_FIRST_NAMES = (
    "ahmed|alice|ana|anna|barbara|carlos|charles|daniel|david|elizabeth|emily|emma|fatima|hans|james|jane|jean|"
    "jennifer|jessica|john|jose|joseph|juan|karen|laura|linda|luis|maria|marie|mark|mary|michael|mohammed|"
    "patricia|paul|peter|pierre|priya|richard|robert|sarah|sofia|susan|thomas|wei|william"
)
_TITLES = "Dear|Dr|Herr|Frau|Hi|Hello|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
_OPENING_WORDS = "Ask|Call|Contact|From|Name|The|To"
_NUMBER_CUES = (
    "build|invoice|isbn|order|part|release|section|serial|sku|tracking|version"
)
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telephone|whatsapp"


def _let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), compute_luhn_term
    )
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return F.length(_digits(value)).between(13, 19) & passes_luhn


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


@dataclass(frozen=True)
class PiiType:
    """Detection rules for a PII type. Patterns limit backtracking, so long runs of digits or letters are safe."""

    name: str
    pattern: str
    # A character present in every match, used as a prefilter to skip the regex search for most texts.
    marker: str = ""
    min_length: int = 1
    is_valid: Callable[[Column], Column] | None = None
    # Whether a valid format alone confirms PII, regardless of the other labelers' votes.
    is_conclusive: bool = False
    # Positive and negative patterns for the lowercased span, then for the words preceding it.
    listed: str | None = None
    excluded: str | None = None
    cues: str | None = None
    counter_cues: str | None = _NUMBER_CUES


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
        is_valid=isnotnull,
        is_conclusive=True,
        listed=rf"@(?:{_MAIL_PROVIDERS})\.|^(?:{_FIRST_NAMES})(?![a-z])",
        excluded=f"^(?:{_ROLE_MAILBOXES})@",
        cues="contact|e-?mail|from|mailto|reach|write",
        counter_cues="clone|example|ssh",
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_valid=_is_ip_address,
        is_conclusive=True,
        listed="^",
        excluded=rf"^(?:{_RESERVED_NETWORKS})\.",
        cues="address|client|host|ip|login",
    ),
    PiiType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        min_length=13,
        is_valid=_is_card_number,
        is_conclusive=True,
        listed=f"^(?:{_CARD_ISSUERS})",
        excluded=f"^(?!{_CARD_ISSUERS})",
        cues="amex|card|credit|debit|mastercard|visa",
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        marker="+",
        is_valid=lambda value: F.length(_digits(value)).between(9, 15),
        is_conclusive=True,
        listed=rf"^\+(?:{_CALLING_CODES})",
        excluded=r"^\+0",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "local_phone",
        r"[(0-9](?<![0-9+(].)(?<![0-9][ .-].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        "[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        is_valid=lambda value: _digits(value).rlike("^[2-9]..[2-9]"),
        excluded=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "ssn",
        "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        marker="-",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="social security|ssn",
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLES}|{_OPENING_WORDS})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        listed=f"^(?:{_FIRST_NAMES}) ",
        excluded=f"^(?!(?:{_FIRST_NAMES}) )",
        cues=f"{_TITLES.lower()}|author|name|regards|signed|sincerely",
        counter_cues="the",
    ),
)


def candidates(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each PII type, ordered by `PII_TYPES` and then by position.

    Each candidate has a `kind` (an index into `PII_TYPES`), `start` and exclusive `end` in code points,
    the `votes` of the `LABELERS` and its `TRAITS` values.
    """
    return concat(
        *(
            _find_candidates_of_type(text, type_id, pii_type)
            for type_id, pii_type in enumerate(PII_TYPES)
        )
    )


def _find_candidates_of_type(text: Column, type_id: int, pii_type: PiiType) -> Column:
    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidates(ends: Column) -> Column:
            indices = sequence(lit(0), size(matches) - 1)
            valid_indices = F.filter(
                indices, lambda i: F.length(matches[i]) >= pii_type.min_length
            )
            return transform(
                valid_indices,
                lambda i: _build_candidate(
                    type_id, pii_type, matches[i], ends[i], gaps[i], gaps[i + 1]
                ),
            )

        return _let_bind(
            _prefix_sums(
                transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
            ),
            build_candidates,
        )

    def locate_matches_if_any(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            _let_bind(
                split(text, pii_type.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    candidate_spans = _let_bind(
        regexp_extract_all(text, lit(pii_type.pattern), 0), locate_matches_if_any
    )
    return coalesce(when(text.contains(pii_type.marker), candidate_spans), array())


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending one element at a time would take quadratic time."""

    def add_shifted_sums(sums: Column, step: Column) -> Column:
        return transform(
            sums,
            lambda total, i: total
            + zeroifnull(get(sums, i - F.pow(2, step).cast("int"))),
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers)).cast("int")), numbers, add_shifted_sums
    )


def _build_candidate(
    type_id: int,
    pii_type: PiiType,
    value: Column,
    end: Column,
    text_before: Column,
    text_after: Column,
) -> Column:
    left_context = lower(right(text_before, lit(_CONTEXT_CHARS)))
    votes = array(
        (
            when(pii_type.is_valid(value), 1).otherwise(-1)
            if pii_type.is_valid
            else lit(0)
        ),
        _vote(lower(value), pii_type.listed, pii_type.excluded),
        _vote(
            left_context,
            rf"\b(?:{pii_type.cues})\b",
            rf"\b(?:{pii_type.counter_cues})\b(?:\W+(?:id|no|number))?\W*$",
        ),
    )
    length = F.length(value)
    traits = array(
        least((length / 8).cast("int"), lit(TRAITS["size"] - 1)),
        ceil(2 * F.length(_digits(value)) / length).cast("int"),
        _classify_character(right(text_before, lit(1))),
        _classify_character(left(text_after, lit(1))),
    )
    fields = {
        "kind": lit(type_id),
        "start": end - length,
        "end": end,
        "votes": votes,
        "traits": traits,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    never_match = "(?!)"
    return (
        when(text.rlike(negative_pattern or never_match), -1)
        .when(text.rlike(positive_pattern or never_match), 1)
        .otherwise(0)
    )


def _classify_character(character: Column) -> Column:
    return (
        when(character.rlike(r"^\s*$"), 0)
        .when(character.rlike(r"[\p{L}\p{N}]"), 1)
        .otherwise(2)
    )
