"""Parse CSV text into records and fields, and serialize fields back to CSV.

A field that starts with a quote is quoted up to the next unescaped quote. Within it, commas and line
breaks are literal and a doubled quote is an escaped quote. Other quotes, backslashes and anything after
a closing quote are literal. Spark's CSV reader differs on these points, cannot detect unclosed quotes
and does not number records, so the format is implemented here with regular expressions. All their
quantifiers are possessive, so they run in linear time and without recursion on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_CONTENT_PATTERN}'

# Matches a field with no unclosed quote. Assumes the file has already been split into records.
CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def records(content: Column) -> Column:
    """Split CSV text into records, header first, stripping line terminators and skipping empty lines."""
    unquoted_line_pattern = r'[^"\r\n]*+'
    pattern = rf"({unquoted_line_pattern}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(content, lit(pattern)), "")


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the last field of a record is missing its closing quote."""
    return record.contains('"') & record.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def fields(record: Column) -> Column:
    """Split a record into field values. An empty field becomes null, or an empty string if quoted."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    raw_fields = when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, ",")
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1),
        lit('""'),
        lit('"'),
    )
    suffix = regexp_replace(field, rf'\A"{_QUOTED_CONTENT_PATTERN}"?', "")
    return when(field.startswith('"'), concat(unescaped, suffix)).when(
        field != "", field
    )


def quote(text: Column) -> Column:
    """Encode a string as a CSV field, quoting it only when needed to round-trip."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)


def join_fields(*encoded_fields: Column) -> Column:
    """Join fields that are already quoted as needed into a CSV record. Nulls become empty fields."""
    return array_join(array(*encoded_fields), ",", "")
