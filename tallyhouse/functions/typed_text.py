"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept `1e3`, `yes` or `2020-1`. Here a string is first
validated against its type's canonical format, shared by CSV, XML and HTML. Anything else is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, try_to_binary, when

from tallyhouse.functions.amounts import DECIMAL

NUMBER_PATTERN = r"-?[0-9]{1,29}+(?:\.[0-9]++)?+"

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_NON_LEAP_DATE_PATTERN = (
    _YEAR_PATTERN
    + r"-(?!02-(?:29|30)|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"

# Accepted format for each Spark type. Strings accept any value, so they need no pattern.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,29}+",
    DECIMAL: NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
    "boolean": r"(?i:true|false|1|0)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
    "binary": r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?",
}

# Stricter patterns that guarantee validity without a cast: they rule out overflow and invalid dates.
SAFE_CAST_PATTERNS = TYPE_PATTERNS | {
    "bigint": r"-?[0-9]{1,18}+",
    DECIMAL: r"-?[0-9]{1,28}+(?:\.[0-9]++)?+",
    "date": _NON_LEAP_DATE_PATTERN,
    "timestamp_ntz": f"{_NON_LEAP_DATE_PATTERN} {_TIME_PATTERN}",
}


def parse(text: Column, data_type: str) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid."""
    if data_type == "string":
        return text
    value = (
        try_to_binary(text, lit("base64"))
        if data_type == "binary"
        else text.try_cast(data_type)
    )
    return when(text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), value)


def build_cast_sql(expr: str, data_type: str) -> str:
    """Build the SQL to cast a string expression whose format has already been validated."""
    return (
        f"try_to_binary({expr}, 'base64')"
        if data_type == "binary"
        else f"try_cast({expr} AS {data_type})"
    )


def register_sql_parsers(spark: SparkSession, database: str) -> None:
    """Create or replace a SQL parsing function per type, such as `parse_date(text)`, in `database`."""
    for data_type, pattern in TYPE_PATTERNS.items():
        name = f"`{database}`.parse_{data_type.partition('(')[0]}"
        body = rf"CASE WHEN text RLIKE r'\A{pattern}\z' THEN {build_cast_sql('text', data_type)} END"
        spark.sql(f"DROP FUNCTION IF EXISTS {name}")
        spark.sql(
            f"CREATE FUNCTION {name}(text STRING) RETURNS {data_type} RETURN {body}"
        )
