"""Strict parsing of CSV strings into typed values.

Spark's casts are too lenient for an audit: they trim spaces and accept "2018" as a timestamp.
Each type therefore has a regex that a string must match before it is cast. These functions take
and return SQL expressions, so a single `selectExpr` call can cast any number of columns.
"""

from __future__ import annotations

# Accepted format for each type, in order of precedence for schema inference.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "boolean": r"true|false",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "double": r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]{1,2})?",
}


def is_missing_sql(expr: str) -> str:
    """Build a SQL predicate that is true for missing values: null, empty or NA."""
    return f"({expr} IS NULL OR {expr} IN ('', 'NA'))"


def parse_sql(expr: str, type_name: str) -> str:
    """Build SQL that parses `expr` as `type_name`, yielding null for missing or invalid values.

    String columns pass through unchanged, including empty strings and NA.
    """
    if type_name == "string":
        return expr
    if type_name not in VALUE_PATTERNS:
        raise ValueError(f"CSV text cannot be read as {type_name}")
    pattern = rf"\A(?:{VALUE_PATTERNS[type_name]})\z"
    return (
        f"CASE WHEN {expr} RLIKE r'{pattern}' THEN try_cast({expr} AS {type_name}) END"
    )


def is_invalid_sql(expr: str, type_name: str) -> str:
    """Build a SQL predicate that is true for non-missing values that do not parse as `type_name`."""
    return f"(NOT {is_missing_sql(expr)} AND {parse_sql(expr, type_name)} IS NULL)"
