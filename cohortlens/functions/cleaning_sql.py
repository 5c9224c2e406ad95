"""DuckDB expressions for cleaning raw export values in the jobs' SQL statements."""

from cohortlens.functions.cleaning import NULL_MARKERS

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def text(column: str) -> str:
    """Return SQL that replaces null markers with null."""
    return f"(CASE WHEN {column} NOT IN ({_NULL_MARKERS_SQL}) THEN {column} END)"


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a string as a finite double, or null for invalid input."""
    value = f"try_cast(trim({column}) AS DOUBLE)"
    is_valid = f"regexp_full_match({column}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"(CASE WHEN {is_valid} THEN {value} END)"
