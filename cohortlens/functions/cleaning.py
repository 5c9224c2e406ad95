"""Clean raw export values: normalise null markers and parse numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings treated as null: the "?" used by the exports, plus common spreadsheet placeholders.
NULL_MARKERS = (
    "?",
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)

# Spark's cast also accepts "1d", "inf" and hexadecimal. A character allowlist rejects those at a
# fraction of the cost of a regex. Most values are only a few digits, so they take the faster
# integer cast. Adding zero normalises -0 to 0.
_PARSE_NUMBER_SQL = """
    CASE WHEN {cell} != '' AND octet_length({cell}) <= 9 AND btrim({cell}, '0123456789') = ''
         THEN try_cast({cell} AS int)
         WHEN btrim({cell}, '0123456789.-+eE ') = ''
              AND abs(try_cast({cell} AS double)) < double('infinity')
         THEN try_cast({cell} AS double) + 0D
    END
"""


def is_missing(column: str) -> Column:
    """Return true if the value is null or exactly matches a null marker."""
    return expr(f"`{column}` IS NULL OR `{column}` IN ({_NULL_MARKERS_SQL})")


def text_or_null(column: str) -> Column:
    """Replace null markers with null, leaving other strings unchanged."""
    return expr(f"if(`{column}` IN ({_NULL_MARKERS_SQL}), NULL, `{column}`)")


def to_number(column: str) -> Column:
    """Parse a string as a finite decimal number, returning null for invalid input."""
    return expr(_PARSE_NUMBER_SQL.format(cell=f"`{column}`"))


def to_numbers(column: str) -> Column:
    """Apply ``to_number`` to each element of an array column."""
    return expr(
        f"transform(`{column}`, cell -> {_PARSE_NUMBER_SQL.format(cell='cell')})"
    )
