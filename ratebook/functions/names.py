"""Name comparison helpers that ignore case and trailing spaces.

Accents and leading spaces are significant, and an empty string is distinct from null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    flatten,
    length,
    lit,
    lower,
    rtrim,
    substring,
    transform,
)

# SQL collation equivalent to comparing strings normalized by `folded`.
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE_RTRIM"

_OTHER_NAME_COLUMNS = {
    "service_family",
    "unit_of_measure",
    "price_type",
    "reservation_term",
    "status",
}


def is_name_column(column: str) -> bool:
    """Check whether a column contains names, as opposed to IDs, codes or other values."""
    return column.endswith("_name") or column in _OTHER_NAME_COLUMNS


def folded(name: Column | str) -> Column:
    """Right-trim and lowercase a name for comparison, grouping and sorting."""
    return lower(rtrim(name))


def matches_name(name: Column | str, target: str) -> Column:
    """Check whether a name equals `target` after normalization. Null never matches."""
    return folded(name).eqNullSafe(target.rstrip(" ").lower())


def trigrams(text: Column) -> Column:
    """Return the distinct code point trigrams of `text`, evaluating `text` only once."""

    def extract_trigrams(value: Column) -> Column:
        placeholders = array_repeat(lit(0), length(value) - 2)
        return transform(placeholders, lambda _, index: substring(value, index + 1, 3))

    return array_distinct(flatten(transform(array(text), extract_trigrams)))
