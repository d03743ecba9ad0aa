"""SQL expressions that parse and validate dates, numbers and text in raw feed string columns.

Spark's casts accept far more than the feed's formats (`2026`, ` 1.5 `, `+3`), so every cast is
guarded by a regex. Malformed values become null and never fail the job.
"""

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:\.\d+)?(?=(?:Z|[+-]\d\d:\d\d)?\z)|\z)"
_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?\z"
# Numbers that round to zero but whose exponent is out of range for the cast.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A-?(?:0+(?:\.0+)?[eE][+-]?\d+|\d+(?:\.\d+)?[eE]-0*[1-9]\d{4,})\z"
)


def parse_date_sql(column: str) -> str:
    """Return SQL to parse a date or timestamp, truncating to microseconds and ignoring offsets."""
    return f"try_cast(regexp_extract({column}, r'{_DATE_PATTERN}', 0) AS TIMESTAMP_NTZ)"


def parse_number_sql(column: str) -> str:
    """Return SQL to parse a number of magnitude below 1e28, rounding half up to scale 10."""
    return (
        f"coalesce(try_cast(if({column} RLIKE r'{_NUMBER_PATTERN}', {column}, NULL) AS DECIMAL(38, 10)), "
        f"if({column} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', 0, NULL))"
    )


def exceeds_length_sql(column: str, limit: int) -> str:
    """Return SQL to check whether a right-trimmed string exceeds `limit` code points (never null)."""
    # Check the byte length first: it needs no string scan and short-circuits nearly every row.
    return f"(octet_length({column}) > {limit} AND length(rtrim({column})) > {limit}) IS TRUE"
