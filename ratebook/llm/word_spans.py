"""Counting words and cutting spans of them from a text, in built-in functions.

Words are separated by ASCII white space and numbered from 0. A span is a struct of `start` and
the exclusive `end`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from ratebook.llm.columns import let

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]++"


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """The words of a text, joined by one space; empty for null."""
    return trim(
        regexp_replace(
            coalesce(text, lit("")), rf"{_WHITESPACE_PATTERN}{{2,}}|[\t-\r]", " "
        )
    )


def span(start: Column, end: Column) -> Column:
    """The span from `start` up to `end`."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """The same words as spans that are in order and neither overlap nor touch.

    With starts and ends sorted apart, a gap lies wherever an end comes before the next start.
    """

    def merged(starts: Column, ends: Column) -> Column:
        opening = F.filter(
            starts, lambda start, n: (n == 0) | (get(ends, n - 1) < start)
        )
        closing = F.filter(
            ends, lambda end, n: ~(get(starts, n + 1) <= end).eqNullSafe(True)
        )
        return zip_with(opening, closing, span)

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), lambda ends: merged(starts, ends)),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """`text` without the words of `spans`, which may overlap. A word takes its leading space along.

    All other white space stays as it is.
    """

    def rejoined(words: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(words, start + 1, greatest(end - start, lit(0))), ""
            )

        starts = array_prepend(sort_array(spans["end"]), 0)
        ends = array_append(sort_array(spans["start"]), size(words))
        return array_join(zip_with(starts, ends, gap), "")

    spaced_words = regexp_extract_all(
        text, lit(f"{_WHITESPACE_PATTERN}*+{WORD_PATTERN}|{_WHITESPACE_PATTERN}++"), 0
    )
    return when(size(spans) > 0, let(spaced_words, rejoined)).otherwise(text)
