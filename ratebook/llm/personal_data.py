"""Detect and mask personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator confirms them, and context words adjust their score.
The patterns use possessive quantifiers and start only where a match is possible, so very long runs
of letters or digits are scanned in linear time without overflowing the stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zeroifnull,
)

from ratebook.llm.columns import let

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
# Minimum combined length of a match and the gap before the next match.
_MIN_MATCH_CHARS = 3

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def passes_luhn(match: Column) -> Column:
        terms = transform(
            split(reverse(_extract_digits(match)), ""),
            lambda digit, i: when(i % 2 == 0, digit).otherwise(
                translate(digit, "0123456789", "0246813579")
            ),
        )
        return (
            aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int")) % 10 == 0
        )

    return lambda match: _make_digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def _build_iban_pattern() -> str:
    """Build an IBAN regex that stops at the country's length to avoid capturing the next word.

    IBANs with an unlisted country code are matched greedily.
    """
    country_patterns = (
        f"(?<=(?:{countries})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    )


def _is_ip(match: Column) -> Column:
    return match.rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$"
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


class PiiDetector(NamedTuple):
    """The pattern, validator and scoring rules for one kind of PII."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: str
    opposing_words: str


# Context words that indicate a card number, a phone number or a non-PII number.
_CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex|cvv|expires"
_PHONE_CONTEXT_WORDS = "phone|telephone|tel|mobile|cell|fax|call"
_NON_PII_CONTEXT_WORDS = "order|invoice|serial|tracking|isbn|sku|version"

# High-confidence detectors: context never lowers their scores below the default threshold.
BASE_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "email|e-mail|mail|contact|write",
        "placeholder|sample",
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.8,
        "ip|address|host|server|client",
        "version|release|section",
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.85,
        _CARD_CONTEXT_WORDS,
        _NON_PII_CONTEXT_WORDS,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        0.8,
        _PHONE_CONTEXT_WORDS,
        _NON_PII_CONTEXT_WORDS,
    ),
)
ADDITIONAL_DETECTORS = (
    PiiDetector(
        "iban",
        _build_iban_pattern(),
        _is_iban,
        0.85,
        "iban|account|bank|transfer",
        _NON_PII_CONTEXT_WORDS,
    ),
    PiiDetector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.5,
        "ssn|social security|taxpayer",
        _NON_PII_CONTEXT_WORDS,
    ),
    PiiDetector(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
        _NON_PII_CONTEXT_WORDS,
    ),
    PiiDetector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9)][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _make_digit_count_validator(10, 10),
        0.3,
        _PHONE_CONTEXT_WORDS,
        _NON_PII_CONTEXT_WORDS,
    ),
)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `spans` array of `(kind, start, end, score)` structs, ordered by kind and then start.

    Offsets are zero-based code point positions, and `end` is exclusive. Within a kind, matches are
    leftmost and non-overlapping, and a match that fails validation is dropped without a retry.
    Spans of different kinds may overlap. Null or empty text has no spans. Each row's full text is
    processed independently, with no shuffle, so duplicate rows get identical spans and empty input
    gives empty output. An existing `spans` column is overwritten.
    """
    return docs.withColumn("spans", detect_pii_spans(col("text"), min_score))


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    text = col("text")
    sorted_spans = sort_array(
        transform(
            detect_pii_spans(text, min_score), lambda s: struct(s.start, s.end, s.kind)
        )
    ).cast("array<struct<start int, end int, kind string>>")
    masked = let(
        sorted_spans,
        lambda spans: when(size(spans) == 0, text).otherwise(_mask_spans(text, spans)),
    )
    return docs.withColumn("text", masked)


def detect_pii_spans(text: Column, min_score: float) -> Column:
    """Run all detectors on `text` and return the spans that score at least `min_score`."""
    candidates = concat(
        *(
            _run_detector(text, detector)
            for detector in (*BASE_DETECTORS, *ADDITIONAL_DETECTORS)
        )
    )
    # Every pattern requires a digit or "@", so a single scan rules out text that has neither.
    return when(
        text.rlike("[0-9@]"), F.filter(candidates, lambda span: span.score >= min_score)
    ).otherwise(array())


def _run_detector(text: Column, detector: PiiDetector) -> Column:
    """Return one span per match, with a null score if the match fails validation.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_match(detector, *_get_match_context(matches, gaps, i))
            return struct(
                lit(detector.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                when(detector.is_valid(matches[i]), score).alias("score"),
            )

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(_prefix_scan(lengths, lambda a, b: a + b), build_span)

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            let(split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)),
        ).otherwise(array()),
    )


def _get_match_context(
    matches: Column, gaps: Column, i: Column
) -> tuple[Column, Column]:
    """Return the context before and after match `i`, extending across nearby matches as needed."""
    neighbour_offsets = sequence(lit(1), lit(_CONTEXT_CHARS // _MIN_MATCH_CHARS + 1))

    def build_context(
        gap: Column, get_parts: Callable[[Column, Column], list[Column]]
    ) -> Column:
        def extend_context(text: Column, offset: Column) -> Column:
            is_short = F.length(left(text, lit(_CONTEXT_CHARS))) < _CONTEXT_CHARS
            return when(is_short, concat_ws("", *get_parts(text, offset))).otherwise(
                text
            )

        return aggregate(neighbour_offsets, gap, extend_context)

    return (
        build_context(
            gaps[i], lambda text, k: [get(gaps, i - k), get(matches, i - k), text]
        ),
        build_context(
            gaps[i + 1],
            lambda text, k: [text, get(matches, i + k), get(gaps, i + k + 1)],
        ),
    )


def _score_match(detector: PiiDetector, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        has_supporting_word, has_opposing_word = (
            context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
            for words in (detector.supporting_words, detector.opposing_words)
        )
        score = detector.score + _CONTEXT_WEIGHT * (
            has_supporting_word - has_opposing_word
        )
        return least(F.round(score, 2), lit(1.0))

    window_size = lit(_CONTEXT_CHARS)
    return let(
        concat_ws(" ", right(before, window_size), left(after, window_size)),
        adjust_score,
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sums or maxima of a non-empty array of non-negative counts.

    Doubles the stride at each step, since appending to an array would copy it once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return let(numbers, scan)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            segment = concat(
                slice_text(prev_end, span.start), lit("<"), upper(span.kind), lit(">")
            )
            return when(span.start >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    return let(
        split(text, ""),
        lambda characters: let(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: build_masked_text(characters, max_ends),
        ),
    )
