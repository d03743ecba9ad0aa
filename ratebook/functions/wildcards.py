"""Wildcard pattern matching for price search.

`%` matches any sequence of characters, `_` any single character, `[abc]` or `[a-c]` a character
class and `[^abc]` a negated class. There is no escape character: `[%]` is a literal percent sign.
"""

import re

_TOKEN_PATTERN = re.compile(r"\[(?P<negated>\^?)(?P<members>[^\]]*)\]|.", re.DOTALL)
_CLASS_MEMBER_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_NEVER_MATCH_PATTERN = "(?!)"


def contains_sql(column: str, pattern: str) -> str:
    """Return a case-sensitive SQL predicate that matches `pattern` anywhere in `column`."""
    if any(wildcard in pattern for wildcard in "%_["):
        return f"{column} RLIKE r'{wildcard_to_regex(pattern)}'"
    return f"contains({column}, {text_sql(pattern)})"


def text_sql(text: str) -> str:
    """Return `text` as a SQL string constant, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def wildcard_to_regex(pattern: str) -> str:
    """Convert `pattern` to a Java regex for substring search. An unclosed `[` never matches."""
    segments = [""]
    for token in _TOKEN_PATTERN.finditer(pattern):
        if token[0] == "%":
            segments.append("")
        else:
            segments[-1] += _token_to_regex(token)
    if len(segments) == 1:
        return f"(?s){segments[0]}"
    # The earliest match of each segment is always sufficient, so use atomic groups.
    # This prevents catastrophic backtracking on patterns with many percent signs.
    return r"(?s)\A" + "".join(f"(?>.*?{segment})" for segment in segments if segment)


def extract_required_substrings(pattern: str, length: int) -> list[str]:
    """Return substrings of up to `length` characters that every match contains, or `[""]` if none."""
    literals = [""]
    for token in _TOKEN_PATTERN.finditer(pattern):
        if token[0][0] in "%_[":
            literals.append("")
        else:
            literals[-1] += token[0]
    ngrams = {
        lit[i : i + length]
        for lit in literals
        for i in range(max(len(lit) - length, 0) + 1)
    }
    return sorted(ngrams - {""}) or [""]


def _token_to_regex(token: re.Match) -> str:
    if token["members"] is None:
        return {"_": ".", "[": _NEVER_MATCH_PATTERN}.get(token[0]) or _escape_character(
            token[0]
        )
    ranges = [
        (low, high or low)
        for low, high in _CLASS_MEMBER_PATTERN.findall(token["members"])
    ]
    members = "".join(
        f"{_escape_character(low)}-{_escape_character(high)}"
        for low, high in ranges
        if low <= high
    )
    if not members:
        return "." if token["negated"] else _NEVER_MATCH_PATTERN
    return f"[{token['negated']}{members}]"


def _escape_character(character: str) -> str:
    """Escape a character so that it has no special meaning in a regex or in SQL."""
    if character.isascii() and character.isalnum():
        return character
    return rf"\x{{{ord(character):x}}}"
