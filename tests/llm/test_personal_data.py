"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

from ratebook.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_as_dict, plan_text, values


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts: list) -> list[list]:
    return list(
        collect_as_dict(
            find_personal_data(documents(spark, texts)), "doc_id", "spans"
        ).values()
    )


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        "a@b.cd",
        "@",
        "x",
        ".",
        " ",
        "-",
        "+",
        "0",
        "00",
        "7",
        "255",
        "256",
        "10.0.",
    ]
    parts += ["1.2.3.4", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999"]
    parts += ["version ", "order ", "😀é\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n % 40)) for n in range(1500)),
    ]
    spans_by_doc = collect_pii_spans(spark, texts)
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in spans_by_doc
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_detects_additional_pii_types_by_checksum_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32.": [("iban", 0, 27, 0.85)],
        "bank DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "GB83 WEST 1234 5698 7654 32.": [],
        "SSN: 078-05-1120": [("ssn", 5, 16, 0.8)],
        "order 078-05-1120": [],
        "SSN: 000-05-1120": [],
        "378282246310005 is my card": [("short_card", 0, 15, 0.6)],
        "378282246310005": [],
        "card 378282246310006": [],
        "Call (555) 010-9999": [("local_phone", 5, 19, 0.6)],
        f"Call {'x' * 50} (555) 010-9999": [],
        "Call +1 (555) 010-9999": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_iban_excludes_next_word_and_context_applies_across_list_items(spark):
    spanish_iban = "ES91 2100 0418 4502 0005 1332"
    belgian_iban = "BE68 5390 0754 7034"
    phone_numbers = ", ".join(f"212-555-010{n}" for n in range(3))
    cases = {
        f"{spanish_iban} EUR": "<IBAN> EUR",
        f"{belgian_iban} BIC GEBABEBB": "<IBAN> BIC GEBABEBB",
        f"{belgian_iban} {spanish_iban}": "<IBAN> <IBAN>",
        f"phone: {phone_numbers}, 212-555-0199": f"phone: {'<LOCAL_PHONE>, ' * 3}212-555-0199",
        f"{phone_numbers}, call": f"{'<LOCAL_PHONE>, ' * 3}call",
    }
    masked_texts = collect_as_dict(
        mask_personal_data(documents(spark, list(cases))), "doc_id", "text"
    )
    assert list(masked_texts.values()) == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["a" * 300_000 + " @", "1" * 300_000, "1 " * 150_000, "+1" + " " * 300_000]
    *run_spans, long_email_spans, repeated_email_spans = collect_pii_spans(
        spark, [*runs, "a@b" + ".c" * 100_000, "é a@b.cd" * 20_000]
    )
    assert run_spans == [[]] * 4
    assert [span[:3] for span in long_email_spans] == [("email", 0, 200_003)]
    assert [span.start for span in repeated_email_spans] == list(range(2, 160_000, 8))


def test_masking_merges_overlaps_and_keeps_every_row(spark):
    texts = [
        "é 1.2.3.4@b.cd, 😀 +49 30 0000000 end",
        "a@b.cd",
        "a@b.cd",
        "plain 1",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 1, 2, 3, 4]), "spans"
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == find_personal_data(docs).columns == docs.columns
    assert [text for _, text in values(masked_df, "doc_id", "text")] == [
        "é <IP>, 😀 <PHONE> end",
        "<EMAIL>",
        "<EMAIL>",
        *texts[3:],
    ]
    assert not re.search("EvalPython|Arrow|Pandas|Exchange", plan_text(masked_df))


def test_handles_empty_input(spark):
    assert collect_pii_spans(spark, []) == []
