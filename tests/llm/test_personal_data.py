"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    uses_python_workers,
)
from wardbook.llm.personal_data import (
    CONTEXT_FREE_RECOGNIZERS,
    redact_personal_data,
    with_personal_data,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def by_plain_rules(text):
    matches = [
        (match.start(), match.end(), kind, match[0])
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(matches, key=lambda match: match[0]))


def collect_pii_matches(spark, texts):
    rows = (
        with_personal_data(create_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(match.kind, match.value, match.score) for match in row.personal_data]
        for row in rows
    ]


def generate_fuzz_rows():
    rng = random.Random(3)
    fragments = [
        *"a@.-_+ (0😀\n",
        "b@c.de",
        "1.2.3.4",
        "256",
        "00255.",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 555", "0123456", " order "]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
        for doc_id in range(1000, 2500)
    ] + EDGE_CASE_ROWS[:-1]


def test_context_free_recognizers_match_reference_on_random_and_edge_case_rows(spark):
    rows = generate_fuzz_rows()
    result_df = with_personal_data(
        create_corpus_df(spark, rows, "personal_data", "start"),
        CONTEXT_FREE_RECOGNIZERS,
    )
    spans = Counter(
        (row.doc_id, tuple(match[:4] for match in row.personal_data))
        for row in result_df.collect()
    )
    assert spans == Counter((doc_id, by_plain_rules(text)) for doc_id, text in rows)
    assert {match[2] for _, matches in spans for match in matches} == set(
        REFERENCE_RULES
    )
    assert not uses_python_workers(result_df)


def test_redaction_replaces_all_matches_and_preserves_other_text(spark):
    def compute_expected_redaction(text):
        matches = by_plain_rules(text)
        parts = []
        cursor = 0
        for start, end, kind, _ in matches:
            if start >= cursor:
                parts.append(f"{text[cursor:start]}[{kind.upper()}]")
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:], len(matches)

    rows = [
        *generate_fuzz_rows(),
        (1, "\ufeff😀 a@b.c\ufeff+4111 1111 1111 1111."),
        (2, "é a@b.c " * 20_000),
    ]
    redacted_df = redact_personal_data(
        create_corpus_df(spark, rows, "n_finds", "result"), CONTEXT_FREE_RECOGNIZERS
    )
    assert count_rows_by(redacted_df, "*") == Counter(
        (doc_id, *compute_expected_redaction(text), "result") for doc_id, text in rows
    )
    assert not uses_python_workers(redacted_df) and not count_rows_by(
        redact_personal_data(create_corpus_df(spark, [])), "text"
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.75)
        ],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE89370400440532013001": [],
        "at 10.0.0.1": [("ip", "10.0.0.1", 0.6)],
        "10.0.0.1 is the Host": [("ip", "10.0.0.1", 0.95)],
        "version 10.0.0.1 of the ghost": [("ip", "10.0.0.1", 0.5)],
        "see 123-45-6789": [("ssn", "123-45-6789", 0.5)],
        "order 123-45-6789": [],
        "ssn 666-45-6789": [],
        "NPI 1234567893": [("provider_number", "1234567893", 0.65)],
        "NPI 1234567894": [],
        "NPI" + " " * 40 + "1234567893": [],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.65)],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
        f'token = "{"ab12" * 8}"': [("secret", "ab12" * 8, 0.6)],
        f"commit {'ab12' * 8}": [],
    }
    assert dict(zip(cases, collect_pii_matches(spark, cases))) == cases


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "7" * 300_000,
        "a@" + "b." * 100_000,
        "é a@b.c " * 20_000,
    ]
    assert [len(matches) for matches in collect_pii_matches(spark, texts)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert not count_rows_by(
        with_personal_data(create_corpus_df(spark, [])), "personal_data"
    )
