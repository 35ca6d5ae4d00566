"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time

import pytest

from lanewise.llm.personal_data import (
    find_all_spans,
    find_personal_data,
    find_plain_spans,
    redact_personal_data,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, with_conflicting_columns

CARD_NUMBER = "4111111111111111"
OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example (DOT) org"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "jo{at}example.org"),
    ("email", "jo_at_example.org"),
    ("email", "jo @ example.org"),
    ("email", "jo.77 at mail.example.org"),
    ("email", "jo AT example.org"),
    ("email", "j\N{CYRILLIC SMALL LETTER O}＠ex\N{ZERO WIDTH SPACE}ample．org"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("phone", "plus one five five five, zero one zero-Zero one nine nine"),
    ("phone", "+1 (555) 01\N{ARABIC-INDIC DIGIT ZERO}\N{EN DASH}01 nine nine"),
    (
        "card",
        "four 1" + "\N{FULLWIDTH DIGIT ONE}" * 13 + "\N{MATHEMATICAL BOLD DIGIT ONE}",
    ),
]


def reference_pii_matches(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(number: str) -> bool:
        return (
            sum(
                int("0246813579"[int(d)] if n % 2 else d)
                for n, d in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_detectors_match_reference_regexes_and_preserve_plain_spans():
    rng = random.Random(11)
    fragments = [
        *"a@@...-+ (é😀01",
        "255",
        "256",
        "0001",
        "b.c",
        "1.2",
        CARD_NUMBER,
        "+31",
        " dot ",
        "two",
        "５",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 20)))
        expected = reference_pii_matches(text)
        assert (
            find_plain_spans(text)
            == expected
            == [span for span in find_all_spans(text) if not span.disguised]
        )
        seen_kinds.update(kind for kind, *_ in expected)
    assert len(seen_kinds) == 4


def test_obfuscated_pii_spans_map_to_source_offsets(spark):
    prefix = "😀 one [dot] é\N{SOFT HYPHEN}: "
    docs_df = documents(
        spark, [f"{prefix}{text}; end" for _, text in OBFUSCATED_PII_CASES]
    )
    assert collect_sorted(find_personal_data(docs_df), "doc_id", "spans") == [
        (doc_id, [(kind, len(prefix), len(prefix + text), True)])
        for doc_id, (kind, text) in enumerate(OBFUSCATED_PII_CASES)
    ]
    assert collect_sorted(redact_personal_data(docs_df), "doc_id", "text") == [
        (doc_id, f"{prefix}<{kind.upper()}>; end")
        for doc_id, (kind, _) in enumerate(OBFUSCATED_PII_CASES)
    ]


def test_detects_obfuscated_pii_in_plain_prose(spark):
    # Synthetic email addresses covering every combination of these "@" and "." variants.
    at_variants = [" at ", " AT ", " [at] ", "(at)", "_at_", "-at-", " @ "]
    dot_variants = [
        ".",
        "[.]",
        " (.) ",
        " { . } ",
        "<.>",
        "_dot_",
        "-DOT_",
        "_dot-",
        "[dot]",
        " dot ",
    ]
    cases = [
        *OBFUSCATED_PII_CASES,
        *(
            ("email", f"jane.doe{at}my-example{dot}org")
            for at in at_variants
            for dot in dot_variants
        ),
    ]
    prefix = "write to "
    docs_df = documents(spark, [f"{prefix}{text}; end" for _, text in cases])
    assert collect_sorted(find_personal_data(docs_df), "doc_id", "spans") == [
        (doc_id, [(kind, len(prefix), len(prefix + text), True)])
        for doc_id, (kind, text) in enumerate(cases)
    ]
    assert collect_sorted(redact_personal_data(docs_df), "doc_id", "text") == [
        (doc_id, f"{prefix}<{kind.upper()}>; end")
        for doc_id, (kind, _) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com.",
        "Meet at the dot on it.",
        "One, two, three plus four.",
        "Version 1.2.3",
        "привет, мир",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_all_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", " at a dot", "one ", "( ", "a."]
)
def test_detection_runs_in_linear_time(unit):
    start_time = time.process_time()
    find_all_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_adjacent_numbers(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None),
        (1, ""),
        *[(2, f"{CARD_NUMBER} {CARD_NUMBER} 10.0.0.1")] * 2,
        (3, f"{long_text}{CARD_NUMBER}@example.org"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert collect_sorted(find_personal_data(docs_df), "doc_id", "size(spans)") == [
        (None, 0),
        (1, 0),
        (2, 3),
        (2, 3),
        (3, 2),
    ]
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [text for _, text in collect_sorted(redacted_df, "doc_id", "text")] == [
        None,
        "",
        *["<CARD> <CARD> <IP>"] * 2,
        f"{long_text}<EMAIL>",
    ]
    assert find_personal_data(docs_df.limit(0)).isEmpty()
