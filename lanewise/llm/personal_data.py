"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original text and a normalised copy with homoglyphs, spelled-out
digits and at/dot obfuscation resolved. Matches in the copy are mapped back to source offsets.
Every step is linear in the text length, and no shuffle is required.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.disguises import PII_PREFILTER_PATTERN, normalise

PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TEXT = "make_valid_utf8(string(text))"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("disguised", pa.bool_()),
        ]
    )
)


class Span(NamedTuple):
    """A PII match over code points ``[start, end)``. ``disguised`` marks matches found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with a ``Span`` per PII match in ``text``, sorted in ``PII_TYPES`` order, then by start.

    Null and empty texts have no spans, and long texts are not truncated. Spans of different types may
    overlap, and an obfuscated span may contain a plain one. All rows are retained, including duplicates.
    Other columns pass through, but an existing ``spans`` is replaced. Empty input produces empty output.
    """
    return documents.withColumn(
        "spans", F.arrow_udf(_spans, _SPANS_TYPE)(F.expr(_TEXT))
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a type placeholder such as ``<EMAIL>``. Nulls are preserved.

    Overlapping spans are merged. If an ``n_chars`` column exists, it is recomputed for modified texts.
    Rows are otherwise handled as in ``find_personal_data``.
    """
    updates = {"text": F.arrow_udf(_redact_batch, "string")(F.expr(_TEXT))}
    if "n_chars" in documents.columns:
        length = F.length(updates["text"]).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(updates["text"] != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return documents.withColumns(updates)


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each PII type that pass validation."""
    spans = [Span("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_all_spans(text: str) -> list[Span]:
    """Return the spans in the original text, plus those found only after normalisation."""
    spans_by_key = {span[:3]: span for span in find_plain_spans(text)}
    normalised = normalise(text)
    if normalised.text != text:
        for kind, start, end, _ in find_plain_spans(normalised.text):
            span = Span(kind, *normalised.source_span(start, end), disguised=True)
            spans_by_key.setdefault(span[:3], span)
    return sorted(
        spans_by_key.values(),
        key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end),
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by matching each domain and scanning backwards for the local part.

    Matching the local part first would take quadratic time on long words.
    """
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _may_contain_pii(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(
        texts, PII_PREFILTER_PATTERN, ignore_case=True
    ).fill_null(False)


def _spans(texts: pa.Array) -> pa.Array:
    flagged = zip(texts, _may_contain_pii(texts).to_pylist())
    return pa.array(
        [
            find_all_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in flagged
        ],
        _SPANS_ARROW_TYPE,
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    candidate_mask = _may_contain_pii(texts)
    redacted = pa.array(
        [_redact_text(text.as_py()) for text in texts.filter(candidate_mask)],
        texts.type,
    )
    return pc.replace_with_mask(texts, candidate_mask, redacted)


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_all_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
