"""Transducers that normalise common PII obfuscations and track offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("асԁеһіјорѕху", "acdehijopsxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The soft hyphen, the zero-width characters and the byte order mark.
INVISIBLE_CHARS = "\xad\N{ZWSP}\N{ZWNJ}\N{ZWJ}\N{WORD JOINER}\N{BOM}"


class Edit(NamedTuple):
    """A replacement of the input span ``[source_start, source_end)`` by the output span ``[start, end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A regex substitution that tracks offset changes."""

    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Replace every match and return the new text with the edits that shifted offsets."""
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            new_text = self.replacement(match)
            if len(new_text) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(new_text), *match.span()))
            return new_text

        return self.pattern.sub(replace_match, text), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits recorded by each transducer."""

    text: str
    history: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to its span in the original."""
        for edits in reversed(self.history):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def _get_source_span(offset: int, edits: list[Edit]) -> tuple[int, int]:
    index = bisect_right(edits, offset, key=lambda edit: edit.start)
    if index:
        edit = edits[index - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1


def _normalise_character(match: re.Match) -> str:
    char = match[0]
    if char in INVISIBLE_CHARS:
        return ""
    if char.isdecimal():
        return str(int(char))
    normalised = HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
    return normalised if len(normalised) == 1 and normalised.isascii() else char


def _replace_digit_word(match: re.Match) -> str:
    return str(DIGIT_WORDS.index(match[1].lower()))


def _replace_separator(match: re.Match) -> str:
    return "@" if match[1].lower() in ("at", "@") else "."


def _replace_bare_at(match: re.Match) -> str:
    """Replace a bare "at" with "@" only if it is uppercase or follows a likely email local part.

    This leaves prose such as "look at example.org" unchanged.
    """
    is_email = match[2].isupper() or re.search(
        r"[A-Za-z][._]?[0-9]|[A-Za-z][._][A-Za-z]{2}", match[1]
    )
    return f"{match[1]}@" if is_email else match[0]


def _compile_transducer(
    pattern: str, replacement: Callable[[re.Match], str]
) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), replacement)


_DIGIT_WORD = "|".join(DIGIT_WORDS)
# Common generic and country-code top-level domains. "At" and "dot" are also ordinary words, so
# without brackets they indicate an email address only when followed by one of these.
_TLD = "com|org|net|edu|gov|info|biz|io|co|me|eu|uk|us|ca|au|de|fr|es|nl|ch|ru|cn|jp|br|example|test"
_DOMAIN_SUFFIX = rf"(?:[\w-]{{1,63}}(?:\.| dot )){{0,8}}(?:{_TLD})\b"

TRANSDUCERS = (
    _compile_transducer(r"[^\x00-\x7f\xc0-\u024f]", _normalise_character),
    _compile_transducer(
        rf"\b({_DIGIT_WORD})\b(?:(?:, |[ -])(?=(?:{_DIGIT_WORD})\b))?",
        _replace_digit_word,
    ),
    _compile_transducer(r"\bplus ?(?=[0-9])", lambda match: "+"),
    _compile_transducer(r" ?[\[({<] ?(at|dot|@|\.) ?[\])}>] ?", _replace_separator),
    _compile_transducer(r"(?<=\w)[_-](at|dot)[_-](?=\w)", _replace_separator),
    _compile_transducer(
        rf" at (?=(?:[\w-]{{1,63}}\.){{0,8}}[\w-]{{1,63}} dot {_DOMAIN_SUFFIX})",
        lambda match: "@",
    ),
    _compile_transducer(
        rf"(?<![\w.%+-])([\w.%+-]++) (at) (?=[\w-]{{1,63}}\.{_DOMAIN_SUFFIX})",
        _replace_bare_at,
    ),
    _compile_transducer(
        rf" @ (?=[\w-]{{1,63}}(?:\.| dot ){_DOMAIN_SUFFIX})", lambda match: "@"
    ),
    _compile_transducer(r"(?<=\w) dot (?=\w)", lambda match: "."),
    # Delimit card numbers and IP addresses so they are not parsed as part of an adjacent number.
    _compile_transducer(
        r"(?<=[0-9]) (?=[0-9]{16}|[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9])|(?<=[0-9]{16}) (?=[0-9])",
        lambda match: "|",
    ),
)

# Applied case-insensitively, this matches any text that a transducer could normalise into PII.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|[^\x00-\x7f\xc0-\x{{24f}}]|\b(?:{_DIGIT_WORD}|dot)\b|[\[({{<_-] ?at ?[\])}}>_-]"
    # A bare "at" before a domain whose first dot may also be obfuscated.
    r"| at [\w-]+(?:[ \[({<]*\.|[_-]dot[_-])"
)


def normalise(text: str) -> NormalisedText:
    """Deobfuscate ``text`` by applying all transducers in order."""
    history = []
    for transducer in TRANSDUCERS:
        text, edits = transducer.apply(text)
        history.append(edits)
    return NormalisedText(text, history)
