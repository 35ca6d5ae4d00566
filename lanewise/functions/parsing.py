"""Parse numbers, flags and timestamps from export text.

Spark's casts accept more than the export format allows (tabs, non-ASCII digits, dates without a time),
so each field type has its own validator. Validation and conversion are separate expressions: a query
validates all fields but converts only those it uses. Conversions never raise on any input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_FLAG = r"[+-]?\d++"
_DATE = r"(?!0000)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_OFFSET = r"Z|[+-](?:0\d|1[0-5]):[0-5]\d"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_SPACE = r"[ \t\r\n]*+"

# Fast-path patterns for common formats that need no range or calendar validation.
_PLAIN_NUMBER = r"-?+\d{1,11}+(?:\.\d++)?+"
_PLAIN_FLAG = r"\d"
_PLAIN_TIME = (
    r"2\d\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8]|(?<!02-)(?:29|30))"
    r"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?+(?:\+0\d:00|Z)?+"
)


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for a field type: ``accepts`` validates non-null text and ``convert`` casts valid text."""

    name: str
    plain: str
    accepts: Callable[[str], str]
    convert: Callable[[str], str]

    def unreadable(self, text: str) -> str:
        """Check whether the text is non-null and invalid for this type."""
        return f"({text} IS NOT NULL AND NOT {self.accepts(text)})"

    def read(self, text: str) -> str:
        """Parse the text, returning null if it is missing or invalid."""
        return f"IF({self.accepts(text)}, {self.convert(text)}, NULL)"


def _matches(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A{pattern}\z')"


def _to_number(text: str) -> str:
    # Rescaling 1e-999999999 as a decimal would take a billion digits; it rounds to zero anyway.
    rounds_to_zero = f"abs(try_cast({text} AS double)) < 1e-7"
    return f"try_cast(IF({rounds_to_zero}, '0', {text}) AS decimal(18,6))"


def _is_number(text: str) -> str:
    return f"({_matches(text, _NUMBER)} AND {_to_number(text)} IS NOT NULL)"


def _to_flag(text: str) -> str:
    return f"try_cast({text} AS smallint)"


def _is_flag(text: str) -> str:
    return f"({_matches(text, _FLAG)} AND {_to_flag(text)} IS NOT NULL)"


def _to_time(text: str) -> str:
    # Strip the UTC offset: the cast also ignores it, but is slower and only accepts one after seconds.
    length = f"IF(substr({text}, 17, 1) <> ':', 16, IF(contains({text}, '.'), 32, 19))"
    return f"try_cast(substr({text}, 1, {length}) AS timestamp_ntz)"


def _is_time(text: str) -> str:
    matches_format = _matches(text, f"{_DATE}[ T]{_TIME_OF_DAY}(?:{_OFFSET})?")
    is_valid_date = f"substr({text}, 9, 2) <= '28' OR try_cast(substr({text}, 1, 10) AS date) IS NOT NULL"
    return f"({matches_format} AND ({is_valid_date}))"


TEXT = FieldType("text", "[^|]++", lambda text: "true", lambda text: text)
NUMBER = FieldType("number", _PLAIN_NUMBER, _is_number, _to_number)
FLAG = FieldType("flag", _PLAIN_FLAG, _is_flag, _to_flag)
TIME = FieldType("time", _PLAIN_TIME, _is_time, _to_time)


def any_unparseable(field_types: Mapping[str, FieldType]) -> str:
    """Check whether any of the untrimmed fields is invalid for its type.

    A single regex over the concatenated fields validates nearly every record. The rest are checked in one
    loop per type, because unrolling per field would make the generated code too large for the JIT compiler.
    """
    concatenated = "concat_ws('|', {})".format(
        ", ".join(f"coalesce({text}, '')" for text in field_types)
    )
    all_plain = _matches(
        concatenated,
        r"\|".join(f"(?:{field_type.plain})?+" for field_type in field_types.values()),
    )
    type_checks = (
        f"exists(array({', '.join(text for text in field_types if field_types[text] == field_type)}),"
        f" text -> {field_type.unreadable(trimmed('text'))})"
        for field_type in dict.fromkeys(field_types.values())
    )
    return f"(NOT {all_plain} AND ({' OR '.join(type_checks)}))"


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def null_if_negative(number: str) -> str:
    """Replace negative numbers, which are sentinels for missing values, with null."""
    return f"IF({number} >= 0, {number}, NULL)"


def utc_offset(text: str) -> str:
    """Extract the UTC offset from a valid timestamp string (-130 for -01:30), or null if absent."""
    return (
        f"CASE WHEN endswith({text}, 'Z') THEN 0 WHEN substr({text}, -6, 1) IN ('+', '-')"
        f" THEN try_cast(replace(substr({text}, -6), ':') AS int) END"
    )


def _nested_braces_pattern(depth: int) -> str:
    nested = f"|{_nested_braces_pattern(depth - 1)}" if depth > 1 else ""
    return rf'\{{(?:[^"{{}}]++|{_JSON_STRING}{nested})*+\}}'


def _has_enclosing_braces(text: str) -> str:
    """Check whether one matching pair of braces encloses the whole text, regardless of nesting depth."""
    has_outer_braces = _matches(
        text, rf'{_JSON_SPACE}\{{(?:(?:[^"}}]++|{_JSON_STRING})*+\}})++{_JSON_SPACE}'
    )
    braces = f"""split(substr(regexp_replace({text}, r'[^"{{}}]++|{_JSON_STRING}', ''), 2), '')"""
    # The depth becomes null, and stays null, if any brace follows the outermost closing brace.
    update_depth = (
        "(depth, brace) -> IF(depth > 0, depth + IF(brace = '{', 1, -1), NULL)"
    )
    return f"({has_outer_braces} AND aggregate({braces}, 1, {update_depth}) <=> 0)"


def parse_json_object(text: str, schema: str) -> str:
    """Parse JSON text into the struct or map described by the ``schema`` literal.

    Text that is not exactly one JSON object yields no values. Spark stops parsing at the end of
    the first object, so text with a closing brace before its end is first checked for balanced braces:
    with a single regex for shallow nesting, and otherwise by tracking the depth.
    """
    # Slicing binary is a plain copy, whereas slicing a string first scans all its characters.
    prefix = f"string(substr(binary({text}), 1, octet_length({text}) - 1))"
    has_one_closing_brace = f"(endswith({text}, '}}') AND NOT contains({prefix}, '}}'))"
    is_shallow_object = _matches(
        text, f"{_JSON_SPACE}{_nested_braces_pattern(depth=8)}{_JSON_SPACE}"
    )
    is_single_object = f"{has_one_closing_brace} OR {is_shallow_object} OR {_has_enclosing_braces(text)}"
    options = f"map('allowSingleQuotes', 'false', 'maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"
    return f"from_json(IF({is_single_object}, {text}, NULL), {schema}, {options})"
