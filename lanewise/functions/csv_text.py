"""SQL expressions for splitting CSV text into records and values.

Each row needs a ``delimiter`` column and its regex-escaped form, added by ``ESCAPED_DELIMITER``.
A double quote opens a quoted value only at the start of a field; elsewhere it is a literal character.
An unterminated quoted value extends to the end of the text. Empty lines are skipped. All
patterns are possessive, so they run in linear time without growing the stack.
"""

from lanewise.functions.expressions import literal

ESCAPED_DELIMITER = (
    r"IF(delimiter RLIKE r'\p{Punct}', concat('\\', delimiter), delimiter) AS escaped"
)

# In these patterns, D is a placeholder for the delimiter.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"?+'
_RECORD_PART = rf'(?:[^"\r\n]++|(?<=[^D\r\n])"|{_QUOTED})'
_NON_EMPTY_FIELD = rf"(?:{_QUOTED}|[^D\r\n])[^D\r\n]*+"
_SIMPLE_FIELD = '(?:"[^"]*+"|[^"D]*+)'


def _build_pattern(template: str) -> str:
    return f"concat_ws(escaped, {', '.join(map(literal, template.split('D')))})"


def records(text: str) -> str:
    """Split CSV text into raw records, preserving quotes."""
    return f"regexp_extract_all({text}, {_build_pattern(f'{_RECORD_PART}++')}, 0)"


def first_record(text: str) -> str:
    """Extract the first record, or an empty string if the text starts with an empty line."""
    return f"regexp_extract({text}, {_build_pattern(f'{_RECORD_PART}*+')}, 0)"


def values(record: str) -> str:
    """Split a record into unquoted, untrimmed values.

    Most records have no quotes, or only quote whole values, and take a fast path with no per-field processing.
    """

    def extract_fields(pattern: str) -> str:
        return f"regexp_extract_all(concat(delimiter, {record}), {_build_pattern(pattern)}, 1)"

    simple_pattern = _build_pattern(rf"\A{_SIMPLE_FIELD}(?:D{_SIMPLE_FIELD})*+\z")
    unquoted = extract_fields('D"?+((?<=")[^"]*+|[^D]*+)')
    raw_fields = extract_fields(f"D((?:{_QUOTED})?+[^D]*+)")
    content_pattern = literal(f'"({_INSIDE_QUOTES})')
    quoted_prefix_pattern = literal(rf"\A{_QUOTED}")
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, escaped)
             WHEN regexp_like({record}, {simple_pattern}) THEN {unquoted}
             ELSE transform({raw_fields}, field -> IF(
                 startswith(field, '"'),
                 concat(replace(regexp_extract(field, {content_pattern}), '""', '"'), regexp_replace(field, {quoted_prefix_pattern}, '')),
                 field
             )) END
    """


def widths(text: str) -> str:
    """Count the fields in each record after masking every non-empty field with one quote character."""
    masked_text = f"""regexp_replace({text}, {_build_pattern(_NON_EMPTY_FIELD)}, '"')"""
    lines = rf"array_remove(split({masked_text}, '[\r\n]+'), '')"
    return f"""transform({lines}, line -> length(replace(line, '"')) + 1)"""
