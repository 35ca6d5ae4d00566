"""Parsing optimisations must not change the parsed values."""

from lanewise.functions.parsing import TIME, parse_json_object
from tests.builders import make_df, collect_sorted


def assert_parsed_values(spark, parse_expr: str, expected: dict) -> None:
    df = make_df(spark, list(enumerate(expected)), "n int, text string")
    assert collect_sorted(df, "n", parse_expr) == list(enumerate(expected.values()))


def test_closing_brace_check_handles_multibyte_characters(spark):
    parse_expr = parse_json_object("text", "'a string'") + "['a']"
    assert "substring_index" not in parse_expr
    # Synthetic payloads, deliberately malformed.
    malformed = dict.fromkeys(['{"a":"é€"}}', '{"a":"x"}€', '{"a":"x"}€}', "}", ""])
    assert_parsed_values(
        spark, parse_expr, {'{"a":"é€"}': "é€", '{"a":"}"}': "}", **malformed}
    )


def test_timestamp_parsing_keeps_fractional_seconds_and_drops_offset(spark):
    expected = {
        "2025-01-06 08:00+01:00": "2025-01-06 08:00:00",
        "2025-01-06 08:00:01+01:00": "2025-01-06 08:00:01",
        "2025-01-06 08:00:01.5Z": "2025-01-06 08:00:01.5",
    }
    assert_parsed_values(spark, f"string({TIME.read('text')})", expected)
