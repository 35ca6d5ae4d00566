"""Tests for listing and reading CSV exports. All malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyarrow import fs

from lanewise.sources import csv_exports, landing
from lanewise.sources.file_tasks import Store
from lanewise.sources.schemas import UPLOADS
from lanewise.sources.stores import s3_options, to_store_uri
from tests.builders import make_df, collect_sorted, utc


def reference_parse_csv(text: str, delimiter: str) -> list[dict] | None:
    """Parse the CSV text in a single pass. Return None if it has no data rows or a row has too many fields."""
    reader = csv.DictReader(
        io.StringIO(text.removeprefix("\N{BOM}"), newline=""), delimiter=delimiter
    )
    rows = list(reader)
    return None if not rows or any(None in row for row in rows) else rows


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 30, 10_000])
def test_records_are_independent_of_split_boundaries(
    spark, setting, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    expected, uploads = [], []
    for file_index in range(80):
        delimiter = rng.choice([",", "§", " "])
        fragments = [
            '"',
            '"',
            '""',
            "\n",
            "\r",
            "\r\n",
            delimiter,
            f'{delimiter}"',
            "a",
            "é",
            "\N{BOM}",
        ]
        header = rng.choice(["", "\N{BOM}"]) + delimiter.join(
            ['"a\nb"', "c", "d", "c", "e"]
        )
        text = header + "\n" + "".join(rng.choices(fragments, k=40))
        (tmp_path / f"{file_index:02}").write_bytes(text.encode())
        uploads.append({"object_key": f"{file_index:02}", "field_delimiter": delimiter})
        rows = reference_parse_csv(text, delimiter) or []
        expected += [
            (f"{file_index:02}", n, list(row), list(row.values()))
            for n, row in enumerate(rows, 2)
        ]

    setting(csv_exports.BLOCK_SETTING, block_bytes)
    files_df = landing.list_landed_files(
        spark, tmp_path, make_df(spark, uploads, UPLOADS)
    )
    assert len(expected) > 200
    assert (
        collect_sorted(csv_exports.read_records(csv_exports.scan_spans(files_df)))
        == expected
    )


def test_detects_malformed_records_in_middle_of_large_file(spark, setting, tmp_path):
    body = b'1,"two\nlines"\n' * 500
    (tmp_path / "wide").write_bytes(b"a,b\n" + body + b"1\n1,2,3\n" + body)
    (tmp_path / "latin").write_bytes(b"a,b\n" + body + b"\xe9\n" + body)
    setting(csv_exports.BLOCK_SETTING, 1_000)
    spans_df = csv_exports.scan_spans(landing.list_landed_files(spark, tmp_path))

    assert spans_df.selectExpr("max(end - start)").first()[0] < 1_100
    assert collect_sorted(
        csv_exports.file_shapes(spans_df),
        "verdict",
        "n_records",
        "n_short",
        "first_bad_row",
    ) == [
        ("bad_encoding", None, None, None),
        ("too_many_values", 1002, 1, 503),
    ]


def test_payload_supports_json_and_map_formats(spark, tmp_path):
    (tmp_path / "export.csv").write_text('a;b;c\n 01 ;""\n')
    files_df = landing.list_landed_files(spark, tmp_path, delimiter=";")
    records_df = csv_exports.read_records(csv_exports.scan_spans(files_df))
    assert (
        csv_exports.with_payload(records_df).first().payload
        == '{"a":" 01 ","b":"","c":null}'
    )
    assert csv_exports.with_payload(records_df, as_json=False).first().payload == {
        "a": " 01 ",
        "b": "",
        "c": None,
    }


def test_lists_all_files_in_wide_directory_tree(spark, tmp_path):
    names = ["_top", ".dot", *(f"2025/{n} %20é/deep/er/a:[{n}].gz" for n in range(300))]
    landing_dir = tmp_path / "lán ding%41"
    for name in names:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).touch()
    assert collect_sorted(
        landing.list_landed_files(spark, landing_dir), "object_key", "n_bytes"
    ) == [(name, 0) for name in sorted(names)]


def test_missing_file_from_upload_notification_is_incomplete(spark, tmp_path):
    notifications_df = make_df(
        spark, [{"object_key": "gone.csv", "uploaded_at": utc("2025-01-01")}], UPLOADS
    )
    fingerprints_df = landing.fingerprint(
        landing.files_from_notifications(notifications_df, tmp_path)
    )
    assert collect_sorted(fingerprints_df, "checksum_sha256", "complete") == [
        (None, False)
    ]


def test_supports_arbitrary_delimiter_characters(spark, tmp_path):
    delimiters = [*"|.^]-\\&$[D1d\t", "\N{AUTOMOBILE}"]
    for file_index, delimiter in enumerate(delimiters):
        (tmp_path / str(file_index)).write_text(
            'a,b\nx,\n"y,",z"\n'.replace(",", delimiter)
        )
    uploads = [
        {"object_key": str(file_index), "field_delimiter": delimiter}
        for file_index, delimiter in enumerate(delimiters)
    ]
    spans_df = csv_exports.scan_spans(
        landing.list_landed_files(spark, tmp_path, make_df(spark, uploads, UPLOADS))
    )
    assert collect_sorted(
        csv_exports.read_records(spans_df), "int(object_key)", "cells"
    ) == [
        (file_index, cells)
        for file_index, delimiter in enumerate(delimiters)
        for cells in (["x", ""], [f"y{delimiter}", 'z"'])
    ]


def test_early_unclosed_quote_yields_bounded_spans_and_full_value(
    spark, setting, tmp_path
):
    unclosed_value = "x\n" + "3,4\n" * 5_000
    (tmp_path / "open").write_text(f'a,b\n1,2\n1,"{unclosed_value}')
    setting(csv_exports.BLOCK_SETTING, 1_000)
    spans_df = csv_exports.scan_spans(landing.list_landed_files(spark, tmp_path))
    assert spans_df.selectExpr("max(end - start)").first()[0] < 1_100
    assert collect_sorted(
        csv_exports.read_records(spans_df), "source_row_number", "cells"
    ) == [(2, ["1", "2"]), (3, ["1", unclosed_value])]


def test_deleted_file_and_oversized_records_do_not_block_other_files(
    spark, setting, tmp_path, monkeypatch
):
    contents = {
        "good": "a\n1\n",
        "gone": "a\n" * 900,
        "line": "a\n" + "x" * 900,
        "quote": 'a\n"' + "x\n" * 900,
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    setting(csv_exports.BLOCK_SETTING, 100)
    monkeypatch.setattr("lanewise.sources.file_tasks.MAX_RECORD_BYTES", 500)
    files_df = landing.list_landed_files(spark, tmp_path)
    (tmp_path / "gone").unlink()
    spans_df = csv_exports.scan_spans(files_df)
    assert collect_sorted(
        csv_exports.file_shapes(spans_df), "object_key", "verdict"
    ) == [
        ("gone", "unreadable"),
        ("good", "ok"),
        ("line", "record_too_long"),
        ("quote", "record_too_long"),
    ]
    assert collect_sorted(csv_exports.read_records(spans_df), "cells") == [(["1"],)]


def test_partition_count_scales_with_input_size(spark, setting, tmp_path, monkeypatch):
    (tmp_path / "large").write_text("a\n" * 3_000)
    setting(csv_exports.BLOCK_SETTING, 100)
    monkeypatch.setattr("lanewise.session.BYTES_PER_TASK", 20)
    records_df = csv_exports.read_records(
        csv_exports.scan_spans(landing.list_landed_files(spark, tmp_path))
    )
    assert records_df.rdd.getNumPartitions() == 300


def test_object_store_uses_session_endpoint_and_credentials(spark, setting):
    # The endpoint and credentials are fake, and no network requests are made.
    s3_config = {
        "endpoint": "store.invalid:9000",
        "endpoint.region": "eu-west-1",
        "access.key": "a",
        "secret.key": "s",
    }
    for name, value in s3_config.items():
        setting(f"fs.s3a.{name}", value)
    store = Store(to_store_uri(spark, "s3a://landing/week 1%/"), s3_options(spark))
    assert store.root == "landing/week 1%"
    assert store.system == fs.S3FileSystem(
        endpoint_override=s3_config["endpoint"],
        region="eu-west-1",
        access_key="a",
        secret_key="s",
    )
