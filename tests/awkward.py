"""A small edge-case dataset. All values, including the malformed text, are synthetic."""

import csv
import hashlib
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import HOUR, batch, make_reading, records, site, utc, write_tables

# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
SITES = ["A", "a", "B", "Ré/%'", "～", "\U0001f697"]
# At least two days around each DST transition (autumn and spring) and the year boundary.
TIME_RANGES = [
    (datetime(2024, 10, 26), 48),
    (datetime(2024, 12, 30), 72),
    (datetime(2025, 3, 29), 96),
]

EDGE_CASE_VALUES = {
    "site_id": ["", "  ", " A ", "\tA", None],
    "site_index": ["", "01", None],
    "lane": ["", "null", "Lane1"],
    "vehicle_category": ["", "anyvehicle", " anyVehicle "],
    "period_start": [
        "",
        "2025-02-30 01:00",
        "2025-01-01",
        "2025-01-01 24:00",
        "1969-12-31 23:00",
    ],
    "period_end": [
        "",
        "2025-01-01T01:00:00.25Z",
        "2024-02-29 00:00-15:59",
        "2025-01-01 01:00+16:00",
    ],
    "flow_raw": [
        "",
        "-1",
        "-0.5",
        "0",
        "71,5",
        "1e3",
        "+.5",
        "7.",
        "999999999999.999999",
        "1e12",
    ],
    "speed_raw": ["", "-1", "0", "n.v.t.", "80.0000005", " 12 ", "٨٠", "NaN", "1|2"],
    "weighted_speed_raw": ["", "-1", "-99", "55.5"],
    "speed_obs": ["", "0", "-1", "-3", "0.000001"],
    "flow_obs": ["0", "-2"],
    "flow_minutes": ["", "61", "12"],
    "flow_error": ["1", "2", "+1", "0.0", "32768", "-32768", "001"],
    "speed_error": ["1", "2", "x"],
    "exclusion": ["i", "v", "cat", "i,v", "i, v", "iv", ",", "I"],
    "deviation": ['road "works"\nnearby', "0"],
    "direction": ["oost", " oost", ""],
    "speed_spread": ["0", "4.5", "-1", "?"],
    "reference_type": ["werkdag"],
    "reference_flow": ["0", "120", "-1", "?"],
    "reference_speed": ["90"],
}

MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '"text"',
    "{",
    "{}",
    '[{"id_meetlocatie":"A"}]',
    "{'id_meetlocatie':'A'}",
]
MALFORMED_PAYLOADS += [
    '{"id_meetlocatie":"A"',
    '{"id_meetlocatie":"A"} x',
    ' {"ID_MEETLOCATIE":"A","":"1"}\n',
]
MALFORMED_PAYLOADS += [
    '{"id_meetlocatie":"A"}{"id_meetlocatie":"B"}',
    '{"id_meetlocatie":"A"} x}',
    '{"x":"\\"}{"}',
]


def write_dataset(folder: Path) -> str:
    rng = random.Random(7)
    ledger = _ledger()
    payloads_by_batch = {
        entry["batch_id"]: [] for entry in ledger if entry["batch_id"] != "empty"
    }
    payloads_by_batch["unlisted"] = []
    for payload in _payloads(rng):
        payloads_by_batch[
            rng.choice([*payloads_by_batch, *["b1", "b2", "b3", "b4"] * 8])
        ].append(payload)
    payloads_by_batch["junk"] = MALFORMED_PAYLOADS[:5]
    raw_records = [
        row
        for batch_id, payloads in payloads_by_batch.items()
        for row in records(batch_id, payloads)
    ]
    files, file_batches, partial_records = _files()
    return write_tables(
        folder,
        ingestion_batches=[*ledger, batch("junk", "2025-03-20"), *file_batches],
        raw_records=raw_records + partial_records,
        export_files=files,
        export_requests=_requests(),
        site_versions=_register(),
        site_positions=_positions(),
        corridor_hours=_corridor_hours(rng),
    )


def _ledger() -> list[dict]:
    autumn_period = {
        "period_from": utc("2024-10-27 00:30"),
        "period_to": utc("2024-12-31 23:00"),
    }
    return [
        batch("b1", "2024-11-05", request_id="r1", rows_read=3, **autumn_period),
        batch("b2", "2025-01-01", request_id="r1", export_name="Weekly"),
        batch("b3", "2025-01-01", request_id="r2", period_to=utc("2025-03-30 01:00")),
        batch("b4", "2024-10-30", request_id="r2", updated_at=utc("2025-04-02")),
        batch("b5", "2025-03-01"),
        batch(
            "test",
            "2025-01-20",
            request_id="r3",
            file_name="intensiteit_snelheid_test.csv",
        ),
        batch("empty", "2024-12-01", rows_read=0, rows_loaded=0),
        batch("capital", "2025-04-01", status="Loaded"),
        batch("failed", "2025-04-01", status="failed", error_message="made-up failure"),
    ]


def _payloads(rng: random.Random) -> list:
    def make_fuzzed_reading(start: datetime, minutes: int = 60, **values) -> dict:
        edge_cases = {
            name: rng.choice(options)
            for name, options in EDGE_CASE_VALUES.items()
            if rng.random() < 0.02
        }
        return make_reading(start, minutes, **{**values, **edge_cases})

    def generate_traffic(start: datetime) -> dict:
        is_stuck = start.hour in (22, 23, 0, 1)
        is_congested = start.hour in (23, 0, 8)
        return {
            "flow_raw": 40 if is_stuck else rng.choice([0, 900, *range(90, 130)]),
            "speed_raw": rng.randint(20, 60) if is_congested else rng.randint(90, 100),
            "speed_obs": rng.randint(1, 60),
            "flow_error": int(start.hour in (3, 4, 5) and start.day % 2 == 0),
        }

    starts = [
        range_start + n * HOUR
        for range_start, n_hours in TIME_RANGES
        for n in range(n_hours)
    ]
    channels = [{"site_id": site_id} for site_id in SITES] + [
        {"site_index": 2, "lane": None},
        {"site_index": 3, "lane": "lane2", "speed_spread": 3},
        {"site_index": 4, "vehicle_category": "long", "reference_type": "werkdag"},
    ]
    payloads = [
        make_fuzzed_reading(start, **channel, **generate_traffic(start))
        for channel in channels
        for start in starts
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2]))
    ]
    steady_starts = [datetime(2025, 1, 20) + n * HOUR for n in range(20 * 24)]
    payloads += [
        make_reading(start, site_id="steady", **generate_traffic(start))
        for start in steady_starts * 2
    ]
    for start in rng.sample(starts, 25):
        payloads += [
            make_fuzzed_reading(start + n * HOUR / 4, 15, **generate_traffic(start))
            for n in range(4)
        ]
        payloads += [
            make_fuzzed_reading(start + timedelta(minutes=30.5), minutes)
            for minutes in (60, 15, 0, -60)
        ]
    payloads += [
        make_reading(
            site_id=f"clock{n}",
            period_start=f"{day} {start}",
            period_end=f"{day} {end}",
        )
        for n in range(2)
        for day in ("2024-10-27", "2025-03-30")
        for start in (
            "01:00",
            "02:00",
            "02:30",
            "02:00+01:00",
            "02:00:00+02:00",
            "00:00-00:30",
        )
        for end in ("02:00", "02:15", "03:00", "01:00Z")
    ]
    hot_key_payloads = [
        make_reading(datetime(2024, 12, 31, 12), flow_raw=n % 3)
        for n in range(len(payloads) // 2)
    ]
    return payloads + hot_key_payloads + MALFORMED_PAYLOADS * 2


def csv_bytes(
    payloads: list[dict], delimiter: str = ",", line_end: str = "\n"
) -> bytes:
    lines = []
    for values in [payloads[0].keys(), *(payload.values() for payload in payloads)]:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(values)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines).encode()


def _files() -> tuple[list[dict], list[dict], list[dict]]:
    readings = [
        make_reading(
            datetime(2024, 12, 31) + n * HOUR,
            flow_raw=500 + n,
            deviation='a,"b";\r\nc é',
        )
        for n in range(6)
    ]
    valid_csv = csv_bytes(readings)
    contents = {
        "plain.csv": (valid_csv, None),
        "plain.csv/copy é.csv": (valid_csv, ","),
        "../_hidden:[1].gz": (
            b"\xef\xbb\xbf" + csv_bytes(readings[:3], ";", "\r\n"),
            ";",
        ),
        "old mac/": (csv_bytes(readings[3:], "§", "\r"), "§"),
        "wrong delimiter": (b"a;b\tc;d\n1;2\n", None),
        "shapes": (b'a,b,a,,A\n1\n\n \n1,2,3\n"",,,"x\ny",5', None),
        "long value": (b"a\n" + b"x" * 140_000 + b"\n", "\t"),
        "cut off": (b'a,b\n1,"two\nlin', None),
        "too many": (b"a,b\n1,2\n\n1\n1,2,\n1,2,3\n", None),
        "header only": (b"a,b\n\n", None),
        "blank first line": (b"\na,b\n1,2\n", None),
        "mark only": (b"\xef\xbb\xbf", None),
        "zero bytes": (b"", None),
        "latin": ("a\né\n".encode("latin-1"), None),
        **{
            f"delimiter {n}": (valid_csv, delimiter)
            for n, delimiter in enumerate(["", '"', "\n", ",,"])
        },
        **dict.fromkeys(
            ["short", "skip", "conflict", "unsummed", "resume", "gaps", "ahead"],
            (valid_csv, None),
        ),
        "fails again": (b"a\n", None),
    }
    files = [
        {
            "object_key": key,
            "request_id": [None, "r1", "r4", "unknown"][n % 4],
            "field_delimiter": delimiter,
            "size_bytes": 1 if key == "short" else [len(content), None][n % 2],
            "uploaded_at": utc("2025-04-10") + n // 3 * HOUR,
            "content": content,
        }
        for n, (key, (content, delimiter)) in enumerate(contents.items())
    ]

    def make_ledger_entry(key: str, status: str, **changes) -> dict:
        checksum = hashlib.sha256(contents[key][0]).hexdigest()
        return batch(
            key,
            object_key=key,
            status=status,
            **{"checksum_sha256": checksum, **changes},
        )

    ledger = [
        make_ledger_entry("skip", "loaded", rows_loaded=6),
        make_ledger_entry("conflict", "loading", checksum_sha256="0" * 64),
        make_ledger_entry("unsummed", "loaded", checksum_sha256=None),
        make_ledger_entry("resume", "failed", error_message="made-up failure"),
        make_ledger_entry("gaps", "loading"),
        make_ledger_entry("ahead", "cancelled"),
        make_ledger_entry("fails again", "registered"),
    ]
    raw_records = records(
        "resume", [readings[0], make_reading(flow_raw=" 1 ")]
    ) + records("ahead", readings + readings)
    return files, ledger, raw_records + records("gaps", readings[:2], first_row=3)


def _requests() -> list[dict]:
    def make_request(
        request_id: str, period_from: str | None, period_to: str, site_ids: list | None
    ) -> dict:
        period = {
            "period_from": period_from and utc(period_from),
            "period_to": utc(period_to),
        }
        return {"request_id": request_id, "site_ids": site_ids, **period}

    return [
        make_request(
            "r1",
            "2024-10-25 22:00",
            "2024-10-27 22:59",
            ["A", "A", None, "a", "nowhere"],
        )
        | {
            "export_name": "ordered",
            "aggregation_period": "kwartier",
            "completeness_included": True,
        },
        make_request("r2", "2024-12-31 23:00", "2025-03-30 22:00", SITES),
        make_request("r3", "2024-01-01", "2026-01-01", ["B"]),
        make_request("r4", None, "2025-01-01", ["A"]),
        make_request("r5", "2025-01-01 10:00", "2025-01-01 09:00", ["A"]),
        make_request("r6", "2025-01-01", "2025-01-01", []),
        make_request("r7", "2025-01-01", "2025-01-01", None),
    ]


def _register() -> list[dict]:
    successor_chain = [
        site(
            f"old{n:02}",
            successor_id=f"old{n + 1:02}" if n < 20 else "A",
            latitude=52.1 + n * 0.0008,
        )
        for n in range(21)
    ]
    return [
        *successor_chain,
        *[site("A", 1, road_number="W9", site_name="first")] * 2,
        site("A", 3, valid_from=date(2025, 3, 30), direction=None),
        site(
            "A", 7, valid_from=date(2024, 12, 31), site_name="current", location_code=2
        ),
        site(
            "a",
            1,
            valid_from=date(2025, 1, 1),
            latitude=52.0005,
            successor_id="A",
            location_code=1,
        ),
        site("B", 2, valid_from=date(1960, 1, 1), longitude=5.02, successor_id="gone"),
        site("～", successor_id="\U0001f697", latitude=54.0, longitude=8.0),
        site("\U0001f697", successor_id="～", latitude=54.0, longitude=8.0),
        site("into loop", successor_id="～", latitude=math.nan),
        site("self", successor_id="self", longitude=None),
        site("swapped", latitude=5.0, longitude=52.0, successor_id=""),
        site("scaled", latitude=520.0, longitude=math.inf),
    ]


def _positions() -> list[tuple]:
    return [
        *[("A", 1, None, 1, 0)] * 2,
        ("a", 1, None, 1, 3_000),
        ("a", 2, date(2025, 3, 30), 1, -500),
        ("a", 3, date(2030, 1, 1), 2, 0),
        ("B", 5, date(2024, 12, 31), 1, 3_000),
        ("B", 4, date(2025, 3, 1), 2, 3_000),
        ("K1", 1, None, 1, 6_000),
        ("K2", 1, None, 1, 9_001),
        ("K3", 1, None, 1, 9_500),
        ("K3", 2, date(2025, 3, 31), 1, None),
    ]


def _corridor_hours(rng: random.Random) -> list[tuple]:
    return [
        row
        for site_id in ("A", "K1", "K2", "K3", "nowhere")
        for site_index, lane in (("1", "lane1"), ("2", None))
        for range_start, n_hours in TIME_RANGES
        for n in range(n_hours)
        for flow, speed in [
            (
                rng.choice([None, -1, 0, *range(90, 99)]),
                rng.choice([None, -1, 0, 30, *[99] * 9]),
            )
        ]
        for row in [(site_id, site_index, range_start + n * HOUR, lane, flow, speed)]
        * rng.choice([0, 1, 1, 2])
    ]
