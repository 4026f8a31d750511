"""Synthetic fleet data covering boundary values, ties, duplicates and malformed records."""

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

from spindlewatch import schemas
from tests.support import CSV_HEADER, timestamp_at, write_fleet_tables

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    "L1",
    "L1",
    "l1",
    " L1",
    "",
    None,
    "Prüfteil 7",
    'say "7", twice',
    "Ｌ",
    "\U0001f527",
]
PROBABILITIES = [0.0, 0.1, 0.1, 0.3, 0.5, 0.5001, 0.625, 0.7, 0.7001, 0.705, 1.0]


def write_edge_case_fleet(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    readings = [_random_reading(rng, udi) for udi in range(-3, 400)]
    log_rows = [_random_log_row(rng) for _ in range(500)]
    return write_fleet_tables(
        output_dir,
        sensor_readings=_with_duplicates(rng, readings),
        prediction_log=_with_duplicates(rng, log_rows),
        reading_files=_random_export_files(rng),
        telemetry_messages=_with_duplicates(rng, _random_deliveries(rng, log_rows)),
        log_inserts=_with_duplicates(rng, _random_inserts(rng)),
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _biased_choice(rng: random.Random, common_values: list, rare_values: list):
    return rng.choice(rare_values if rng.random() < 0.06 else common_values)


def _random_timestamp(rng: random.Random):
    """Return a timestamp near midnight, with microsecond jitter, to exercise ties and window boundaries."""
    day = rng.choice([0, 1, 1, 2, 9, 18])
    step = rng.randrange(-9, 9)
    return timestamp_at(day * 86400 + step * 600) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_sensors(rng: random.Random, temp_offset: float) -> list:
    return [
        _biased_choice(
            rng,
            [temp_offset + 24.95, temp_offset + 26.855, temp_offset + 29.35],
            [*MISSING_VALUES, temp_offset - 273.15],
        ),
        _biased_choice(
            rng,
            [temp_offset + 35.45, temp_offset + 32.9, temp_offset + 37.305],
            [*MISSING_VALUES, temp_offset],
        ),
        _biased_choice(rng, [1500, 1650, 2500, 2501, 2800], [None, 0, 65535]),
        _biased_choice(
            rng, [40.0, 55.05, 55.054, 60.0, 60.1], [*MISSING_VALUES, -999.9]
        ),
        _biased_choice(rng, [0, 10, 10, 199, 200, 201, 230], [None, None, None, -1]),
    ]


def _random_label(rng: random.Random):
    return _biased_choice(rng, [0, 0, 0, 1], [None, -1, 2])


def _random_machine_id(rng: random.Random):
    return _biased_choice(rng, [1, 1, 1, 2, 3], [None, None, -4])


def _random_reading(rng: random.Random, udi: int) -> dict:
    grade = _biased_choice(rng, ["L", "M", "H"], ["l", "", None])
    row = [
        udi,
        rng.choice(EDGE_CASE_STRINGS),
        grade,
        *_random_sensors(rng, 273.15),
        _random_label(rng),
    ]
    row += [
        _biased_choice(rng, [_random_timestamp(rng)], [None]),
        _random_machine_id(rng),
    ]
    return dict(zip(schemas.READING_SCHEMA.names, row))


def _random_log_row(rng: random.Random) -> dict:
    row = [
        _random_timestamp(rng),
        _random_machine_id(rng),
        rng.choice(EDGE_CASE_STRINGS),
        rng.choice(["L", "M", "", None]),
    ]
    row += [
        *_random_sensors(rng, 0.0),
        _random_label(rng),
        _biased_choice(rng, PROBABILITIES, MISSING_VALUES),
        _random_label(rng),
    ]
    return dict(zip(schemas.LOG_SCHEMA.names, row))


def _random_export_files(rng: random.Random) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        minimally_quoted = quoted if '"' in text or "," in text else text
        return _biased_choice(
            rng,
            [minimally_quoted, quoted],
            [minimally_quoted, f" {text} ", "1.5e2", "12d", '"4,2"', 'a"b'],
        )

    contents = [
        "",
        "\ufeff",
        "\n" + CSV_HEADER,
        CSV_HEADER,
        CSV_HEADER + ",UDI\n1,a,L,1,2,3,4,5,0,1",
        "udi\n1",
    ]
    for _ in range(8):
        columns = rng.sample([*schemas.CSV_HEADERS, "note"], 10)
        lines = [
            ",".join(f'"{schemas.CSV_HEADERS.get(name, name)}"' for name in columns)
        ]
        for _ in range(40):
            row = _random_reading(rng, rng.randrange(350, 480))
            line = ",".join(format_field(row.get(name)) for name in columns)
            edge_case_lines = ["", " ", lines[0], lines[-1], line + ",", line[:9]]
            lines.append(_biased_choice(rng, [line], edge_case_lines))
        line_ending = rng.choice(["\n", "\r\n"])
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        contents.append(bom + line_ending.join(lines) + rng.choice(["", line_ending]))
    return [
        dict(
            file_id=n - 2,
            file_name="x.csv",
            landed_at=timestamp_at(rng.randrange(3)),
            content=text,
        )
        for n, text in enumerate([*contents, contents[-1], ""])
    ]


def _random_timestamp_string(rng: random.Random, timestamp) -> str | None:
    zones = [timezone(timedelta(minutes=minutes)) for minutes in (0, 330, -480)]
    valid = [timestamp.astimezone(zone).isoformat() for zone in zones]
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-03-03 00:00:00Z",
        "2025-03-03T00:00:00",
        "",
        None,
    ]
    return _biased_choice(rng, [*valid, valid[0].replace("+00:00", "Z")], invalid)


def _random_deliveries(rng: random.Random, log_rows: list[dict]) -> list[dict]:
    payloads = []
    for row in rng.choices(log_rows, k=300) + [
        _random_log_row(rng) for _ in range(300)
    ]:
        message = {
            k: _biased_choice(rng, [v], [v, v, 7.9, "7", True, {"a": [v]}])
            for k, v in row.items()
        }
        message["timestamp_utc"] = _random_timestamp_string(rng, row["timestamp_utc"])
        text = json.dumps(dict(list(message.items())[: rng.choice([10, 12])]))
        malformed = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            text + "}",
            text + "," + text,
        ]
        payloads.append(
            _biased_choice(
                rng, [text, f" {text}\n"], [*malformed, text.replace('"', "'")]
            )
        )
    return [
        {
            "message_id": 2**60 + n,
            "published_at": _random_timestamp(rng),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def _random_inserts(rng: random.Random) -> list[dict]:
    rows = []
    for write_id in range(60):
        for attempt in rng.sample([1, 2, 3], rng.randint(1, 3)):
            for row_no in range(1, rng.randint(2, 4)):
                row = _random_log_row(rng) | {
                    "write_id": write_id,
                    "attempt": attempt,
                    "row_no": row_no,
                }
                row["timestamp_utc"] = _random_timestamp_string(
                    rng, row["timestamp_utc"]
                )
                row["rotational_speed_rpm"] = _biased_choice(
                    rng, [1551.0, 1551.7], [*MISSING_VALUES, 1e19]
                )
                row["tool_wear_min"] = rng.choice([-0.9, 200.5, None])
                row["ml_failure_probability"] = rng.choice(
                    [0.50004, 0.12345, 0.00005, None]
                )
                rows.append(row)
    return rows
