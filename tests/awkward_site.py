"""Generate a small synthetic dataset with many edge cases. Malformed strings are intentional."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import timestamp_at, make_message, make_wide_payload, write_dataset

SENSOR_IDS = ["a", "a", "a", "A", " a", "", "é", "é", "～", "\U0001f321"]
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -40.0,
    80.0,
    80.1,
    -127.0,
    999.9,
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2036, 2, 7, 6, 28, 16),
]

TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2026-03-08 02:30:00",
    "2026-03-08 2:30:00",
    "2026-03-08 24:00:00",
    "2026-03-08 23:59:60",
    "2026-02-30 00:00:00",
    " 2026-03-08 02:30:00",
    "2026-03-08 02:30:00\n",
    "2026-03-08 02:30:00.5",
    "2026-03-08 02:30:00.1234567",
    "2026-03-08T02:30:00",
    "2026-03-08T02:30:00Z",
    "2026-02-30T02:30:00Z",
    "2026-03-08T02:30:00+01:00",
    "08/03/2026 02:30:00",
    "31/02/2026 02:30:00",
    "1772937000",
    "1500-01-01 00:00:00",
    "9999-12-30 12:00:00",
]

EDGE_CASE_PAYLOADS = [
    "",
    " \t",
    "null",
    "17",
    '"ping"',
    "what?",
    "{}",
    "[]",
    "[1, 2]",
    make_wide_payload()[:-1],
    f"[{make_wide_payload('in-array')}, {make_wide_payload('in-array', temperature='21.5')}, {{}}]",
    f"[{make_wide_payload('beside-null')}, null]",
    '{"temperature": "warm"}',
    '{"Sensor_ID": "a", "event_time": "2026-03-08 00:00:00"}',
    '{"extra": 1, "extra": 2, "nested": {"twice": 1, "twice": 2}, "quote\\"d": "\\\\", "list": [], "flag": false}',
    make_wide_payload(None),
    make_wide_payload(4711),
    make_wide_payload(temperature="NaN", humidity="-Infinity"),
    make_wide_payload(temperature="Infinity", humidity={"raw": 3}),
    make_wide_payload(temperature=7, humidity=True),
    make_wide_payload(event_time=1772937000),
    make_wide_payload(diagnostics='"\\' * 20_000),
    *[make_wide_payload(event_time=text) for text in TIMESTAMP_STRINGS],
    *[
        json.dumps(
            {
                "timestamp": text,
                "device_id": "d",
                "floor": "cellar",
                "type": metric,
                "value": 7,
                "unit": "°F",
            }
        )
        for text in TIMESTAMP_STRINGS[10:16]
        for metric in ("temperature", "humidity", "co2")
    ],
]

FILE_NAMES = [
    "feed__1773100000000.json",
    "feed__1773360000000.json",
    "feed__1773359999999.JSON",
    "feed__17733599999990.json.tmp",
    "_underscore.json",
    ".dot.json",
    "sub/../folder.json",
    "a b+c%20d:e=f.json",
    "[glob]{*}?.json",
    "温室.json",
    "packed.json.gz",
    "half._COPYING_",
]


def _random_temperature(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.1
        else rng.choice([20.0, 20.5, 27.9, 28.0, 29.0, 30.0, 33.0])
    )


def _random_minutes(rng: random.Random) -> int:
    """Return a minute offset near midnight or the DST gap, in steps coarse enough to produce ties and boundary values."""
    return rng.choice([0, 0, 1, 2, 3, 5]) * 1440 + rng.randrange(-12, 40) * 5


def _random_payload(rng: random.Random, minutes: int) -> str:
    temperature = _random_temperature(rng)
    json_temperature = (
        temperature
        if temperature is None or math.isfinite(temperature)
        else json.dumps(temperature)
    )
    return make_wide_payload(rng.choice(SENSOR_IDS), minutes, json_temperature)


def generate_messages(rng: random.Random) -> list[tuple]:
    event_minutes = [_random_minutes(rng) for _ in range(700)]
    payloads = [(_random_payload(rng, minutes), minutes) for minutes in event_minutes]
    undecodable_payloads = [
        None,
        b"T=21\xb0C \xff end",
        make_wide_payload("stray-#").encode().replace(b"#", b"\xff"),
    ]
    payloads += [
        (payload, _random_minutes(rng))
        for payload in EDGE_CASE_PAYLOADS + undecodable_payloads
    ]
    payloads.sort(key=lambda entry: entry[1] + rng.choice([0, 0, 0, 10, 15, 3000]))
    rows, offsets = [], {0: 480, 1: 65_500, 7: 0}
    for payload, minutes in payloads:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 30 + [2, 200_000])
        sent_at = timestamp_at(minutes + rng.choice([-10, -5, 0, 0, 0.505]))
        rows.append(
            make_message(
                offsets[partition],
                payload,
                partition,
                sent_at,
                key=rng.choice([None, b"", b"a", b"\xff"]),
            )
        )
    return rows + [
        make_message(5, make_wide_payload("other-topic"), topic=name)
        for name in ("iot_sensor_test", "IOT_SENSOR")
    ]


def commits() -> list[tuple]:
    return [
        ("silver", "iot_sensor", 0, 0, 700_000, timestamp_at(0), timestamp_at(1)),
        ("silver", "iot_sensor", 0, 1, 520, timestamp_at(2), timestamp_at(3)),
        ("silver", "iot_sensor", 0, 2, 900_000, timestamp_at(4), None),
        ("silver", "iot_sensor", 1, 2, 70_000, timestamp_at(4), None),
        ("silver", "iot_sensor", 99, 1, 3, timestamp_at(2), timestamp_at(3)),
        ("Silver", "iot_sensor", 7, 0, 10**12, timestamp_at(0), timestamp_at(1)),
        ("console", "iot_sensor_test", 0, 0, 6, timestamp_at(0), None),
        ("console", "no_such_topic", 0, 0, 6, timestamp_at(0), timestamp_at(1)),
    ]


def landing(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    contents = {
        name: [_random_payload(rng, _random_minutes(rng)) for _ in range(25)]
        for name in [*FILE_NAMES, "unlisted.json"]
    }
    original = contents[FILE_NAMES[0]] = contents[FILE_NAMES[0]] + EDGE_CASE_PAYLOADS
    contents |= {"copy.json": original, "Copy.json": original}
    contents |= {"short.json": original[:-1], "turned.json": original[::-1]}
    lines = [
        (name, 1 + index * (70_000 if name == "copy.json" else 1), payload)
        for name, payloads in contents.items()
        for index, payload in enumerate(payloads)
    ]
    listed_files = [
        name
        for name in [*contents, "empty.json", "void.json"]
        if name != "unlisted.json"
    ]
    return [
        (name, timestamp_at(rng.choice([-50_000, 0, 0.00001])), 1)
        for name in listed_files
    ], lines


def bronze(rng: random.Random) -> list[tuple]:
    event_times = [
        timestamp_at(_random_minutes(rng))
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, 750_000]))
        for _ in range(900)
    ]
    readings = [
        (rng.choice(SENSOR_IDS), _random_temperature(rng), time)
        for time in event_times + EDGE_CASE_TIMESTAMPS * 2
    ]
    readings += [
        (
            "stuck",
            5.0 if step < 40 or step > 41 else 6.0,
            timestamp_at(-3000 + step * 170),
        )
        for step in range(60)
    ]
    readings += [
        ("stuck", 5.5, timestamp_at(-3000 + 20 * 170)),
        ("lone", 1.0, timestamp_at(150)),
        ("blank", None, timestamp_at(0)),
    ]
    readings += [
        ("tails", 3.0**power, timestamp_at(power)) for power in range(16)
    ] + [("tails", 1.0, timestamp_at(0))] * 40
    delays = [
        timedelta(minutes=minutes)
        for minutes in (-11, -10, 0, 0.0251, 10, 10.5, 7 * 1440, 8 * 1440)
    ]
    humidities = [*EDGE_CASE_VALUES, 100.0, 50.0, 50.0]
    rows = [
        (
            sensor_id,
            temperature,
            rng.choice(humidities),
            time,
            time + rng.choice(delays),
            time.date(),
        )
        for sensor_id, temperature, time in readings
    ]
    rows_with_partition_errors = [
        (*row[:5], timestamp_at(0).date()) if index % 44 == 0 else row
        for index, row in enumerate(rows)
    ]
    return rows_with_partition_errors + rows_with_partition_errors[::9]


def generate_device_rows(rng: random.Random) -> list[tuple]:
    metric_units = [("temperature", "°C"), ("humidity", "%"), ("co2", "ppm")] * 4
    metric_units += [
        ("energy_consumption", "kWh"),
        ("temperature", "°F"),
        ("Humidity", "%"),
        (None, "%"),
        ("co2", None),
    ]
    rows = [
        (
            (
                rng.choice(TIMESTAMP_STRINGS)
                if rng.random() < 0.05
                else f"{timestamp_at(_random_minutes(rng)).isoformat()}Z"
            ),
            rng.choice(["d1", "d2", "D2", None]),
            rng.choice(["main"] * 12 + ["Main", "", None]),
            rng.choice([0] * 12 + [1, -1, None]),
            metric,
            rng.choice(
                [20.0, 21.5, 1000.0, 1000.5, 1400.0] * 4
                + [None, math.nan, math.inf, -999.0, 65535.0]
            ),
            unit,
        )
        for metric, unit in rng.choices(metric_units, k=900)
    ]
    return rows + rows[::9]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    files, lines = landing(rng)
    bronze_rows = bronze(rng)
    raw_rows = [
        (sensor_id, temperature, humidity, str(time))
        for sensor_id, temperature, humidity, time, *_ in bronze_rows[::4]
    ]
    raw_rows += [
        (rng.choice([*SENSOR_IDS, None]), _random_temperature(rng), None, text)
        for text in TIMESTAMP_STRINGS * 6
    ]
    return write_dataset(
        folder,
        sensor_log=generate_messages(rng),
        offset_commits=commits(),
        landing_files=files,
        landing_lines=lines,
        bronze_readings=bronze_rows,
        raw_readings=raw_rows + raw_rows[::5],
        device_readings=generate_device_rows(rng),
    )
