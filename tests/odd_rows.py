"""A small edge-case dataset: nulls, duplicates, conflicting records, boundary values and malformed JSON.

All data, including the corrupted text and bytes, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from corkboard.functions.text import ERROR_MARKER
from corkboard.records import KINDS, PIN, RecordKind

IDS = [0, -5, 2**31, 2**53 + 1, 2**63 - 1, -(2**63), *range(1, 40)]
SKEWED_ID = 7

_TEXT_VALUES = [
    None,
    "",
    " ",
    ERROR_MARKER,
    f"{ERROR_MARKER} ",
    'say "hi"\nand \\ go',
    "züm 🧶",
    "￮",
]
_TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "31/12/2020",
        "2021-02-30T00:00:00",
        "1969-12-31T23:59:59.5",
        "2036-01-01",
    ),
    *("0001-01-03", "1582-10-10T12:00:00", "9999-12-30T23:59:59"),
    *(
        "2014-12-31T23:59:59.999999",
        "2015-01-01",
        "2017-12-31T23:30:00-01:00",
        "2018-01-01T00:30:00+01:00",
    ),
    *(
        " 2019-06-01 12:00:00 ",
        "2019-06-01T12:30:00Z",
        "2019-06-01T13:00:00",
        "2019-06-01T13:30:00.000001",
    ),
    *(
        "2020-06-15T08:00:00",
        "2020-12-31T23:59:59",
        "2021-01-01T00:00:00",
        "2022-12-31T23:59:59",
        "2023-01-01",
    ),
]
_COORDINATES = [
    *(
        (None, 3.0),
        (3.0, None),
        (90.5, 0.0),
        (0.0, -180.5),
        (0.0, 0.0),
        (-0.001, -0.001),
        (90.0, 10.0),
    ),
    *(
        (89.999, -170.0),
        (10.0, 180.0),
        (10.0, 179.999),
        (10.0, -179.999),
        (10.3, -179.7),
    ),
    *((-0.0, -0.0), (-90.0, -180.0), (1e300, 5e-324)),
]
_VALUES_BY_FIELD = {
    "unique_id": [None, "a", "b"],
    "title": [*_TEXT_VALUES, "Rye bread", "Red kite"],
    "description": [*_TEXT_VALUES, "rye flour and water", "kite line and wind " * 300],
    "poster_name": [
        None,
        "",
        ERROR_MARKER,
        "Ana",
        "Ana",
        "Ana",
        "ana",
        "Ana ",
        "Bo",
        "Émile",
        "🧶",
        "￮",
    ],
    "follower_count": [
        *(
            None,
            "",
            ERROR_MARKER,
            "n/a",
            "0",
            "12",
            " 7 ",
            "-3",
            "+4",
            ".5",
            "5k",
            "1.5k",
            "10K",
            "1kk",
        ),
        *("2M", "4.1M", "2147M", "2148M", "1,200", "1e3"),
    ],
    "tag_list": [
        None,
        "",
        ",",
        ERROR_MARKER,
        "rye",
        "Rye, oven,,rye ",
        "kite,WIND,line",
        "kite,wind",
        "ÉTÉ,été,rye",
    ],
    "is_image_or_video": [None, "image", " Image", "VIDEO", "slideshow", ERROR_MARKER],
    "image_src": [
        None,
        "",
        ERROR_MARKER,
        *(f"https://media.example/{i}.jpg" for i in range(25)),
    ],
    "downloaded": [None, 0, 1, 2],
    "save_location": [
        None,
        "",
        ERROR_MARKER,
        "none",
        "in /a/b c",
        "1 / 2 in /a\tb",
        "/",
    ],
    "category": [
        None,
        "",
        ERROR_MARKER,
        "baking",
        "baking",
        "Baking",
        "baking ",
        "kites",
        "kites",
    ],
    "timestamp": _TIMESTAMP_STRINGS,
    "country": [None, "", ERROR_MARKER, "Avalon", "Avalon", "avalon", "Ys"],
    "first_name": [None, "", " Ana", "Bo", ERROR_MARKER],
    "last_name": [None, "", "Lind"],
    "age": [None, -1, 0, 17, 18, 24, 25, 35, 36, 50, 51, 999],
    "date_joined": _TIMESTAMP_STRINGS,
}
_SOURCE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2021, 10, 3, 2, 30, tzinfo=UTC),
    datetime(2024, 2, 29, 0, 0, 0, 1, UTC),
]
_MISTYPED_VALUES = {
    "index": "12",
    "ind": "12",
    "age": 27.5,
    "downloaded": True,
    "follower_count": 250,
    "latitude": "1.5",
}
_INVALID_PAYLOADS = [
    "",
    "  ",
    "{}",
    "not json",
    '{"index": 3, "ind": 3',
    '{"index": 1e400x}',
    "{'ind': 3, 'index': 3}",
]
_FIRST_ARRIVAL = datetime(2025, 1, 20, 23, 20, tzinfo=UTC)


def _generate_record(rng: random.Random, kind: RecordKind) -> dict:
    values = {name: rng.choice(choices) for name, choices in _VALUES_BY_FIELD.items()}
    values["latitude"], values["longitude"] = rng.choice(_COORDINATES)
    values[kind.id_field] = rng.choices([None, SKEWED_ID, rng.choice(IDS)], [1, 3, 6])[
        0
    ]
    return {name: values[name] for name in kind.schema.names}


def _generate_raw_rows(rng: random.Random, kind: RecordKind) -> list[dict]:
    rows = [_generate_record(rng, kind) for _ in range(150)]
    return [*rows, *rows[:30], {}, {}]


def _generate_source_rows(rng: random.Random, kind: RecordKind) -> list[dict]:
    timestamp_fields = {"timestamp", "date_joined"} & set(kind.schema.names)
    return [
        _generate_record(rng, kind)
        | {kind.id_field: ind}
        | {name: rng.choice(_SOURCE_TIMESTAMPS) for name in timestamp_fields}
        for ind in rng.sample(IDS, 35)
    ]


def _generate_messages(rng: random.Random):
    """Yield (kind, JSON payload, arrival time) tuples.

    Arrival times are five minutes apart so that many fall exactly on a time boundary.
    """
    for day in (0, 1, 3, 6):
        for step in range(16):
            arrived_at = _FIRST_ARRIVAL + timedelta(days=day, minutes=5 * step)
            for kind in rng.choices(KINDS, k=5):
                record = _generate_record(rng, kind)
                if "timestamp" in record and rng.random() < 0.6:
                    record["timestamp"] = (
                        arrived_at
                        + timedelta(minutes=rng.choice([-61, -60, -5, 0, 60, 61]))
                    ).isoformat()
                if kind == PIN and day:
                    record["board_name"] = rng.choice(["Ideas", ERROR_MARKER, None])
                field_to_corrupt = rng.choice(list(record))
                if rng.random() < 0.3 and field_to_corrupt in _MISTYPED_VALUES:
                    record[field_to_corrupt] = _MISTYPED_VALUES[field_to_corrupt]
                elif rng.random() < 0.2:
                    del record[field_to_corrupt]
                shuffled_record = dict(rng.sample(list(record.items()), len(record)))
                payload = json.dumps(shuffled_record, ensure_ascii=rng.random() < 0.5)
                for _ in range(rng.choice([1, 1, 1, 2])):
                    yield kind, (
                        rng.choice(_INVALID_PAYLOADS)
                        if rng.random() < 0.08
                        else payload
                    ), arrived_at


def _generate_topic_lines(rng: random.Random) -> list[tuple]:
    return [
        (
            3 * i,
            rng.choices([kind.topic, "posts.audit"], [20, 1])[0],
            int(rng.random() < 0.05),
            arrived_at,
            payload,
        )
        for i, (kind, payload, arrived_at) in enumerate(_generate_messages(rng))
    ]


def _generate_stream_records(rng: random.Random) -> list[tuple]:
    corrupt_payloads = [
        None,
        b"\x1f\x8b\x08\xec",
        b'{"index": 3, "ind": 3, "country": "\xff"}',
        b"[1]",
        b'{"ind": 3} x',
    ]
    return [
        (
            2**60 + 2 * i,
            rng.choices(
                [kind.route, kind.route.upper(), f"{kind.route} ", "other"],
                [40, 1, 1, 1],
            )[0],
            rng.choice(corrupt_payloads) if rng.random() < 0.05 else payload.encode(),
            arrived_at,
        )
        for i, (kind, payload, arrived_at) in enumerate(_generate_messages(rng))
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Return shuffled rows for every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "topic_lines": _generate_topic_lines(rng),
        "stream_records": _generate_stream_records(rng),
    }
    for kind, name in zip(KINDS, ("pins", "geo", "users")):
        tables |= {
            f"raw_{name}": _generate_raw_rows(rng, kind),
            f"source_{name}": _generate_source_rows(rng, kind),
        }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
