"""A small synthetic test fleet, sampled from values at and around every rule's boundaries.

The invalid timestamps, truncated responses and corrupt files are intentional.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from tests.support import (
    DETECTIONS_DDL,
    LABELS_DDL,
    TELEMETRY_DDL,
    at,
    make_sqlite_database,
    to_epoch_seconds,
)

# Boundaries of the microphone test days, the end of a week, the DST transition and the alert window.
_BOUNDARY_TIMES = (
    *(
        "2026-08-16 00:00",
        "2026-08-18 00:00",
        "2026-08-18 05:00",
        "2026-10-26 00:00",
        "2026-10-29 00:00",
    ),
    *(
        "2026-10-31 23:00",
        "2026-11-01 01:30",
        "2026-11-01 06:30",
        "2026-11-01 07:30",
        "2026-11-01 12:30",
    ),
    "2026-11-01 21:00",
)
_SCORES = (
    None,
    -0.05,
    0.0,
    0.29,
    0.3,
    0.499999,
    0.5,
    0.699999988,
    0.7,
    0.7,
    0.8125,
    0.8125,
    0.95,
    1.0,
)
_TIMESTAMP_FORMATTERS = (
    *(lambda ts: f"{ts.isoformat()}+00:00",) * 4,
    lambda ts: f"{ts.isoformat()}Z",
    lambda ts: f" {ts} ",
    lambda ts: f"{(ts - timedelta(hours=5)).isoformat()}-05:00",
)
_INVALID_TIMES = (
    None,
    "",
    "clock not set",
    "2026-10-26",
    "2026-02-30T00:00:00Z",
    "07:05:03",
    "2026",
)

_LABELS = [
    *enumerate(
        [
            "Aus bus",
            "AUS BUS",
            " Aus bus ",
            "Cus_dus",
            "Éus fus",
            "Gus piperus",
            None,
            "Hus ius\t",
        ],
        start=1,
    ),
    *enumerate(["Jus kus", "engine", "o'lus mus-nus", ""], start=9),
    *((label_id, f"Rarus {label_id}") for label_id in range(20, 60)),
]
_TAXONOMY = [
    *(
        ("aus bus", "Lark"),
        ("Aus Bus", "Horned Lark"),
        ("éus fus", 'Grebe, "Pied"'),
        ("éus fus", 'Grebe, "Pied"'),
    ),
    *(
        ("jus kus", None),
        ("jus kus", "Wren"),
        (None, "Nameless"),
        ("gus piperus", None),
        ("old name", "Sandpiper"),
    ),
]
_NAME_LIST = [
    ("jus kus", "Finch"),
    ("gus piperus", "Sandpiper"),
    ("Engine", "Motor"),
    ("aus bus", "Back\\slash\nBird"),
]


def tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    detections = [
        row for device in (1, 2, 3, 4, 6, 7) for row in _detections(rng, device)
    ]
    readings = [row for device in (1, 2, 3, 5, 6, 7) for row in _readings(rng, device)]
    return {
        "detections": detections,
        "raw_telemetry": readings,
        "detections_export": [
            *_generate_delivery(rng, detections, 1, 4),
            *_detections(rng, 8),
        ],
        "telemetry_export": [
            *_generate_delivery(rng, readings, 0, 2),
            *_readings(rng, 1),
            *_readings(rng, 8),
        ],
        "species_labels": _LABELS,
        "taxonomy": _TAXONOMY,
        "species_common_names": _NAME_LIST,
        "taxonomy_payloads": _generate_payloads(),
        "snapshot_files": [
            (file_id, *upload)
            for file_id, upload in enumerate(_generate_uploads(rng), start=1)
        ],
        "expected_snapshots": [
            (device, dataset)
            for device in range(101, 110)
            for dataset in ("detections", "telemetry")
        ],
        "backup_manifest": [
            (
                f"{device}/{day}{suffix}",
                device,
                "detections",
                f"202610{day}_030000",
                rng.choice((None, 5)),
            )
            for device, num_days in ((101, 9), (102, 3))
            for day in range(10, 10 + num_days)
            for suffix in (".db", ".db-wal", ".db-SHM")
        ],
    }


def _random_received_at(rng: Random, base_time: str) -> datetime:
    return min(
        at(base_time) + timedelta(minutes=rng.choice((-30, 0, 30, 60, 91, 2880, 9000))),
        at("2026-11-01 23:30"),
    )


def _detections(rng: Random, device: int) -> Iterator[tuple]:
    """Generate a device's detections. Devices 6 and 7 have no injected faults, except one score above 1 on device 7."""
    inject_faults = device not in (6, 7)
    for row_number in range(1, 101):
        base_time = rng.choice(_BOUNDARY_TIMES)
        detected_at = to_epoch_seconds(base_time) + rng.choice(
            (-901, -900, -1, 0, 0, 1, 2, 150, 899, 900, 901, 1200, 4000)
        )
        label = rng.choice((4, 6, rng.randrange(20, 60)))
        score = rng.choice(_SCORES)
        if inject_faults:
            detected_at = rng.choice(
                (
                    *[detected_at] * 30,
                    None,
                    10**13,
                    detected_at + 9 * 86400 * (device == 3),
                )
            )
            label = rng.choice((label, label, None, 99, *range(1, 13)))
        if row_number == 1 and device != 6:
            detected_at = to_epoch_seconds("2026-10-29 00:00")
            score = 1.2
        clip = rng.choice(
            (
                None,
                "",
                "shared.wav",
                "loud.WAV",
                f"{row_number}.wav",
                f"{row_number}.wav",
            )
        )
        flag = 0 if row_number == 1 else rng.choice((*[0] * 9, 1, 2, None))
        details = (
            40.5,
            rng.choice((None, -90.0)),
            clip,
            rng.choice((None, 90, 311)),
            flag,
        )
        yield device * 1000 + row_number, device, detected_at, label, score, *details, _random_received_at(
            rng, base_time
        )


def _readings(rng: Random, device: int) -> Iterator[tuple]:
    inject_faults = device not in (6, 7)
    for base_time in _BOUNDARY_TIMES[:-1] if device == 2 else _BOUNDARY_TIMES:
        for _ in range(rng.choice((0, 1, 3, 8)) if inject_faults else 6):
            offset = rng.choice(
                (
                    -900.5,
                    -900,
                    -1.9,
                    -1,
                    -0.5,
                    0,
                    0,
                    0.25,
                    1.1,
                    300,
                    449.9,
                    450,
                    900,
                    900.5,
                    1800,
                )
            )
            recorded_at = rng.choice(_TIMESTAMP_FORMATTERS)(
                at(base_time) + timedelta(seconds=offset)
            )
            celsius = rng.choice((-18.3, -17.77777, 10.0, 21.37, 21.37, 1e7))
            if inject_faults:
                recorded_at = rng.choice((*[recorded_at] * 30, *_INVALID_TIMES))
                celsius = rng.choice((*[celsius] * 5, None))
            row = (
                device,
                recorded_at,
                celsius,
                rng.choice((None, 0.0, 49.9, 100.0)),
                1000.5,
                _random_received_at(rng, base_time),
            )
            yield from [row] * rng.choice((*[1] * 12, 2))


def _generate_delivery(
    rng: Random, source_rows: list[tuple], device_index: int, value_index: int
) -> Iterator[tuple]:
    """Generate an export with some rows dropped, duplicated or updated. Device 2 exports about half, device 4 none."""
    for row in source_rows:
        if rng.random() < {2: 0.5, 4: 1.0}.get(row[device_index], 0.04):
            continue
        for _ in range(rng.choice((1, 1, 1, 2, 3))):
            version = list(row)
            if rng.random() < 0.3:
                version[value_index] = rng.choice((None, 0.1, 0.75))
                version[-1] = rng.choice((row[-1], at("2026-11-02 12:00")))
            yield tuple(version)


def _generate_payloads() -> list[tuple]:
    def build_body(*pairs: tuple) -> str:
        return json.dumps(
            [
                {"sciName": sci_name, "comName": common_name, "tags": []}
                for sci_name, common_name in pairs
            ],
            indent=1,
        )

    synonym_chain = [
        (f"Link {i + step}", f"Bird {i}") for i in range(10, 22) for step in (0, 1)
    ]
    latest_body = build_body(
        (" Aus Bus\t", " Skylark "),
        ("Cus_dus", 'A "b", c'),
        ("Jus kus", " "),
        (None, "Nameless"),
    )
    bodies = (
        build_body(*synonym_chain, ("Gus piperus", "Sandpiper"), ("Link 22", "Lark")),
        latest_body,
        latest_body[:-9],
        '{"sciName": "Lone object", "comName": "No array"}',
        f"{latest_body} trailing",
        "[1, 2]",
        None,
    )
    return [
        (i, at("2026-10-01") + timedelta(days=i), body) for i, body in enumerate(bodies)
    ]


def _generate_uploads(rng: Random) -> Iterator[tuple]:
    for _ in range(64):
        device = rng.randrange(100, 108)
        dataset = rng.choice(("detections", "telemetry") * 4 + ("audio",))
        if dataset == "detections":
            rows = [(row[0] % 1000, *row[2:-1]) for row in _detections(rng, 1)][
                : rng.choice((0, 17, 18, 20, 20))
            ]
            rows = [(*row[:3], "n/a", *row[4:]) if row[0] == 2 else row for row in rows]
            rows_by_ddl = {
                DETECTIONS_DDL: rows,
                LABELS_DDL: _LABELS[rng.randrange(2) :],
            }
        else:
            rows_by_ddl = {TELEMETRY_DDL: [row[1:-1] for row in _readings(rng, 1)]}
        (main_ddl, rows), *other_tables = rows_by_ddl.items()
        valid_db = make_sqlite_database(rows_by_ddl)
        variants = (
            *[valid_db] * 6,
            make_sqlite_database(
                {main_ddl.replace(" REAL", " text NULL", 1): rows, **dict(other_tables)}
            ),
            make_sqlite_database(
                {
                    main_ddl.replace(")", ", Battery REAL)"): [
                        (*row, 3.7) for row in rows
                    ],
                    **dict(other_tables),
                }
            ),
            make_sqlite_database(
                {main_ddl[: main_ddl.rindex(",")] + ")": [row[:-1] for row in rows]}
            ),
            make_sqlite_database({"notes (line TEXT)": []}),
            make_sqlite_database({}),
            b"",
            valid_db[:-100],
            valid_db[:4096] + b"\xff" * 64 + valid_db[4160:],
            b"not a database at all",
        )
        age = timedelta(seconds=rng.choice((-5.5, 0, 900, 900, 900.5, 3600, 7200)))
        yield device, dataset, at("2026-11-03") - age, rng.choice(variants)
