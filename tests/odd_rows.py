"""Synthetic edge-case rows added to the test dataset. Some are intentionally malformed."""

import math
from datetime import datetime

from tests.build import (
    HEALTHY_VITALS,
    make_timestamp,
    make_message_body,
    make_queue_message,
    make_reading,
)

_FIRST_RECEIPT_ID = 2**62

MESSAGE_BODIES = [
    "",
    "null",
    "72",
    "NaN",
    "{}",
    '"{}"',
    f"[{make_message_body('in an array', make_timestamp())}]",
    f"{make_message_body('followed by junk', make_timestamp())} junk",
    f"{make_message_body('first of two', make_timestamp())},{make_message_body('second of two', make_timestamp())}",
    make_message_body("cut off", make_timestamp())[:-1],
    make_message_body("single quotes", make_timestamp()).replace('"', "'"),
    make_message_body("on many lines", make_timestamp()).replace(", ", ",\r\n\t"),
    make_message_body(
        "mistyped",
        make_timestamp(),
        heart_rate="72",
        glucose="NaN",
        spo2=True,
        bp_systolic=[120],
        bp_diastolic={"a": 1},
    ),
    make_message_body("not finite", make_timestamp(), heart_rate=math.nan),
    make_message_body(7, make_timestamp(), age_group=False),
    make_message_body("epoch digits", make_timestamp(), timestamp=1709114400),
    make_message_body("no time", make_timestamp(), timestamp=None),
    make_message_body(None, make_timestamp()),
    make_message_body("", make_timestamp()),
    make_message_body(
        'quote " colon : \\   \N{PILL}',
        make_timestamp(),
        Heart_Rate=1,
        extra={"patient_id": "nested"},
        **{"": 0},
    ),
    make_message_body("repeated name", make_timestamp())[:-1]
    + ', "heart_rate": 130, "device_id": 5}',
    make_message_body("repeated and mistyped", make_timestamp())[:-1]
    + ', "heart_rate": "130"}',
    make_message_body("repeated and empty", make_timestamp())[:-1]
    + ', "heart_rate": null, "glucose": "", "device_id": null}',
    make_message_body("repeated and null", make_timestamp())[:-1]
    + ', "heart_rate": null}',
    make_message_body("quoted infinity", make_timestamp(), glucose="-Infinity"),
    make_message_body("outer brace missing", make_timestamp(), extra={"a": 1})[:-1],
    make_message_body("one brace too many", make_timestamp()) + "}",
    make_message_body("trailing comma", make_timestamp())[:-1] + ",}",
    make_message_body("own checksum", make_timestamp(), _checksum="0", _fault="none")
    + " }",
    make_message_body("tab for a quote", make_timestamp()).replace('adult"', "adult\t"),
    make_message_body("own fault", make_timestamp(), _fault="none"),
    f" {make_message_body('padded', make_timestamp())} ",
    '{"heart_rate":{"x":{"a":1,"a":2},"patient_id":"INNER","glucose":999},"patient_id":"a","glucose":5}',
    '{"patient_id":"a","heart_rate":80,"heart_rate":{"a":1,"a":2}}',
    *(
        f'{{"patient_id":"a","{name}":{literal}}}'
        for name in ("spo2", "extra")
        for literal in ("+INF", "-INF", "+Infinity")
    ),
    make_message_body("+INF in a text", make_timestamp()),
]

_READINGS = [
    *[
        make_reading(
            "copies",
            make_timestamp("09:00:30"),
            heart_rate=130.0,
            anomaly_type="Arrhythmia",
        )
    ]
    * 2000,
    *(
        make_reading(
            "overnight",
            make_timestamp("23:11", minutes=n),
            heart_rate=125.0 + n % 7,
            spo2=0.0,
        )
        for n in range(100)
    ),
    *(
        make_reading(
            "new month",
            make_timestamp("23:50", day=1, minutes=n),
            glucose=90.0 + 12 * n,
        )
        for n in range(20)
    ),
    *(
        make_reading(
            "exact gaps", make_timestamp("08:00", minutes=5 * n, microseconds=n // 3)
        )
        for n in range(5)
    ),
    *(
        make_reading(
            "two ages",
            make_timestamp("11:00", seconds=20 * n),
            age_group=[None, "Adult"][n % 2],
        )
        for n in range(9)
    ),
    *(
        make_reading(patient_id, make_timestamp("12:00"), glucose=60.0)
        for patient_id in ("", " ", "\N{PILL}", "Ａ", "x" * 300)
    ),
    *(
        make_reading(
            "rounding",
            make_timestamp("13:00", minutes=10 * n),
            heart_rate=120.05 + n / 10,
        )
        for n in range(6)
    ),
    make_reading(
        "no vitals",
        make_timestamp(),
        device_id=None,
        age_group=None,
        **dict.fromkeys(HEALTHY_VITALS),
    ),
    make_reading(
        "not numbers", make_timestamp(), **dict.fromkeys(HEALTHY_VITALS, math.nan)
    ),
    make_reading("not numbers", make_timestamp(seconds=1), bp_systolic=150.0),
    make_reading("zeros", make_timestamp(), **dict.fromkeys(HEALTHY_VITALS, 0.0)),
    make_reading(
        "impossible",
        make_timestamp(),
        heart_rate=300.5,
        glucose=-1.0,
        bp_systolic=1e9,
        anomaly_type="Unheard Of",
    ),
    make_reading("late", make_timestamp("23:41"), landed_at=make_timestamp("23:42")),
    make_reading(
        "late",
        make_timestamp("23:42"),
        heart_rate=200.0,
        landed_at=make_timestamp("01:00", day=1),
    ),
    make_reading(
        "late",
        make_timestamp("23:47"),
        heart_rate=200.0,
        landed_at=make_timestamp("01:00", day=1),
    ),
    make_reading(
        "clock reset",
        datetime(1969, 12, 31, 23, 58, 1),
        landed_at=make_timestamp("00:00", day=-1),
    ),
    make_reading(
        "clock ahead",
        make_timestamp("03:00", day=4),
        landed_at=make_timestamp("23:00", day=3),
    ),
    make_reading("bare year", make_timestamp(), timestamp="2024"),
    make_reading("time of day", make_timestamp(), timestamp="T10:00:00.123+02:00"),
    make_reading("no such day", make_timestamp(), timestamp="2023-02-29T10:00:00Z"),
    make_reading(None, make_timestamp(), landed_at=make_timestamp("07:07:07", day=-2)),
]

EDGE_CASE_ROWS = {
    "vital_readings": _READINGS,
    "queue_messages": [
        *(
            make_queue_message(_FIRST_RECEIPT_ID + n, body)
            for n, body in enumerate(MESSAGE_BODIES)
        ),
        *(
            make_queue_message(
                _FIRST_RECEIPT_ID - n,
                make_message_body("copies", make_timestamp("09:00:30")),
                message_id="same",
            )
            for n in range(1, 300)
        ),
    ],
    "raw_files": [
        {
            "file_path": "vitals/empty.json",
            "landed_at": make_timestamp(day=-2),
            "content": "",
        },
        {
            "file_path": "vitals/blank.json",
            "landed_at": make_timestamp(),
            "content": "\n \t\r\n",
        },
        *(
            {
                "file_path": f"vitals/{name}",
                "landed_at": make_timestamp(day=1),
                "content": make_message_body(name, make_timestamp(), heart_rate=150.0),
            }
            for name in (
                "_retry/a.json",
                ".old/_b.json",
                "_temporary/10:00.json.gz",
                "~escaped~%41/[c].json",
            )
        ),
        {
            "file_path": "vitals/ward=3/a b+c%20é/odd.json",
            "landed_at": make_timestamp(seconds=1),
            "content": "\r\n".join(body for body in MESSAGE_BODIES if "\n" not in body),
        },
    ],
    "sealed_messages": [
        {
            "receipt_id": _FIRST_RECEIPT_ID + n,
            "key_id": key_id,
            "received_at": make_timestamp(),
            "payload": bytes(size),
        }
        for n, (key_id, size) in enumerate(
            [(None, 40), (-1, 40), (-2, 40), (-3, 40), (-3, 0), (-3, 20)]
        )
    ],
    "key_ring": [
        {"key_id": -2, "key_bytes": b"too short"},
        {"key_id": -3, "key_bytes": bytes(16)},
    ],
    "patient_roster": [
        {
            "patient_id": "overnight",
            "age_group": "elderly",
            "listed_at": make_timestamp("23:30"),
        },
        {
            "patient_id": "overnight",
            "age_group": None,
            "listed_at": make_timestamp("23:40"),
        },
        {
            "patient_id": "overnight",
            "age_group": "pediatric",
            "listed_at": make_timestamp("00:20", day=1),
        },
        {
            "patient_id": "overnight",
            "age_group": "adult",
            "listed_at": make_timestamp("00:20", day=1),
        },
        *[
            {
                "patient_id": "two ages",
                "age_group": "adult",
                "listed_at": make_timestamp(day=-400),
            }
        ]
        * 50,
        {"patient_id": "no such day", "age_group": None, "listed_at": make_timestamp()},
    ],
    "alert_outbox": [
        {
            "alert_id": -n,
            "batch_id": 0,
            "queued_at": make_timestamp(day=-9),
            "patient_id": "",
            "subject": subject,
            "message": "\n",
        }
        for n, subject in enumerate(["", "\N{PILL}" * 99, "\N{PILL}" * 100], start=1)
    ],
    "alert_attempts": [
        {
            "attempt_id": -n,
            "alert_id": -1,
            "attempted_at": make_timestamp(day=-9),
            "status": [None, "SENT"][n % 2],
        }
        for n in range(1, 500)
    ],
    "alert_rules": [
        {
            "rule_id": -n,
            "profile": "odd",
            "priority": 1,
            "rule_name": f"rule {n}",
            "age_group": age_group,
        }
        | {"measure_name": measure, "comparison": comparison, "limit_value": limit}
        for n, (age_group, measure, comparison, limit) in enumerate(
            [
                (None, "avg_spo2", "<", 1.0),
                ("Adult", "max_hr", ">", -math.inf),
                ("it's", "avg_hr", ">", 0.0),
                (None, "avg_hr", "<", math.nan),
                (None, "avg_hr", ">=", 0.0),
                (None, "AVG_HR", ">", 0.0),
                (None, "reading_count", ">", 0.0),
            ],
            start=1,
        )
    ],
}
