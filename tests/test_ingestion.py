"""Decoding, landing and archiving tests, using Python's JSON parser as the reference. Encryption keys are test-only."""

import gzip
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    aes_encrypt,
    col,
    expr,
    lit,
    map_keys,
    spark_partition_id,
    udf,
)

from tests.build import (
    InputStream,
    make_timestamp,
    make_message_body,
    get_data_file_mtimes,
    make_queue_message,
    delete_last_commit,
    make_input_df,
    make_reading,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    group_records,
    read_input_records,
    get_latest_output_dir,
    records,
    rows,
)
from tests.odd_rows import MESSAGE_BODIES
from tests.plain import (
    INVALID_JSON,
    parse_iso_timestamp,
    is_valid,
    parse_json_value,
    load_queued_readings,
    load_raw_readings,
    parse_reading_fields,
)
from wardlight.functions import json_text
from wardlight.operators.messages import (
    decrypt_payloads,
    with_all_fields,
    with_reading_fields,
)
from wardlight.plans import ingestion, recovery
from wardlight.schema import READING_SCHEMA, VITALS
from wardlight.sources.archive import Archive
from wardlight.sources.line_files import write_lines
from wardlight.sources.raw_files import read_lines, read_raw, restore_files, stream_raw
from wardlight.streaming.admission import AdmissionLog, choose_files_per_trigger
from wardlight.streaming.landing import LandingWriter
from wardlight.streaming.queries import await_all
from wardlight.workspace import session_settings

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def test_decoding_keeps_only_single_json_objects(spark, data_dir):
    object_messages = [
        message
        for message in load_queued_readings(data_dir)
        if isinstance(parse_json_value(message["body"]), dict)
    ]

    assert_same_rows(
        rows(ingestion.decode_messages(spark, data_dir)),
        rows(object_messages, "receipt_id", *READING_SCHEMA.names),
    )
    rejected_df = spark.read.parquet(
        f"{get_latest_output_dir(spark, 'decoded')}/outcome=rejected"
    )
    expected_rejected = set(
        rows(load_queued_readings(data_dir), "receipt_id", "body")
    ) - set(rows(object_messages, "receipt_id", "body"))
    assert_same_rows(
        rows(rejected_df, "receipt_id", "rejected_body"), expected_rejected
    )


def test_nested_and_duplicate_keys_do_not_corrupt_reading_fields(spark):
    # Generate random bodies that reuse the same few keys at every nesting level.
    rng = random.Random(6)
    field_names = ["patient_id", "heart_rate", "glucose", "a", ":"]
    scalars = [
        "80",
        "-0",
        "1.5e2",
        "1e999",
        "9" * 30,
        "NaN",
        "-Infinity",
        "null",
        "true",
        '"72"',
        '":"',
        '"\\":\\""',
    ]

    def make_json_value(depth: int) -> str:
        kind = rng.randrange(4) if depth else 0
        return (
            [rng.choice(scalars), f'"p{depth}"'][kind]
            if kind < 2
            else make_json_container(depth - 1, is_array=kind == 2)
        )

    def make_json_container(depth: int, is_array: bool = False) -> str:
        values = [make_json_value(depth) for _ in range(rng.randrange(5))]
        members = ",".join(f'"{rng.choice(field_names)}" : {value}' for value in values)
        return f"[{','.join(values)}]" if is_array else f"{{{members}}}"

    messages_df = make_input_df(
        spark,
        "queue_messages",
        (make_queue_message(n, make_json_container(3)) for n in range(5000)),
    )

    for row in records(with_reading_fields(messages_df)):
        expected, raw_patient_id = parse_reading_fields(row["body"]), parse_json_value(
            row["body"]
        ).get("patient_id")
        assert repr([row[vital] for vital in VITALS]) == repr(
            [expected[vital] for vital in VITALS]
        ), row["body"]
        if isinstance(raw_patient_id, dict | list):
            assert row["patient_id"][0] == expected["patient_id"][0], row["body"]
        elif not isinstance(raw_patient_id, float):
            assert row["patient_id"] == expected["patient_id"], row["body"]


def test_parsing_fuzzed_bodies_matches_strict_parser(spark):
    # Fuzz each synthetic body by replacing up to three characters with a JSON syntax fragment.
    rng = random.Random(5)
    fragments = [*'{}[]",:\\ \n-.e0', "", "null", "NaN", '"}', "\N{PILL}"]
    fuzzed_bodies = []
    for body in rng.choices([body for body in MESSAGE_BODIES if body], k=5000):
        offset = rng.choice(
            [0, len(body) - 1, *(rng.randrange(len(body)) for _ in range(8))]
        )
        fuzzed_bodies.append(
            body[:offset] + rng.choice(fragments) + body[offset + rng.randrange(4) :]
        )
    messages_df = make_input_df(
        spark,
        "queue_messages",
        (make_queue_message(n, body) for n, body in enumerate(fuzzed_bodies)),
    )

    result_df = with_all_fields(with_reading_fields(messages_df)).withColumn(
        "is_json", json_text.is_json(col("body"))
    )

    for row in records(result_df.withColumn("fields", map_keys("fields"))):
        parsed = parse_json_value(row["body"])
        assert (row["is_json"], row["is_object"]) == (
            parsed is not INVALID_JSON,
            isinstance(parsed, dict),
        ), row["body"]
        assert (
            set(row["fields"]) == set(parsed)
            if row["is_object"]
            else row["fields"] is None
        ), row["body"]
        assert repr([row[name] for name in READING_SCHEMA.names]) == repr(
            list(parse_reading_fields(row["body"]).values())
        )


def test_invalid_messages_are_quarantined_with_first_failed_check(spark, data_dir):
    def get_quarantine_reason(message: dict) -> str:
        failure_conditions = {
            "not_json": parse_json_value(message["body"]) is INVALID_JSON,
            "not_object": not isinstance(parse_json_value(message["body"]), dict),
            "no_patient_id": message["patient_id"] is None,
            "no_timestamp": message["timestamp"] is None,
        }
        return next(
            (reason for reason, failed in failure_conditions.items() if failed),
            "bad_timestamp",
        )

    invalid_messages = [
        message | {"reason": get_quarantine_reason(message)}
        for message in load_queued_readings(data_dir)
        if not is_valid(message)
    ]

    result_df = ingestion.quarantine_messages(spark, data_dir)

    assert len(group_records(invalid_messages, "reason")) == 5
    assert rows(result_df) == rows(
        invalid_messages, "receipt_id", "message_id", "received_at", "reason", "body"
    )


def test_schema_drift_counts_fields_by_json_type(spark, data_dir):
    fields = [
        {
            "name": name,
            "type": JSON_TYPES.get(type(value), "null"),
            "seen": message["received_at"],
        }
        for message in read_input_records(data_dir, "queue_messages")
        if isinstance(parsed := parse_json_value(message["body"]), dict)
        for name, value in parsed.items()
    ]
    expected = []
    for (name, json_type), group in group_records(fields, "name", "type").items():
        status = (
            "ok"
            if json_type in ("null", "number" if name in VITALS else "string")
            else "mistyped"
        )
        timestamps = [field["seen"] for field in group]
        expected.append(
            (
                name,
                json_type,
                len(timestamps),
                min(timestamps),
                max(timestamps),
                status if name in READING_SCHEMA.names else "unknown",
            )
        )

    assert_same_rows(rows(ingestion.message_field_drift(spark, data_dir)), expected)


def test_readings_round_trip_through_json(spark, data_dir, tmp_path):
    extreme_vitals = dict(
        zip(
            VITALS,
            [math.inf, -math.inf, 5e-324, 1.7976931348623157e308, 0.1 + 0.2],
            strict=True,
        )
    )
    readings = [
        *read_input_records(data_dir, "vital_readings"),
        make_reading('\r\n\0"\\\N{LINE SEPARATOR}', make_timestamp(), **extreme_vitals),
    ]

    result = records(
        ingestion.encode_readings_json(
            spark, write_tables(tmp_path, vital_readings=readings)
        )
    )

    assert repr(rows(result, *READING_SCHEMA.names)) == repr(
        rows(readings, *READING_SCHEMA.names)
    )
    assert repr(rows(parse_reading_fields(line["body"]) for line in result)) == repr(
        rows(readings, *READING_SCHEMA.names)
    )
    assert all(
        list(parse_json_value(line["body"])) == READING_SCHEMA.names
        and line["field_count"] == 10
        for line in result
    )


def test_export_is_gzip_compressed(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        vital_readings=[
            make_reading(f"Zoë {n}", make_timestamp(seconds=n)) for n in range(500)
        ],
    )

    lines = [
        line
        for (line,) in rows(ingestion.encode_readings_json(spark, input_dir), "body")
    ]

    compressed = b"".join(
        path.read_bytes()
        for path in get_data_file_mtimes(Path(get_latest_output_dir(spark, "export")))
    )
    assert len(lines) == 500 and len(compressed) < sum(map(len, lines)) / 4
    assert sorted(gzip.decompress(compressed).decode().splitlines()) == lines


def test_decryption_requires_matching_key_and_untampered_payload(spark, capsys):
    key = b"made-up test key"
    other_key = b"another test key"
    plaintexts = [
        *(text.encode() for text in MESSAGE_BODIES),
        b'{"patient_id": "\xff"}',
    ]
    plaintext_df = spark.createDataFrame(
        [(text,) for text in plaintexts], "text binary"
    )
    payloads = [
        bytes(payload)
        for (payload,) in plaintext_df.select(aes_encrypt("text", lit(key))).collect()
    ]
    valid_payload = payloads[MESSAGE_BODIES.index("{}")]
    # Test case 2 of the GCM specification: sixteen zero bytes, encrypted with an all-zero key and nonce.
    gcm_test_vector = bytes(12) + bytes.fromhex(
        "0388dace60b6a392f328c2b971b2fe78ab6e47d42cec13bdf53a67b21257bddf"
    )
    failures = [
        (1, payloads[-1], "not_reading"),
        (0, gcm_test_vector, "not_reading"),
        (None, valid_payload, "no_key"),
        (9, valid_payload, "no_key"),
        (2, valid_payload, "undecryptable"),
        (1, valid_payload[:-1], "undecryptable"),
        (
            1,
            valid_payload[:12] + bytes([valid_payload[12] ^ 1]) + valid_payload[13:],
            "undecryptable",
        ),
    ]
    keyed_payloads = [
        *((1, payload) for payload in payloads[:-1]),
        *(failure[:2] for failure in failures),
    ]
    encrypted_messages = [
        {"receipt_id": n, "key_id": key_id, "payload": payload}
        for n, (key_id, payload) in enumerate(keyed_payloads)
    ]
    key_ring = [
        {"key_id": n, "key_bytes": key_bytes}
        for n, key_bytes in enumerate([bytes(16), key, other_key])
    ]

    decrypted_df = decrypt_payloads(
        make_input_df(spark, "sealed_messages", encrypted_messages),
        make_input_df(spark, "key_ring", key_ring),
    )

    statuses = [
        "ok" if isinstance(parse_json_value(text), dict) else "not_reading"
        for text in MESSAGE_BODIES
    ]
    expected_outcomes = [
        *zip(statuses, MESSAGE_BODIES, strict=True),
        *((status, "") for *_, status in failures),
    ]
    assert_same_rows(
        rows(decrypted_df, "receipt_id", "status", *READING_SCHEMA.names),
        [
            (n, status, *parse_reading_fields(text).values())
            for n, (status, text) in enumerate(expected_outcomes)
        ],
    )
    decrypted_df.explain(extended=True)
    assert key.hex() not in capsys.readouterr().out.lower()


def test_decryption_assigns_status_and_quarantines_failures(spark, data_dir):
    known_key_ids = {key["key_id"] for key in read_input_records(data_dir, "key_ring")}
    has_key = {
        row["receipt_id"]: row["key_id"] in known_key_ids
        for row in read_input_records(data_dir, "sealed_messages")
    }

    result = records(ingestion.decrypt_messages(spark, data_dir))

    assert sorted(
        (row["receipt_id"], row["status"] != "no_key") for row in result
    ) == sorted(has_key.items())
    assert all(
        row[name] is None
        for row in result
        if row["status"] != "ok"
        for name in READING_SCHEMA.names
    )
    assert sum(map(is_valid, result)) > len(result) / 2
    failed_receipt_ids = {row["receipt_id"] for row in result if row["status"] != "ok"}
    failed_messages = [
        row
        for row in read_input_records(data_dir, "sealed_messages")
        if row["receipt_id"] in failed_receipt_ids
    ]
    quarantine_df = spark.read.parquet(
        f"{get_latest_output_dir(spark, 'decrypted')}/outcome=quarantined"
    )
    assert rows(quarantine_df, "receipt_id", "key_id", "payload") == rows(
        failed_messages, "receipt_id", "key_id", "payload"
    )


def test_landing_preserves_all_message_fields(spark, data_dir):
    expected = []
    for message in read_input_records(data_dir, "queue_messages"):
        if isinstance(parsed := parse_json_value(message["body"]), dict):
            key_values = (
                parsed.get(name) for name in ("patient_id", "timestamp", "device_id")
            )
            expected.append(
                (
                    *(
                        value if isinstance(value, str) else None
                        for value in key_values
                    ),
                    ",".join(sorted(parsed)),
                )
            )
        elif parsed is not INVALID_JSON:
            expected.append((None,) * 4)

    assert_same_rows(rows(ingestion.land_queue_messages(spark, data_dir)), expected)


def test_landing_limits_file_size_and_writes_each_delivery_exactly_once(
    spark, tmp_path
):
    source = InputStream(spark, tmp_path, "queue_messages")
    landing = LandingWriter(
        spark, str(tmp_path / "raw"), str(tmp_path / "job"), records_per_file=4
    )
    valid_bodies = [
        make_message_body(f"patient {n}", make_timestamp()) for n in range(10)
    ]
    source.add(*(make_queue_message(n, body) for n, body in enumerate(valid_bodies)))
    await_all(first_run := landing.start(source.stream))
    source.add(make_queue_message(10, "not JSON"))
    await_all(landing.start(source.stream))
    mtimes_before_replay = get_data_file_mtimes(tmp_path)

    delete_last_commit(tmp_path / "job" / "progress")
    await_all(landing.start(source.stream))

    assert first_run.lastProgress.numInputRows == len(valid_bodies)
    assert get_data_file_mtimes(tmp_path) == mtimes_before_replay
    assert sorted(
        len(path.read_text().splitlines())
        for path in get_data_file_mtimes(tmp_path / "raw")
    ) == [2, 4, 4]
    assert rows(landing.lines(), "line") == [(body,) for body in valid_bodies]
    assert rows(landing.quarantined(), "receipt_id", "body") == [(10, "not JSON")]


def test_small_files_have_no_sidecar_files_and_share_read_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    messages = [
        make_queue_message(n, make_message_body(f"patient {n}", make_timestamp()))
        for n in range(5 * parallelism)
    ]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        lines_df = ingestion.land_queue_messages(
            spark, write_tables(tmp_path, queue_messages=messages), records_per_file=1
        )
        partition_ids = rows(lines_df.select(spark_partition_id()))

    files = [
        path
        for path in Path(get_latest_output_dir(spark, "landing"), "raw").rglob("*")
        if path.is_file()
    ]
    assert len(files) == len(partition_ids) == len(messages)
    assert len(set(partition_ids)) <= 2 * parallelism


def test_task_retry_leaves_no_duplicate_lines_or_partial_files(spark, tmp_path):
    @udf("string")
    def flaky_to_string(number):
        if number == 900 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("made-up crash")
        return str(number)

    day_col = expr("if(id % 2 = 0, DATE'2024-02-28', NULL) AS day")
    lines_df = spark.range(0, 1000, numPartitions=1).select(
        flaky_to_string("id").alias("line"), day_col
    )
    output_dir = tmp_path / "a b%"
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        write_lines(lines_df, str(output_dir), "day", lines_per_file=200)

    assert sorted(
        int(text) for (text,) in rows(read_lines(spark, str(output_dir)), "line")
    ) == list(range(1000))
    for partition_dir in output_dir.glob("day=*"):
        assert sorted(
            len(path.read_text().splitlines())
            for path in get_data_file_mtimes(partition_dir)
        ) == [100, 200, 200]


def test_files_per_trigger_scales_with_backlog_up_to_ceiling():
    assert [
        choose_files_per_trigger(backlog_size) for backlog_size in (0, 80, 81, 10**12)
    ] == [10, 10, 11, 1000]
    assert choose_files_per_trigger(10**12, file_limit=3, ceiling=3) == 3


def test_landing_restart_processes_every_delivery(spark, data_dir):
    messages = read_input_records(data_dir, "queue_messages")
    timestamps = [message["received_at"] for message in messages]
    midpoint = min(timestamps) + (max(timestamps) - min(timestamps)) // 2
    expected = Counter(
        (
            1 if row["received_at"] <= midpoint else 2,
            (
                "quarantined"
                if parse_json_value(row["body"]) is INVALID_JSON
                else "landed"
            ),
        )
        for row in messages
    )

    assert_same_rows(
        rows(recovery.land_queue_restart(spark, data_dir)),
        [(*key, n) for key, n in expected.items()],
    )


def test_scan_returns_one_row_per_non_blank_line(spark, data_dir):
    expected = rows(load_raw_readings(data_dir), "file_path", *READING_SCHEMA.names)

    assert_same_rows(rows(ingestion.scan_raw_files(spark, data_dir)), expected)


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_input_df(
        spark,
        "raw_files",
        [
            {
                "file_path": "a/../../escaped.json",
                "landed_at": make_timestamp(),
                "content": "{}",
            }
        ],
    )

    with pytest.raises(PySparkException, match="leaves the folder"):
        restore_files(files_df, str(tmp_path / "raw"))


def test_admission_reads_whole_files_oldest_first_within_limit(spark, data_dir):
    lines_by_file = group_records(load_raw_readings(data_dir), "file_path")

    result = records(ingestion.stream_file_admission(spark, data_dir))

    assert_same_rows(
        rows(result, "file_path", "record_count", "valid_count"),
        [
            (path, len(lines), sum(map(is_valid, lines)))
            for path, lines in lines_by_file.items()
        ],
    )
    sorted_admissions = sorted(
        (lines_by_file[row["file_path"]][0]["landed_at"], row["batch_id"])
        for row in result
    )
    batch_ids = [batch_id for _, batch_id in sorted_admissions]
    assert batch_ids == sorted(batch_ids)
    assert len(set(batch_ids)) > 1
    assert max(Counter(batch_ids).values()) <= result[0]["file_limit"]


def test_admission_orders_by_microsecond_landing_time_regardless_of_mtime(
    spark, tmp_path
):
    files = [
        {
            "file_path": f"vitals/{n * 7 % 30}.json",
            "landed_at": make_timestamp(microseconds=10 * n),
            "content": "{}",
        }
        for n in range(30)
    ]

    result_df = ingestion.stream_file_admission(
        spark, write_tables(tmp_path, raw_files=files[::-1]), file_limit=12
    )

    expected = [(file["file_path"], n // 12, 12) for n, file in enumerate(files)]
    assert_same_rows(rows(result_df, "file_path", "batch_id", "file_limit"), expected)


def test_large_backlog_keeps_listing_size_and_restarts_bounded(
    spark, tmp_path, monkeypatch
):
    files = [
        {
            "file_path": f"{n}.json",
            "landed_at": make_timestamp(minutes=n),
            "content": make_message_body("a", make_timestamp()),
        }
        for n in range(9)
    ]
    listing_sizes = []
    run_ids = set()
    original_record = AdmissionLog._record

    def record_spy(log, lines, batch_id):
        listing_sizes.append(
            len(
                list(
                    Path(get_latest_output_dir(spark, "replay"), "inbox").rglob(
                        "*.json"
                    )
                )
            )
        )
        run_ids.update(query.runId for query in spark.streams.active)
        original_record(log, lines, batch_id)

    monkeypatch.setattr(AdmissionLog, "_record", record_spy)
    admitted_df = ingestion.stream_file_admission(
        spark, write_tables(tmp_path, raw_files=files), file_limit=1, ceiling=1
    )

    assert rows(admitted_df, "file_path", "batch_id") == [
        (f"{n}.json", n) for n in range(9)
    ]
    assert listing_sizes == [1] + [2] * 8
    assert len(run_ids) == 5


def test_logs_hidden_user_paths_skipped_by_spark(spark, tmp_path, caplog):
    for name in (
        "a/b/_retry/one.json",
        ".two.json",
        "a/three.json",
        "_temporary/four.json",
        "a/_SUCCESS",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")

    assert rows(read_raw(spark, str(tmp_path)), "file_path") == [("a/three.json",)]
    assert [
        entry.args[0].removeprefix(f"file:{tmp_path}/") for entry in caplog.records
    ] == [".two.json", "a/b/_retry"]


def test_restart_admits_only_unprocessed_files_regardless_of_age(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    for name, day in [("first.json", 0), ("deep/down/last year.json", -365)]:
        file = {
            "file_path": name,
            "landed_at": make_timestamp(day=day),
            "content": make_message_body("a", make_timestamp()),
        }
        restore_files(make_input_df(spark, "raw_files", [file]), raw_dir)
        log = AdmissionLog(stream_raw(spark, raw_dir), str(tmp_path / "job"))
        await_all(log.start())

    assert rows(log.read(), "batch_id", "file_path") == [
        (0, "first.json"),
        (1, "deep/down/last year.json"),
    ]


def test_archive_inventory_counts_every_line(spark, data_dir):
    lines = [
        row | {"time": parse_iso_timestamp(row["timestamp"]) if is_valid(row) else None}
        for row in load_raw_readings(data_dir)
    ]
    expected = []
    for day, group in group_records(
        (row | {"day": row["time"] and row["time"].date()} for row in lines), "day"
    ).items():
        event_times = [row["time"] for row in group]
        day_stats = (
            (
                len(group_records(group, "patient_id")),
                min(event_times),
                max(event_times),
            )
            if day
            else (None,) * 3
        )
        expected.append(
            (day, len(group), len(group_records(group, "file_path")), *day_stats)
        )

    assert_same_rows(rows(ingestion.archive_raw_files(spark, data_dir)), expected)


def test_compaction_accumulates_raw_dirs_and_is_idempotent(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    for name in "ab":
        (tmp_path / name).mkdir()
        (tmp_path / name / "one.json").write_text(
            f"{make_message_body(name, make_timestamp(), heart_rate=999)}\nnot JSON {name}\r\n"
        )

    for name in ("a", "b", "a/"):
        archive.compact(f"{tmp_path}/{name}")

    assert rows(archive.readings(), "patient_id", "heart_rate", "event_time") == [
        (name, 999.0, make_timestamp()) for name in "ab"
    ]
    assert rows(archive.quarantined(), "file_path", "line") == [
        ("one.json", f"not JSON {name}") for name in "ab"
    ]
    assert rows(archive.inventory(), "line_count", "file_count") == [(2, 2)] * 2


def test_upsert_keeps_latest_version_of_each_reading(spark, data_dir, tmp_path):
    stored_readings = [
        *read_input_records(data_dir, "vital_readings"),
        make_reading(
            "tie",
            make_timestamp(),
            device_id=None,
            heart_rate=99.0,
            landed_at=make_timestamp(),
        ),
        *(
            make_reading("same arrival", make_timestamp(), heart_rate=rate)
            for rate in (math.nan, 70.0, 60.0, None)
        ),
    ]
    resent_message = make_queue_message(
        -1,
        make_message_body(
            "tie",
            make_timestamp(),
            device_id=None,
            timestamp="2024-02-28T12:00:00+02:00",
        ),
        make_timestamp(),
    )
    queued_messages = [*read_input_records(data_dir, "queue_messages"), resent_message]
    input_dir = write_tables(
        tmp_path, vital_readings=stored_readings, queue_messages=queued_messages
    )
    sources = [
        ("stored", "landed_at", stored_readings),
        ("queue", "received_at", load_queued_readings(input_dir)),
    ]
    versions = [
        row
        | {vital: None for vital in VITALS if row[vital] != row[vital]}
        | {
            "event_time": parse_iso_timestamp(row["timestamp"]),
            "arrived_at": row[arrival_column],
            "origin": origin,
        }
        for origin, arrival_column, readings in sources
        for row in filter(is_valid, readings)
    ]

    def get_precedence_key(row: dict) -> tuple:
        tiebreakers = (
            (row[name] is not None, row[name]) for name in (*VITALS, "age_group")
        )
        return row["arrived_at"], row["origin"] == "queue", *tiebreakers

    result_df = ingestion.upsert_readings(spark, input_dir)

    version_groups = group_records(
        versions, "patient_id", "device_id", "event_time"
    ).values()
    assert rows(result_df) == rows(
        [max(group, key=get_precedence_key) for group in version_groups],
        *result_df.columns,
    )
