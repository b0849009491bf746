"""CLI tests. Messages are synthetic, and one is intentionally malformed."""

import json

import pytest

from tests.build import (
    make_timestamp,
    make_message_body,
    make_readings_df,
    make_reading,
    write_tables,
)
from tests.compare import rows
from wardlight.cli import main
from wardlight.plans.catalog import QUERIES
from wardlight.sources.raw_files import read_raw


def test_land_ingests_minimal_messages_and_applies_retention(spark, tmp_path):
    (tmp_path / "source").mkdir()
    messages = [
        {
            "value": make_message_body("old", make_timestamp()),
            "received_at": "2024-02-28T10:00:00Z",
        },
        {"value": make_message_body("now", make_timestamp())},
    ]
    (tmp_path / "source" / "messages.json").write_text(
        "\n".join(map(json.dumps, messages))
    )
    source_args = [
        f"--source={tmp_path}/source",
        "--source-format=json",
        "--column=body=value",
    ]

    main(
        [
            "land",
            *source_args,
            f"--raw={tmp_path}/raw",
            f"--output={tmp_path}/out",
            "--keep-days=2",
            "--once",
        ]
    )

    assert rows(spark.read.parquet(f"{tmp_path}/out/archive/lines"), "line") == [
        (messages[0]["value"],)
    ]
    assert rows(read_raw(spark, f"{tmp_path}/raw"), "patient_id") == [("now",)]


@pytest.mark.parametrize(
    ("command", "table", "row_count"),
    [
        (["follow", "live-windows", "--slide=5min"], "settled", 1),
        (["follow", "closed-windows"], "windows", 5),
        (["follow", "late-readings"], "late", 1),
        (["follow", "bedside-board"], "board", 2),
        (["follow", "wear-sessions"], "closed", 1),
        (["archive"], "section=readings", 3),
    ],
)
def test_derived_tables_pick_up_new_raw_files(
    spark, tmp_path, command, table, row_count
):
    (tmp_path / "raw").mkdir()
    files = {
        "first.json": f"{make_message_body('a', make_timestamp())}\n{make_message_body('a', make_timestamp('11:00'))}",
        "late.json": make_message_body("b", make_timestamp("09:00")),
    }
    trigger_args = ["--once"] if command[0] == "follow" else []

    for name, content in files.items():
        (tmp_path / "raw" / name).write_text(content)
        main(
            [
                *command,
                *trigger_args,
                f"--raw={tmp_path}/raw",
                f"--output={tmp_path}/out",
            ]
        )

    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == row_count


def test_queries_are_listed_and_can_be_run(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path, vital_readings=[make_reading("a", make_timestamp())]
    )

    main(["queries"])
    main(
        [
            "query",
            "window_tumbling_summary",
            f"--data={input_dir}",
            f"--output={tmp_path}/result",
        ]
    )

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/result"), "patient_id", "reading_count"
    ) == [("a", 1)]


@pytest.mark.parametrize(
    "option",
    [
        "--window=5",
        "--window=soon",
        "--slide=1h",
        "--trees=0",
        "--publisher=no.such:thing",
        "--model=nowhere",
    ],
)
def test_invalid_options_exit_with_error(spark, tmp_path, option):
    with pytest.raises(SystemExit) as exc_info:
        main(["backfill", f"--raw={tmp_path}", f"--output={tmp_path}", option])

    assert exc_info.value.code
