"""Tests for redelivery, repair, compaction and retention, including failure recovery. All input is synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tests.build import (
    InputStream,
    make_timestamp,
    make_message_body,
    get_data_file_mtimes,
    make_queue_message,
    delete_last_commit,
    interrupted,
    make_readings_df,
    make_arrow_table,
)
from tests.compare import records, rows
from tests.plain import is_valid
from wardlight.plans import alerts
from wardlight.sources import folders
from wardlight.sources import retirement as retiring
from wardlight.sources.raw_files import stream_raw
from wardlight.sources.retirement import RawFileRetention
from wardlight.streaming.admission import AdmissionLog
from wardlight.streaming.landing import LandingWriter
from wardlight.streaming.queries import await_all


@pytest.mark.parametrize(
    "step",
    [
        (folders, "mark", 0),
        (folders, "move", 1),
        (retiring, "checksum", 0),
        (folders, "move", 2),
    ],
    ids=["written", "half in place", "archived", "checked"],
)
def test_landing_and_retention_resume_without_data_loss_or_duplicates(
    spark, tmp_path, step
):
    source = InputStream(spark, tmp_path, "queue_messages")
    retention = RawFileRetention(spark, f"{tmp_path}/archive", keep_days=2)
    landing = LandingWriter(
        spark, f"{tmp_path}/raw", f"{tmp_path}/job", retirement=retention
    )
    old_body, new_body, late_body = (
        make_message_body(name, make_timestamp()) for name in ("old", "new", "late")
    )

    source.add(
        make_queue_message(1, old_body),
        make_queue_message(2, old_body),
        make_queue_message(3, "{broken"),
        make_queue_message(4, new_body, make_timestamp(day=2)),
    )
    with interrupted(*step, seen_as=StreamingQueryException):
        await_all(landing.start(source.stream))
    await_all(landing.start(source.stream))
    delete_last_commit(tmp_path / "job" / "progress")
    await_all(landing.start(source.stream))
    source.add(
        make_queue_message(5, late_body),
        make_queue_message(6, "{broken", make_timestamp(day=3)),
    )
    await_all(landing.start(source.stream))

    archived_rows = rows(retention.lines(), "file_path", "line")
    original_lines = "".join(
        path.read_text()
        for path in get_data_file_mtimes(tmp_path / "archive" / "originals")
    ).splitlines()
    assert (
        Counter(line for _, line in archived_rows)
        == Counter(original_lines)
        == {old_body: 2, late_body: 1}
    )
    assert all(
        path.startswith("received_date=2024-02-28/batch-") for path, _ in archived_rows
    )
    assert rows(landing.lines(), "line") == [(new_body,)]
    assert rows(landing.quarantined(), "receipt_id") == [(3,), (6,)]
    assert [path.name for path in (tmp_path / "raw").glob("received_date=*")] == [
        "received_date=2024-03-01"
    ]


def test_partition_is_archived_only_after_consumers_have_read_it(spark, tmp_path):
    source = InputStream(spark, tmp_path, "queue_messages")
    raw_dir = f"{tmp_path}/raw files"
    source.add(make_queue_message(1, make_message_body("a", make_timestamp())))
    await_all(LandingWriter(spark, raw_dir, f"{tmp_path}/job").start(source.stream))
    consumer = AdmissionLog(
        stream_raw(spark, raw_dir, remember=timedelta(days=1)), f"{tmp_path}/follower"
    )
    retention = RawFileRetention(
        spark, f"{tmp_path}/archive", 1, followers=[f"{consumer.folder}/progress"]
    )

    retention.retire(raw_dir, date(2025, 1, 1))
    assert retention.lines().isEmpty()
    await_all(consumer.start())
    retention.retire(raw_dir, date(2025, 1, 1))
    await_all(consumer.start())

    assert rows(retention.lines(), "file_path") == rows(consumer.read(), "file_path")
    assert not get_data_file_mtimes(tmp_path / "raw files")
