"""Tests that task count scales with input size while task size stays bounded. All readings are synthetic."""

from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tests.build import (
    make_timestamp,
    make_message_body,
    get_data_file_mtimes,
    make_input_df,
    make_reading,
    summaries,
    make_arrow_table,
    make_window_summary,
    write_tables,
)
from tests.compare import assert_same_rows, get_latest_output_dir, rows, run_sql
from wardlight import workspace
from wardlight.models.forest import detect_anomalies_by_group
from wardlight.operators.readings import valid_readings
from wardlight.plans import inputs, trends, windows
from wardlight.streaming.queries import start_query
from wardlight.streaming.replay import Replay

READINGS = [
    make_reading(
        f"patient {n % 40}",
        make_timestamp(seconds=7 * n),
        heart_rate=60.0 + n * 37 % 90,
    )
    for n in range(1200)
]


@pytest.fixture
def ward(spark, tmp_path, monkeypatch) -> Iterator[str]:
    """Yield a data directory large enough for several tasks, with the session defaulting to one partition."""
    input_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table("vital_readings", READINGS),
        f"{input_dir}/vital_readings.parquet",
        row_group_size=100,
    )
    for limit_name in ("TASK_BYTES", "SPREAD_BYTES"):
        monkeypatch.setattr(workspace, limit_name, 8000, raising=False)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with workspace.session_settings(spark, single_partition_conf):
        yield input_dir


def count_nonempty_partitions(df: DataFrame) -> int:
    return len(set(rows(df.withColumn("task", spark_partition_id()), "task")))


def test_window_version_partitions_scale_with_input_size(spark, ward, monkeypatch):
    versions_df = inputs.load_hourly_versions(spark, ward)
    monkeypatch.undo()
    single_partition_df = inputs.load_hourly_versions(spark, ward)

    assert (
        count_nonempty_partitions(versions_df) > 4
        and count_nonempty_partitions(single_partition_df) == 1
    )
    assert_same_rows(rows(versions_df), rows(single_partition_df))


@pytest.mark.parametrize(
    ("own", "used"), [("1g", 16 * 2**20), ("2MB", 2 * 2**20), ("5000b", 5000)]
)
def test_session_max_partition_bytes_is_kept_only_if_below_limit(spark, own, used):
    conf_key = "spark.sql.files.maxPartitionBytes"

    with workspace.session_settings(spark, {conf_key: own}):
        with workspace.limit_partition_size(spark):
            assert spark.conf.get(conf_key) == str(used)
        assert spark.conf.get(conf_key) == own


def test_wear_session_backlog_is_sorted_in_multiple_partitions(
    spark, ward, monkeypatch
):
    partition_id = spark_partition_id().cast("string")
    monkeypatch.setattr(
        windows,
        "valid_readings",
        lambda stream_df: valid_readings(stream_df).withColumn(
            "device_id", partition_id
        ),
    )

    sessions = rows(
        windows.stream_wear_sessions(spark, ward), "device_id", "reading_count"
    )

    assert len({device_id for device_id, _ in sessions}) > 4
    assert sum(count for _, count in sessions) == len(READINGS)


def test_rolling_mean_partitions_scale_with_input_size(spark, ward):
    means_df = trends.rolling_smoothing(spark, ward)

    assert count_nonempty_partitions(means_df) > 4
    assert_same_rows(rows(means_df), rows(run_sql(ward, "rolling_smoothing")))


def test_group_scoring_tasks_scale_with_row_count(spark, ward):
    summary_rows = [
        make_window_summary(
            make_timestamp(minutes=n), f"patient {n % 40}", avg_hr=60.0 + n
        )
        for n in range(400)
    ]

    scored_df = detect_anomalies_by_group(
        summaries(spark, summary_rows), ["patient_id"], shard_size=40
    )

    rows_per_task = [pq.read_table(file).num_rows for file in scored_df.inputFiles()]
    assert sum(rows_per_task) == len(summary_rows) and max(rows_per_task) <= 120


def test_replay_reads_many_small_files_in_one_task(spark, tmp_path):
    files = [
        {
            "file_path": f"{n}.json",
            "landed_at": make_timestamp(),
            "content": make_message_body("a", make_timestamp()),
        }
        for n in range(200)
    ]
    replay, partition_ids = Replay(spark), []
    stream_df = replay.stream_files(
        make_input_df(spark, "raw_files", files), lit("all")
    ).select(spark_partition_id())
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_ids.extend(rows(batch_df))
    )

    with workspace.session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        replay.run(lambda trigger: start_query(spark, writer, str(tmp_path), trigger))

    assert partition_ids == [(0,)] * len(files)


def test_replay_input_is_written_in_bounded_size_files(spark, ward):
    assert windows.stream_late_readings(spark, ward).isEmpty()

    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in get_data_file_mtimes(Path(get_latest_output_dir(spark, "replay")))
    ]
    assert (
        sum(rows_per_file) == len(READINGS) and max(rows_per_file) <= len(READINGS) / 4
    )
