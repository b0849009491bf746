"""Backlog processing avoids redundant work as the backlog grows. All readings are synthetic."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, udf

from tests.build import make_timestamp, make_reading, write_tables
from tests.compare import get_latest_output_dir, rows
from wardlight import workspace
from wardlight.models import leaf_index
from wardlight.models.trees import Trees
from wardlight.plans import recovery
from wardlight.sources import folders, retirement
from wardlight.sources.parquet import replace_partitions
from wardlight.sources.raw_files import list_hidden_entries, read_lines
from wardlight.streaming.queries import start_query
from wardlight.streaming.replay import Replay


def get_state_file_formats(output_dir: Path) -> set[str]:
    """Return the state store file extensions under ``output_dir``: ``.zip`` (snapshot) and/or ``.changelog``."""
    return {path.suffix for path in (output_dir / "progress" / "state").rglob("*")} & {
        ".zip",
        ".changelog",
    }


def test_large_backlog_uses_multiple_state_partitions(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path,
        vital_readings=[
            make_reading(f"patient {n}", make_timestamp(seconds=n)) for n in range(300)
        ],
    )
    monkeypatch.setattr(workspace, "TASK_BYTES", 3000)

    with workspace.session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert recovery.monitor_restart(spark, input_dir).count() == 5 * 300

    assert (
        len(
            list(
                Path(get_latest_output_dir(spark, "monitor")).glob(
                    "progress/state/0/[0-9]*"
                )
            )
        )
        > 1
    )


@pytest.mark.parametrize(
    ("sample_size", "spread"), [(2, 9), (256, 0), (256, 9), (2000, 9)]
)
def test_leaf_index_scores_match_tree_traversal(sample_size, spread, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(80, spread, (6000, 5)).round()
    samples = rng.integers(len(points), size=(7, sample_size))
    indexed, unindexed = (
        Trees.grow(points, samples, np.arange(7), 7, seed=1) for _ in range(2)
    )
    # Use integer thresholds so that some rows fall exactly on a split.
    for trees in (indexed, unindexed):
        np.floor(trees.split, out=trees.split)
    points[:4] = [[np.inf], [-np.inf], [np.nan], [1e308]]
    with monkeypatch.context() as patch:
        patch.setattr(leaf_index, "MAX_INDEX_BYTES", 0)
        traversal_scores = unindexed.scores(points)

    monkeypatch.delattr(Trees, "_walk")

    assert indexed.scores(points).tolist() == traversal_scores.tolist()


@pytest.fixture
def due(tmp_path) -> Path:
    """Create an expired date partition containing three lines."""
    (partition_dir := tmp_path / "raw" / "received_date=2024-02-28").mkdir(parents=True)
    (partition_dir / "lines.txt").write_text("1\n2\n2\n")
    return partition_dir


def test_retention_reads_expired_partition_once(spark, tmp_path, due, monkeypatch):
    lines_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda line: lines_read.add(1) or line).asNondeterministic()
    monkeypatch.setattr(
        retirement,
        "read_lines",
        lambda *args: read_lines(*args).withColumn("line", counting_udf("line")),
    )
    retention = retirement.RawFileRetention(spark, f"{tmp_path}/archive", keep_days=1)

    retention.retire(str(due.parent), date(2025, 1, 1))

    assert rows(retention.lines(), "line") == [("1",), ("2",), ("2",)]
    assert lines_read.value == 3 and not due.exists()


@pytest.mark.parametrize(
    "damage", [lambda df: df.filter("line != '1'"), lambda df: df.replace("1", "3")]
)
def test_retention_keeps_partition_if_archive_is_incomplete(
    spark, tmp_path, due, monkeypatch, damage
):
    monkeypatch.setattr(
        retirement,
        "replace_partitions",
        lambda df, *args: replace_partitions(damage(df), *args),
    )

    with pytest.raises(RuntimeError, match="does not hold all lines"):
        retirement.RawFileRetention(spark, f"{tmp_path}/archive", keep_days=1).retire(
            str(due.parent), date(2025, 1, 1)
        )

    assert (due / "lines.txt").exists()


def test_replay_splits_single_partition_input_across_tasks(spark, tmp_path):
    replay, task_row_counts = Replay(spark), []
    texts_df = spark.range(0, 120_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    tasks_df = replay.stream_rows(texts_df, lit("all")).select(
        spark_partition_id().alias("task")
    )
    writer = tasks_df.writeStream.foreachBatch(
        lambda batch_df, _: task_row_counts.extend(
            rows(batch_df.groupBy("task").count())
        )
    )

    with workspace.session_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        replay.run(lambda trigger: start_query(spark, writer, str(tmp_path), trigger))

    assert (
        len(task_row_counts) > 2
        and sum(count for _, count in task_row_counts) == 120_000
    )


def test_mounted_raw_dir_is_not_relisted_per_level(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw 100%"
    for name in (
        "a/b/c.json",
        "a/b/.c.json.crc",
        "a/b/_d.json",
        "a/.e/_f.json",
        "_staging/_g.json",
        "h.json",
    ):
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_text("{}")
    expected = [f"file:{raw_dir}/a/.e", f"file:{raw_dir}/a/b/_d.json"], 10
    with monkeypatch.context() as patch:
        patch.setattr(folders, "mounted", lambda *_: None, raising=False)
        assert (
            list_hidden_entries(spark, str(raw_dir)),
            folders.size(spark, str(raw_dir)),
        ) == expected

    monkeypatch.delattr(folders, "matching")

    assert (
        list_hidden_entries(spark, str(raw_dir)),
        folders.size(spark, str(raw_dir)),
    ) == expected
