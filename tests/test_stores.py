"""Tests for maintained tables and exports, whose loads may be rerun or reordered. Secrets are dummy values."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.build import (
    make_timestamp,
    make_readings_df,
    make_reading,
    summaries,
    make_window_summary,
    write_tables,
)
from tests.compare import get_latest_output_dir, rows
from wardlight import workspace
from wardlight.operators import privacy, records
from wardlight.plans.lateness import repair_late_windows
from wardlight.plans.records import SECRET_CONF, deidentify_readings, warehouse_load
from wardlight.sources.warehouse import Warehouse


def test_warehouse_load_writes_only_inserts_updates_and_deletes(spark, tmp_path):
    warehouse = Warehouse("orc", {"path": str(tmp_path / "target")}, writers=2)

    def load(rates: dict[int, float], load_id: int | None = None) -> list[tuple]:
        return rows(
            warehouse.load(
                spark.createDataFrame(list(rates.items()), "id long, rate double"),
                ["id"],
                load_id,
            )
        )

    load({1: 80.0}, load_id=5)
    assert load({1: 80.0, 2: 0.1 + 0.2, 3: 70.0}, load_id=5) == [
        (1, 80.0, 5),
        (2, 0.1 + 0.2, 5),
        (3, 70.0, 5),
    ]
    with pytest.raises(ValueError, match="higher id"):
        load({1: 150.0}, load_id=5)
    for _ in range(2):
        assert load({1: 150.0, 2: 0.3, 4: None}) == [
            (1, 150.0, 6),
            (2, 0.1 + 0.2, 5),
            (4, None, 6),
        ]

    assert rows(
        spark.read.orc(str(tmp_path / "target")).filter("load_id > 5"),
        "id",
        "is_withdrawn",
    ) == [
        (1, False),
        (3, True),
        (4, False),
    ]


def test_warehouse_export_requires_configured_secret(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, vital_readings=[make_reading("a", make_timestamp())]
    )
    warehouse_conf = {
        "spark.wardlight.warehouse.source": "orc",
        "spark.wardlight.warehouse.path": str(tmp_path / "target"),
    }

    with workspace.session_settings(spark, warehouse_conf):
        with pytest.raises(ValueError, match=SECRET_CONF):
            warehouse_load(spark, input_dir)
        with workspace.session_settings(spark, {SECRET_CONF: "made-up secret"}):
            warehouse_load(spark, input_dir)
            corrected_dir = write_tables(
                tmp_path,
                vital_readings=[make_reading("a", make_timestamp(), heart_rate=150.0)],
            )
            assert rows(warehouse_load(spark, corrected_dir), "avg_hr", "load_id") == [
                (150.0, 2)
            ]

    stored_df = spark.read.orc(str(tmp_path / "target"))
    assert (
        rows(stored_df, "event_month", "elapsed_days", "reading_count")
        == [(date(2024, 2, 1), 0, 1)] * 2
    )
    assert not {"patient_id", "event_date"} & set(stored_df.columns)


def test_pseudonyms_depend_on_secret_without_leaking_it_in_query_plan(spark, capsys):
    readings_df = make_readings_df(spark, [make_reading("a", make_timestamp())])

    first_df, second_df = (
        privacy.with_pseudonym(readings_df, secret)
        for secret in ("made-up secret", "another one")
    )

    assert rows(first_df, "pseudonym") != rows(second_df, "pseudonym")
    first_df.explain(extended=True)
    assert "made-up secret" not in capsys.readouterr().out
    with pytest.raises(ValueError):
        privacy.with_pseudonym(readings_df, "")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(5)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_job_leaves_only_outputs_in_checkpoint_dir(spark, data_dir):
    checkpoint_dir = Path(workspace.get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())

    with workspace.job_scope(spark):
        assert workspace.materialize(spark.range(5)).count() == 5
    deidentify_readings(spark, data_dir)

    assert set(checkpoint_dir.iterdir()) == paths_before | {
        Path(get_latest_output_dir(spark, "research"))
    }


def test_cluster_without_checkpoint_dir_raises():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
