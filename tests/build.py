"""Builders for small test inputs. All patients, readings and keys are synthetic."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.schema import READING_SCHEMA, SUMMARY_SCHEMA
from wardlight.sources.tables import SCHEMAS

HEALTHY_VITALS = {
    "heart_rate": 80.0,
    "bp_systolic": 120.0,
    "bp_diastolic": 80.0,
    "glucose": 100.0,
    "spo2": 98.0,
}


def make_timestamp(
    time_of_day: str = "10:00", day: int = 0, **offset: float
) -> datetime:
    """Return a naive UTC timestamp: ``time_of_day`` on 2024-02-28, plus ``day`` days and any ``timedelta`` offset."""
    return datetime.fromisoformat(f"2024-02-28T{time_of_day}") + timedelta(
        days=day, **offset
    )


def make_reading(patient_id: str | None, time: datetime, **overrides: object) -> dict:
    """Build a healthy adult's reading that lands one second after its event time, then apply ``overrides``."""
    return {
        "patient_id": patient_id,
        "age_group": "adult",
        **HEALTHY_VITALS,
        "timestamp": f"{time.isoformat()}+00:00",
        "device_id": f"DEV-{patient_id}",
        "anomaly_type": None,
        "landed_at": time + timedelta(seconds=1),
    } | overrides


def make_message_body(patient_id: object, time: datetime, **overrides: object) -> str:
    """Serialize a `make_reading` record as a device's JSON payload."""
    reading = make_reading(patient_id, time, **overrides)
    return json.dumps(
        {name: reading[name] for name in [*READING_SCHEMA.names, *overrides]}
    )


def make_queue_message(
    receipt_id: int,
    body: str,
    received_at: datetime | None = None,
    message_id: str | None = None,
) -> dict:
    """Build a queue message row."""
    received_at = received_at or make_timestamp()
    return {
        "receipt_id": receipt_id,
        "message_id": message_id or f"message-{receipt_id}",
        "sent_at": received_at,
        "received_at": received_at,
        "body": body,
    }


def make_window_summary(
    start: datetime | None = None, patient_id: str = "a", **overrides: object
) -> dict:
    """Build a healthy adult's window summary, then apply ``overrides``."""
    start = start or make_timestamp()
    return {
        "patient_id": patient_id,
        "age_group": "adult",
        "window_start": start,
        "window_end": start + timedelta(minutes=5),
        "avg_hr": 80.0,
        "avg_bp_systolic": 120.0,
        "avg_bp_diastolic": 80.0,
        "avg_glucose": 100.0,
        "avg_spo2": 98.0,
        "reading_count": 1,
        "max_hr": 80.0,
        "max_glucose": 100.0,
        "max_bp_systolic": 120.0,
    } | overrides


def make_arrow_table(name: str, rows: Iterable[dict] = ()) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of the input table ``name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from `make_reading` rows."""
    return make_input_df(spark, "vital_readings", rows)


def summaries(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from `make_window_summary` rows."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SUMMARY_SCHEMA))
    )


class InputStream:
    """A file stream source with an input table's schema, to which tests add one batch at a time."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, name: str = "vital_readings"
    ) -> None:
        self._folder, self._name = base_dir / "feed", name
        self._folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self._folder))

    def add(self, *rows: dict) -> None:
        """Write ``rows`` to a new Parquet file in the stream's source directory."""
        pq.write_table(
            make_arrow_table(self._name, rows),
            self._folder / f"{uuid.uuid4().hex}.parquet",
        )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete a stopped query's last commit so it replays that batch, as if it had crashed just before committing."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint_dir / "commits").iterdir()
        if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)


@contextmanager
def interrupted(
    owner: object, step: str, after: int = 0, seen_as: type = InterruptedError
) -> Iterator[None]:
    """Expect the block to be ended by a made-up crash, when ``owner.step`` has been called ``after`` times."""
    original = getattr(owner, step)
    call_counter = count()

    def inject_failure(*args: object) -> object:
        if next(call_counter) == after:
            raise InterruptedError("made-up crash")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        seen_as, match="made-up crash"
    ):
        patch.setattr(owner, step, inject_failure)
        yield


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every data file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
