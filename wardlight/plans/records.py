"""Longitudinal records and their de-identified exports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import privacy, records
from wardlight.plans import inputs
from wardlight.sources.parquet import iter_partitions, write_and_read
from wardlight.sources.stores import DailyRecordTable
from wardlight.sources.warehouse import Warehouse
from wardlight.workspace import new_scratch_path, scratch

logger = logging.getLogger(__name__)

# Spark redacts configs with "secret" in their key from its logs. The demo fallback is not secure.
SECRET_CONF = "spark.wardlight.pseudonym.secret"
DEMO_SECRET = "demo-only"


def patient_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily patient records with one incremental load per landing date; late readings update earlier days."""
    base_path = new_scratch_path(spark, "daily-records")
    loads = write_and_read(
        records.aggregate_daily_loads(inputs.load_usable_readings(spark, data_dir)),
        f"{base_path}/loads",
        "landed_date",
    )
    table = DailyRecordTable(spark, f"{base_path}/records")
    for load in iter_partitions(loads, "landed_date"):
        table.merge(load)
    return table.read()


def deidentify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export usable readings for research, partitioned by month, without patient IDs, device IDs or exact times."""
    with scratch(spark) as materialize:
        deidentified = privacy.to_deidentified_readings(
            inputs.load_usable_readings(spark, data_dir),
            _get_secret(spark),
            materialize,
        )
        return write_and_read(
            deidentified, new_scratch_path(spark, "research"), "event_month"
        )


def warehouse_load(
    spark: SparkSession, data_dir: str, load_id: int | None = None
) -> DataFrame:
    """Load de-identified daily records into the session's warehouse and return the stored records.

    Only new and changed records are written, under ``load_id``, which defaults to the warehouse's next load ID.
    If no warehouse is configured, records go to a Parquet table in the shared directory, ready for a bulk copy.
    """
    warehouse = Warehouse.from_session(spark)
    secret = _get_secret(spark)
    if warehouse is None:
        warehouse = Warehouse("parquet", {"path": new_scratch_path(spark, "warehouse")})
    elif secret == DEMO_SECRET:
        raise ValueError(f"set {SECRET_CONF} before records leave for a warehouse")
    daily_records = records.merge_records(
        records.loads_to_records(
            records.aggregate_daily_loads(inputs.load_usable_readings(spark, data_dir))
        )
    )
    deidentified = privacy.to_deidentified_daily_records(
        records.format_records(daily_records), secret
    )
    key_columns = ["pseudonym", "event_month", "elapsed_days"]
    return warehouse.load(deidentified, key_columns, load_id)


def _get_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_CONF, DEMO_SECRET)
    if secret == DEMO_SECRET:
        logger.warning(
            "%s is not set, so anyone can work out these pseudonyms", SECRET_CONF
        )
    return secret
