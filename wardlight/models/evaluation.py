"""Shared helpers for supervised models: reproducible predictions and holdout metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.sources.parquet import write_and_read

logger = logging.getLogger(__name__)


def round_prediction(prediction: Column) -> Column:
    """Round ``prediction`` to drop the digits that depend on summation order across tasks."""
    return F.round(prediction, 6)


def save_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write a small DataFrame of holdout metrics to ``<model_dir>/metrics`` and log each row."""
    for row in write_and_read(metrics, f"{model_dir}/metrics").collect():
        logger.info("%s: %s", model_dir, row.asDict())
