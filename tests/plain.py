"""Pure Python reference implementations of the jobs, written for clarity rather than performance."""

import json
import math
import random
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean

from tests.compare import read_input_records
from wardlight.schema import READING_SCHEMA, VITALS

INVALID_JSON = object()

Point = Sequence[float]


def parse_json_value(text: str) -> object:
    """Parse ``text`` as a single JSON value, returning `INVALID_JSON` on failure."""
    try:
        return json.loads(text)
    except ValueError:
        return INVALID_JSON


def parse_reading_fields(text: str) -> dict:
    """Parse the ten typed reading fields from ``text``. All are null if it is not a JSON object."""
    payload = parse_json_value(text)
    fields = dict.fromkeys(READING_SCHEMA.names)
    for name in fields.keys() & (payload if isinstance(payload, dict) else ()):
        if name in VITALS:
            fields[name] = (
                float(payload[name]) if type(payload[name]) in (int, float) else None
            )
        elif isinstance(payload[name], str):
            # UTF-8 cannot encode unpaired surrogates, so they are replaced with question marks.
            fields[name] = payload[name].encode(errors="replace").decode()
        elif payload[name] is not None:
            fields[name] = json.dumps(payload[name])
    return fields


def parse_iso_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO-8601 date and time into a naive UTC datetime, returning None if invalid."""
    if not re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text or ""):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def is_valid(reading: dict) -> bool:
    return (
        reading["patient_id"] is not None
        and parse_iso_timestamp(reading["timestamp"]) is not None
    )


def load_queued_readings(data_dir: str | Path) -> list[dict]:
    """Load every queue message in ``data_dir`` along with its parsed reading fields."""
    return [
        message | parse_reading_fields(message["body"])
        for message in read_input_records(data_dir, "queue_messages")
    ]


def load_raw_readings(data_dir: str | Path) -> list[dict]:
    """Parse each non-blank raw file line in ``data_dir`` into a reading with its file path and landing time."""
    return [
        {
            "file_path": file["file_path"],
            "landed_at": file["landed_at"],
            **parse_reading_fields(line),
        }
        for file in read_input_records(data_dir, "raw_files")
        for line in file["content"].split("\n")
        if line.strip()
    ]


def is_within_rank_tolerance(
    estimate: float, values: Sequence[float], quantile: float, tolerance: float = 0.005
) -> bool:
    """Check that ``estimate`` matches the given quantile of ``values`` within a relative rank error of ``tolerance``."""
    sorted_values, count = sorted(values), len(values)
    rank_bounds = math.floor((quantile - tolerance) * count), math.ceil(
        (quantile + tolerance) * count + 1
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in rank_bounds)
    return low <= estimate <= high


def mean_path_length(n_rows: int) -> float:
    """Return the mean path length of an isolation tree built on ``n_rows`` rows."""
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def isolation_scores(
    points: Sequence[Point], n_trees: int = 100, sample_size: int = 256
) -> list[float]:
    """Score ``points`` with a recursively built Isolation Forest that uses its own random number generator."""
    rng, sample_size = random.Random(1), min(sample_size, len(points))

    def build_tree(sample: list[Point], depth: int) -> Callable[[Point], float]:
        splittable_features = [
            feature
            for feature in range(len(sample[0]))
            if len({point[feature] for point in sample}) > 1
        ]
        if not splittable_features or depth >= math.log2(sample_size):
            return lambda _: depth + mean_path_length(len(sample))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(
            min(point[feature] for point in sample),
            max(point[feature] for point in sample),
        )
        left = build_tree(
            [point for point in sample if point[feature] <= threshold], depth + 1
        )
        right = build_tree(
            [point for point in sample if point[feature] > threshold], depth + 1
        )
        return lambda point: (
            left(point) if point[feature] <= threshold else right(point)
        )

    path_length_fns = [
        build_tree(rng.sample(points, sample_size), 0) for _ in range(n_trees)
    ]
    return [
        -(
            2
            ** (
                -fmean(path_length(point) for path_length in path_length_fns)
                / mean_path_length(sample_size)
            )
        )
        for point in points
    ]
