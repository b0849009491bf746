"""Monitor settings and their defaults."""

from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

TRIGGER_INTERVAL = timedelta(seconds=30)
FILES_PER_TRIGGER = 10
# Upper bound on files per trigger when catching up on a backlog.
MAX_FILES_PER_TRIGGER = 1000
RECORDS_PER_FILE = 100

# Time bucket size for trends and predictions.
SLOT_DURATION = timedelta(minutes=5)

# A forest has fewer than two nodes per sampled row, so this caps the size of the model sent to each scoring task.
MAX_SAMPLED_ROWS = 1_000_000


@dataclass(frozen=True)
class Windowing:
    """Settings for epoch-aligned event-time windows with an inclusive start and an exclusive end."""

    length: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(minutes=1)
    watermark_delay: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if not timedelta(seconds=1) <= self.slide <= self.length:
            raise ValueError(
                "the slide must be at least one second and at most the window's length"
            )
        if self.watermark_delay < timedelta(0):
            raise ValueError("the watermark delay cannot be negative")


SLIDING = Windowing()
TUMBLING = Windowing(slide=SLIDING.length)


@dataclass(frozen=True)
class Limits:
    """Alert limits for window means. A mean equal to a limit is not a breach."""

    heart_rate_min: float = 50
    heart_rate_max: float = 120
    glucose_min: float = 70
    glucose_max: float = 180
    bp_systolic_max: float = 140
    bp_diastolic_max: float = 90
    spo2_min: float = 92


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class ForestSettings:
    """Isolation Forest hyperparameters: forest size, fraction of rows to flag and minimum training rows."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42
    min_rows: int = 5

    def __post_init__(self) -> None:
        if self.trees < 1 or min(self.sample_size, self.min_rows) < 2:
            raise ValueError("a forest needs at least one tree and two rows")
        if self.trees * self.sample_size > MAX_SAMPLED_ROWS:
            raise ValueError(f"a forest may sample at most {MAX_SAMPLED_ROWS} rows")
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")


DEFAULT_FOREST_SETTINGS = ForestSettings()


class AlertStyle(StrEnum):
    """Controls how findings are formatted and how missing vitals are handled.

    ``DETAILED`` skips missing vitals and produces labels with units and full alerts. ``BRIEF`` treats a
    missing vital as zero, so that a sensor dropout raises an alert, and produces short text for pagers.
    """

    DETAILED = "detailed"
    BRIEF = "brief"


@dataclass(frozen=True)
class MonitorSettings:
    """Settings that determine the monitor's findings. ``clean`` sets implausible values to null first."""

    windowing: Windowing = SLIDING
    limits: Limits = DEFAULT_LIMITS
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS
    style: AlertStyle = AlertStyle.DETAILED
    clean: bool = False


DEFAULT_MONITOR_SETTINGS = MonitorSettings()
