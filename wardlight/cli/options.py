"""Shared CLI argument groups and helpers that build settings from the parsed arguments."""

import inspect
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable
from dataclasses import fields
from datetime import date, timedelta

import pandas as pd

from wardlight.settings import (
    FILES_PER_TRIGGER,
    RECORDS_PER_FILE,
    TRIGGER_INTERVAL,
    ForestSettings,
    Limits,
    MonitorSettings,
    AlertStyle,
    Windowing,
)
from wardlight.sources.daily_batches import TARGET_FILE_BYTES
from wardlight.sources.raw_files import UNLIMITED_FILE_AGE

# Each settings field maps to a CLI option of the same name, unless overridden in _OPTION_NAMES.
_SETTING_GROUPS = {"windowing": Windowing, "limits": Limits, "forest": ForestSettings}
_OPTION_NAMES = {"length": "window"}


def build_monitor_settings(args: Namespace) -> MonitorSettings:
    """Build `MonitorSettings` from the arguments registered by `add_settings`."""
    groups = {
        name: build_settings_group(settings_cls, args)
        for name, settings_cls in _SETTING_GROUPS.items()
    }
    return MonitorSettings(**groups, style=args.style, clean=args.clean)


def build_settings_group(settings_cls: type, args: Namespace) -> object:
    """Build one settings dataclass, such as `Windowing`. Exit with an error message if validation fails."""
    try:
        return settings_cls(
            **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
        )
    except ValueError as error:
        raise SystemExit(f"invalid settings: {error}") from error


def add_folders(command: ArgumentParser) -> None:
    """Add the raw input and output directory options."""
    command.add_argument(
        "--raw", required=True, help="the folder of raw JSON-lines files"
    )
    add_output(command)


def add_output(command: ArgumentParser) -> None:
    """Add the output directory option."""
    command.add_argument(
        "--output", required=True, help="the folder for this job's results and progress"
    )


def add_landing(command: ArgumentParser) -> None:
    """Add the landing options: message source, records per file and raw file retention."""
    group = command.add_argument_group("landing")
    group.add_argument(
        "--source",
        help="the path from which messages are streamed, if the source has one",
    )
    group.add_argument(
        "--source-format", default="parquet", help="a Spark streaming source"
    )
    group.add_argument(
        "--source-option", type=_parse_key_value, action="append", metavar="NAME=VALUE"
    )
    group.add_argument(
        "--column",
        type=_parse_key_value,
        action="append",
        metavar="OURS=THEIRS",
        help="such as body=value",
    )
    group.add_argument(
        "--records-per-file", type=int, default=RECORDS_PER_FILE, help="0 for no limit"
    )
    group.add_argument(
        "--keep-days",
        type=_parse_positive_int,
        help="retire raw folders that are so many days old",
    )
    group.add_argument(
        "--archive", help="where retired folders go, instead of <output>/archive"
    )
    group.add_argument(
        "--wait-for",
        action="append",
        default=[],
        metavar="PROGRESS",
        help="retire only what this stream has read",
    )


def add_trigger(command: ArgumentParser) -> None:
    """Add the mutually exclusive streaming trigger options."""
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--trigger",
        type=_parse_duration,
        default=TRIGGER_INTERVAL,
        help="how often to look for input",
    )
    group.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )


def add_intake(command: ArgumentParser) -> None:
    """Add the file source options: maximum files per trigger and maximum file age."""
    command.add_argument(
        "--files-per-trigger",
        type=int,
        default=FILES_PER_TRIGGER,
        help="0 for no limit",
    )
    command.add_argument(
        "--remember",
        type=_parse_duration,
        default=UNLIMITED_FILE_AGE,
        help="forget, and pass over, older files",
    )


def add_file_size(command: ArgumentParser) -> None:
    """Add the target file size option for compaction."""
    command.add_argument(
        "--target-mb",
        type=_parse_positive_int,
        default=TARGET_FILE_BYTES // 2**20,
        help="size of a file",
    )


def add_outbox(command: ArgumentParser) -> None:
    """Add options for using an external outbox instead of the monitor's own."""
    group = command.add_argument_group(
        "another outbox", "Its redeliveries are logged in <output>/redeliveries."
    )
    group.add_argument("--outbox", help="a Parquet table like alert_outbox")
    group.add_argument(
        "--attempts",
        help="a Parquet table like alert_attempts, with the offers made so far",
    )


def add_settings(command: ArgumentParser) -> None:
    """Add options for all `MonitorSettings` fields."""
    command.add_argument(
        "--style",
        type=AlertStyle,
        choices=list(AlertStyle),
        default=AlertStyle.DETAILED,
        help="wording of findings",
    )
    command.add_argument(
        "--clean", action="store_true", help="blank impossible values before averaging"
    )
    for title in _SETTING_GROUPS:
        _add_settings_group(command, title)


def add_windowing(command: ArgumentParser) -> None:
    """Add the window duration, slide duration and watermark delay options."""
    _add_settings_group(command, "windowing")


def _add_settings_group(command: ArgumentParser, title: str) -> None:
    group = command.add_argument_group(
        title, get_docstring_summary(_SETTING_GROUPS[title])
    )
    for field in fields(_SETTING_GROUPS[title]):
        name = _OPTION_NAMES.get(field.name, field.name).replace("_", "-")
        arg_type, metavar = (
            (_parse_duration, "DURATION")
            if field.type is timedelta
            else (field.type, "NUMBER")
        )
        group.add_argument(
            f"--{name}",
            dest=field.name,
            type=arg_type,
            metavar=metavar,
            default=field.default,
            help="%(default)s",
        )


def add_model(command: ArgumentParser) -> None:
    """Add the option for loading a saved forest model."""
    command.add_argument(
        "--model",
        help="score with the forest that 'train' saved here instead of refitting",
    )


def add_alerts(command: ArgumentParser) -> None:
    """Add the alert publishing options."""
    group = command.add_argument_group(
        "alerts", "Without a publisher or a dry run, alerts stay in the outbox."
    )
    target = group.add_mutually_exclusive_group()
    target.add_argument(
        "--publisher",
        type=_import_object,
        metavar="MODULE:NAME",
        help="called for each alert",
    )
    target.add_argument(
        "--dry-run", action="store_true", help="record alerts in <output>/published"
    )
    group.add_argument(
        "--fail-fast", action="store_true", help="stop when an alert is not accepted"
    )


def add_data(command: ArgumentParser) -> None:
    """Add the input table directory option."""
    command.add_argument("--data", required=True, help="the folder of the input tables")


def add_date(command: ArgumentParser) -> None:
    """Add the date option for an incremental load."""
    command.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the UTC date of landing to load",
    )


def add_result(command: ArgumentParser) -> None:
    """Add the optional output path for query results."""
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )


def make_choice_argument(
    choices: Iterable[str], help_text: str
) -> Callable[[ArgumentParser], object]:
    """Return a function that adds the positional argument ``name``, restricted to ``choices``."""
    return lambda command: command.add_argument(
        "name", choices=list(choices), metavar="name", help=help_text
    )


def get_docstring_summary(obj: Callable) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0]


def _parse_duration(text: str) -> timedelta:
    duration = pd.to_timedelta(text, errors="coerce")
    if pd.isna(duration) or not text[-1].isalpha():
        raise ArgumentTypeError(
            f"expected a duration such as '5 minutes' or 30s, not {text!r}"
        )
    return duration.to_pytimedelta()


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a whole number from 1, not {text!r}")
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _import_object(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ArgumentTypeError(f"cannot import {name}: {error}") from error
