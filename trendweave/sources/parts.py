"""Storage layout of a warehouse table: ``<table>/<partition>=<date>/stored_part=<stamp>-<kind>``.

Each write adds one folder to every date partition it touches, using a single rename. Folders are never
modified or moved afterwards. Readers therefore see a partition either before or after a write, and can
finish reading while later writes are in progress.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from trendweave.sources.files import FileSystemClient

PART = "stored_part"

# Part kinds: a full overwrite of the date partition, appended rows, and ranked upserts.
WHOLE = "whole"
ADDED = "added"
CHANGES = "changes"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATE_PATTERN = rf"(\d{{4}}-\d\d-\d\d|{_NULL_PARTITION})"


@dataclass(frozen=True)
class Part:
    """The folder one write created for one ``day``. ``stamp`` (epoch ms) increases with every write to that day."""

    table_folder: str
    partition: str
    day: date | None
    stamp: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.stamp}-{self.kind}"

    @property
    def path(self) -> str:
        return f"{self.table_folder}/{partition_folder_name(self.partition, self.day)}/{PART}={self.name}"


def partition_folder_name(partition_col: str, day: date | None) -> str:
    return f"{partition_col}={day or _NULL_PARTITION}"


def list_partition_dates(
    files: FileSystemClient, folder: str, partition_col: str
) -> set[date | None]:
    """Return the dates that have a partition folder under ``folder``."""
    split_names = (name.partition("=") for name in files.names_in(folder))
    return {
        _parse_partition_date(value)
        for column, _, value in split_names
        if column == partition_col
    }


def list_parts(
    files: FileSystemClient,
    folder: str,
    partition_col: str,
    days: Collection[date | None] | None = None,
) -> list[Part]:
    """Return a table's parts, oldest first. If ``days`` is given, only those partitions are listed."""
    date_glob = (
        "*"
        if days is None
        else "{" + ",".join(str(day or _NULL_PARTITION) for day in days) + "}"
    )
    paths = files.matching(folder, f"{partition_col}={date_glob}/{PART}=*")
    parsed_paths = (
        re.search(rf"={_DATE_PATTERN}/{PART}=(\d+)-(\w+)\Z", path).groups()
        for path in paths
    )
    parts = (
        Part(folder, partition_col, _parse_partition_date(day), int(stamp), kind)
        for day, stamp, kind in parsed_paths
    )
    return sorted(parts, key=lambda part: part.stamp)


def group_folders_by_size(
    files: FileSystemClient, day_by_folder: Mapping[str, date | None], max_bytes: int
) -> list[list[str]]:
    """Pack folders into one or more groups without splitting a date. Only a single-date group can exceed ``max_bytes``."""
    groups, group_bytes = [[]], 0
    for _, day_folders in groupby(
        sorted(day_by_folder, key=lambda folder: str(day_by_folder[folder])),
        day_by_folder.get,
    ):
        folders = list(day_folders)
        day_bytes = sum(map(files.total_size, folders))
        if groups[-1] and group_bytes + day_bytes > max_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1] += folders
        group_bytes += day_bytes
    return groups


def get_superseded_stamps(parts: Sequence[Part]) -> dict[Part, int]:
    """Map each superseded part to the stamp of the ``WHOLE`` part that replaced it."""
    overwrite_stamps, superseded = {}, {}
    for part in reversed(parts):
        if part.day in overwrite_stamps:
            superseded[part] = overwrite_stamps[part.day]
        if part.kind == WHOLE:
            overwrite_stamps[part.day] = part.stamp
    return superseded


def get_active_parts(parts: Sequence[Part]) -> list[Part]:
    superseded = get_superseded_stamps(parts)
    return [part for part in parts if part not in superseded]


def days_with_changes(parts: Iterable[Part]) -> set[date]:
    return {part.day for part in parts if part.kind == CHANGES}


def next_stamp(existing_parts: Iterable[Part] = ()) -> int:
    """Return the current epoch milliseconds, or the latest stamp plus one if that is greater, as with clock skew."""
    return max([time.time_ns() // 10**6, *(part.stamp + 1 for part in existing_parts)])


def _parse_partition_date(text: str) -> date | None:
    return None if text == _NULL_PARTITION else date.fromisoformat(text)
