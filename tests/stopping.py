"""Fault injection helpers that simulate crashes during writes and commits."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from unittest import mock

from seriesflow.sources.journal import Journal
from seriesflow.sources.storage import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_after_write(path_suffix: str) -> AbstractContextManager:
    """Crash after a table's files are replaced but before the commit is recorded."""
    original_apply = Journal._apply

    def apply_then_crash(journal: Journal, entry: dict) -> None:
        original_apply(journal, entry)
        if journal._path.endswith(path_suffix):
            raise SimulatedCrash(f"stopped after writing {journal._path}")

    return mock.patch.object(Journal, "_apply", apply_then_crash)


def crash_at_rename(allowed_renames: int) -> AbstractContextManager:
    """Allow `allowed_renames` file renames, including metadata files, then crash on the next."""
    original_publish = Folder.publish
    counter = itertools.count()

    def publish_or_crash(folder: Folder, staged_file: str, name: str) -> None:
        if next(counter) == allowed_renames:
            raise SimulatedCrash(f"stopped before {name}")
        original_publish(folder, staged_file, name)

    return mock.patch.object(Folder, "publish", publish_or_crash)
