"""Fault injection for simulating an application crash partway through a job."""

from contextlib import AbstractContextManager
from unittest import mock

from jointstats.sources.storage import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_commit(table: str) -> AbstractContextManager:
    """Crash any job after it writes the data files for `table` but before it commits them."""
    original_write_text = Folder.write_text

    def commit_or_crash(version_dir: Folder, name: str, text: str) -> None:
        if version_dir.path.split("/")[-2] == table:
            raise SimulatedCrash(table)
        original_write_text(version_dir, name, text)

    return mock.patch.object(Folder, "write_text", commit_or_crash)
