"""Job progress tracking, stored alongside the job's tables so that it survives a lost streaming checkpoint."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from cargoloom.files import StateStore
from cargoloom.sinks.warehouse import Warehouse, now_us

_FOLDER = "_progress"


def list_started_jobs(warehouse: Warehouse) -> list[str]:
    """Return the names of all jobs that have ever started a batch in the warehouse."""
    return warehouse.root.matching(f"{_FOLDER}/*")


def snapshot_reader(warehouse: Warehouse, job: str) -> Callable[[str], DataFrame]:
    """Return a function that reads tables by name, pinned to the job's last committed batch at call time."""
    while True:
        versions = warehouse.versions()
        committed_stamp = Progress(warehouse, job).finished
        if versions == warehouse.versions():
            return partial(warehouse.read, through=committed_stamp, versions=versions)


def read_committed_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table as of the last batch committed by the job of the same name."""
    return snapshot_reader(warehouse, table_name)(table_name)


class Progress:
    """A job's last committed batch (`finished`), pending batch if any (`unfinished`) and own metadata (`notes`).

    A batch is identified by its stamp, the timestamp of its first attempt. A retry reuses the stamp, so
    it overwrites any output of that attempt. If two instances of a job accidentally run concurrently,
    the second to save a step fails.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self._journal = StateStore(warehouse.root.child(f"{_FOLDER}/{job}"))
        self._step, state = self._journal.latest()
        self.finished: int = state.get("finished", 0)
        self.unfinished: int | None = state.get("unfinished")
        self.notes: dict[str, Any] = state.get("notes", {})

    def begin(self, **notes: Any) -> int:
        """Start a new batch or resume the pending one, and return its stamp."""
        self._save(
            self.finished, self.unfinished or max(now_us(), self.finished + 1), notes
        )
        return self.unfinished

    def finish(self, **notes: Any) -> None:
        """Commit the batch, marking it as written to all tables."""
        self._save(self.unfinished, None, notes)

    def take_over(self) -> None:
        """Fence off any other running instance of the job, so that it fails at its next step."""
        self._save(self.finished, self.unfinished, {})

    def _save(
        self, finished: int, unfinished: int | None, note_updates: Mapping[str, Any]
    ) -> None:
        step = self._step + 1
        notes = {**self.notes, **note_updates}
        self._journal.save(
            step, {"finished": finished, "unfinished": unfinished, "notes": notes}
        )
        self._step, self.finished, self.unfinished, self.notes = (
            step,
            finished,
            unfinished,
            notes,
        )
