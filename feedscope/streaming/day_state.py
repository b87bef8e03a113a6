"""Replay-safe storage for a stream's partial aggregates, partitioned by date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from feedscope.functions.dates import is_on_dates
from feedscope.sources import files
from feedscope.sources.daily_table import DailyTable, day_partition_path

_MARKER = "_batch_"


@dataclass(frozen=True)
class DayState:
    """Double-buffered state: each date has two slots, and a batch reads from one and writes to the other.

    A slot is committed once its batch marker is written. A replayed batch ignores markers from its previous
    attempt, so it reads and overwrites the same slots as that attempt did.
    """

    table: DailyTable

    def read(self, days: Sequence[date], batch_id: int) -> DataFrame | None:
        """Return the state for `days` committed before `batch_id`, or None if there is none."""
        slots = self._slots_before(batch_id)
        paths = [self._folder(day, slots[day]) for day in days if day in slots]
        return self.table.read_folders(paths) if paths else None

    def write(self, df: DataFrame, days: Sequence[date], batch_id: int) -> None:
        """Commit `df` as the state for `days` after `batch_id`. `df` must contain rows for every date in `days`."""
        slots = self._slots_before(batch_id)
        target_slots = {day: 1 - slots.get(day, 1) for day in days}
        self.table.replace_subfolders(
            df, slot=is_on_dates([day for day in days if target_slots[day]]).cast("int")
        )
        for day, slot in target_slots.items():
            files.touch(
                self.table.spark, f"{self._folder(day, slot)}/{_MARKER}{batch_id}"
            )

    def _slots_before(self, batch_id: int) -> dict[date, int]:
        markers = (
            path.parts
            for path in files.glob_paths(
                self.table.spark, self.table.path, f"*/slot=?/{_MARKER}*"
            )
        )
        commits = sorted(
            (int(marker.removeprefix(_MARKER)), day, slot)
            for day, slot, marker in markers
        )
        if commits and commits[-1][0] > batch_id:
            raise ValueError(
                f"{self.table.path} was not written by the stream that is now at batch {batch_id}"
            )
        return {
            date.fromisoformat(day[-10:]): int(slot[-1])
            for batch, day, slot in commits
            if batch < batch_id
        }

    def _folder(self, day: date, slot: int) -> str:
        return f"{day_partition_path(self.table.path, day)}/slot={slot}"
