"""Tables derived incrementally, by date partition, from another warehouse table.

A derived table records the source and master table versions it was computed from. Stale dates can then be
determined from stored state alone, regardless of which job changed the inputs or where a previous run stopped.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import is_on_days
from larder.incremental.tables import get_loads_merged_since
from larder.sources.tables import Days, Table

_SOURCE_VERSION = "source_version"


@dataclass(frozen=True)
class DerivedTable:
    """A ``table`` in which each date depends on the same date in ``source`` and on the named ``masters``."""

    table: Table
    source: Table
    masters: Mapping[str, Table] = field(default_factory=dict)

    def stale_days(self) -> set[date | None]:
        """Return the dates changed in the source since the last refresh, or all dates after a full build."""
        if (
            last_source_version := self.table.version().marks.get(_SOURCE_VERSION)
        ) is None:
            return self.source.days() | self.table.days()
        return self.source.days_changed_since(last_source_version)

    def traceable_days(self) -> set[date | None]:
        """Return the stored dates whose input versions are known. Empty after a full build."""
        return (
            self.table.days()
            if _SOURCE_VERSION in self.table.version().marks
            else set()
        )

    def unseen_records(self, master_name: str) -> DataFrame:
        """Return a master table's records, including deletes, from all loads merged since the last refresh."""
        history = self.masters[master_name]
        last_version = self.table.version().marks.get(master_name, 0)
        return history.stored().where(
            F.col("first_load").isin(
                sorted(get_loads_merged_since(history, last_version))
            )
        )

    def needs_refresh(self, days: Days) -> bool:
        """Return whether there are dates to recompute or the table does not exist yet."""
        return bool(days) or not self.table.exists()

    def refresh_days(
        self,
        updates: DataFrame,
        day_column: str,
        days: Days,
        retained: DataFrame | None = None,
    ) -> None:
        """Overwrite only ``days`` with ``updates`` and ``retained``. Both must already be clustered by date."""
        self.table.amend(
            updates, day_column, days, self._marks(), arranged=True, staying=retained
        )

    def refresh_summary(self, df: DataFrame, day_column: str, days: Days) -> None:
        """Replace the rows for ``days`` with ``df`` in a summary table small enough to rewrite in full."""
        if self.table.exists():
            df = (
                self.table.stored().where(~is_on_days(day_column, days)).unionByName(df)
            )
        self.table.replace(df.hint("rebalance"), marks=self._marks())

    def _marks(self) -> dict[str, int]:
        inputs = {_SOURCE_VERSION: self.source, **self.masters}
        return {name: table.version().number for name, table in inputs.items()}
