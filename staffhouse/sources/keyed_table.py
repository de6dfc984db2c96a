"""Merge-on-read upserts and deletes, whose write cost scales with the changed rows rather than the table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.survivorship import latest_per_key
from staffhouse.sources.store import Draft, Release

DELETED = "_deleted"
_RELEASE = "_release"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a base snapshot plus deltas.

    After `max_parts` merges, the parts are compacted into a new snapshot to keep reads fast.
    """

    name: str
    keys: tuple[str, ...]
    max_parts: int = 32

    def read(self, release: Release, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered before the shuffle by the full or partial keys in `matching`."""
        return self._newest(release, matching).drop(DELETED, _RELEASE)

    def merge(self, draft: Draft, changes: DataFrame) -> None:
        """Upsert one row per key, or delete the key if `DELETED` is true. Call at most once per release."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        draft.append(self.name, changes.withColumn(_RELEASE, F.lit(draft.number)))
        if len(draft.folders(self.name)) > self.max_parts:
            draft.replace(self.name, self._newest(draft))

    def _newest(self, release: Release, matching: DataFrame | None = None) -> DataFrame:
        df = release.read(self.name)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").selectExpr(
                *df.columns
            )
        if len(release.folders(self.name)) > 1:
            df = latest_per_key(df, self.keys, [_RELEASE])
        return df.filter(~F.col(DELETED))


def is_keyed(release: Release, table: str) -> bool:
    """Return whether the table can hold multiple versions per key and must be read through a `KeyedTable`."""
    return _RELEASE in release.schema(table).names
