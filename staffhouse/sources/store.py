"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and stored files are immutable. A *release* is a small JSON manifest
that lists the folders of each table. Readers use the latest release, so a job that fails before publishing leaves
no visible changes and can be rerun without cleanup.
"""

import json
import re
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffhouse.sources.filesystem import Location, ManagedFolder
from staffhouse.sources.scratch import in_scratch, new_scratch_folder


class Release:
    """A consistent snapshot of a store. `notes` holds job metadata that is committed with the tables."""

    def __init__(
        self,
        store: "Store",
        number: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.store = store
        self.spark = store.spark
        self.number = number
        self.notes = notes
        self._tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str) -> list[str]:
        return [
            f"{self.store.root}/{folder}" for folder in self._entry(table)["folders"]
        ]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(*self.folders(table))

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(
                f"Release {self.number} of {self.store.root} has no table {table}."
            )
        return self._tables[table]


class Draft(Release):
    """An uncommitted release. Its writes are visible only to itself until it is published."""

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        return self._write(table, df, kept=[])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return the appended rows, read back from storage."""
        if table not in self:
            return self.replace(table, df)
        table_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if dict(df.dtypes) != table_dtypes:
            raise ValueError(
                f"Cannot append {df.dtypes} to {table}, which has {list(table_dtypes.items())}."
            )
        return self._write(
            table, df.selectExpr(*table_dtypes), kept=self._entry(table)["folders"]
        )

    def omit(self, table: str) -> None:
        """Drop the table from this release. Its files are retained for readers of earlier releases."""
        self._tables.pop(table, None)

    def publish(self) -> Release:
        """Commit all writes atomically. Raises FileExistsError if another job published in the meantime."""
        manifest = {"number": self.number, "tables": self._tables, "notes": self.notes}
        Location(self.spark, self.store.release_file(self.number)).create_text(
            json.dumps(manifest)
        )
        return Release(self.store, self.number, dict(self._tables), dict(self.notes))

    def _write(self, table: str, df: DataFrame, kept: list[str]) -> DataFrame:
        path = ManagedFolder(
            self.spark,
            f"{self.store.root}/{table.replace('.', '/')}",
            f"r{self.number}",
        ).path
        folder = path.removeprefix(f"{self.store.root}/")
        df.write.parquet(path, compression="zstd")
        self._tables[table] = {
            "schema": df.schema.toNullable().jsonValue(),
            "folders": [*kept, folder],
        }
        return self.spark.read.schema(df.schema).parquet(path)


class Store:
    """A destination folder and the releases published in it. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in shared scratch space, for tables that are not needed after the application ends."""
        return cls(spark, new_scratch_folder(spark, "store"))

    @property
    def is_scratch(self) -> bool:
        return in_scratch(self.spark, self.root)

    def release_file(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"

    def release(self, number: int) -> Release:
        """Load a published release by its 1-based number."""
        return self._load(self.release_file(number))

    def current(self) -> Release:
        """Return the latest published release, or an empty release if there is none."""
        latest_manifest = Location(
            self.spark, f"{self.root}/_releases/*.json"
        ).last_match()
        return (
            self._load(latest_manifest) if latest_manifest else Release(self, 0, {}, {})
        )

    def draft(self, from_scratch: bool = False, keeping: Collection[str] = ()) -> Draft:
        """Start the next release from the current tables and notes, or only the `keeping` tables if `from_scratch`."""
        current = self.current()
        retained_tables = {
            table: entry for table, entry in current._tables.items() if table in keeping
        }
        tables, notes = (
            (retained_tables, {}) if from_scratch else (current._tables, current.notes)
        )
        return Draft(self, current.number + 1, tables, notes)

    def written_folders(self, table: str = "*.*") -> list[str]:
        """List all committed and uncommitted data folders of `table`, or of every table by default."""
        return Location(
            self.spark, f"{self.root}/{table.replace('.', '/')}/r*_*"
        ).matches()

    def superseded_folders(self) -> list[str]:
        """List stale folders from earlier releases and aborted writes. They can be expired once no reader uses them."""
        current = self.current()
        in_use = {
            folder for table in current.names() for folder in current.folders(table)
        }
        folders = self.written_folders()
        matches = {
            folder: re.search(r"/r(\d+)_[0-9a-f]{32}$", folder)
            for folder in folders
            if folder not in in_use
        }
        # A higher release number belongs to a draft that may still be in progress.
        return [
            folder
            for folder, match in matches.items()
            if match and int(match[1]) <= current.number
        ]

    def purge(self) -> list[str]:
        """Delete the superseded folders and manifests written by this run, and return the deleted folders."""
        old_manifests = Location(self.spark, f"{self.root}/_releases/*.json").matches()[
            :-1
        ]
        to_delete = [
            path
            for path in old_manifests + self.superseded_folders()
            if Location(self.spark, path).is_own()
        ]
        for path in to_delete:
            Location(self.spark, path).remove()
        return [path for path in to_delete if path not in old_manifests]

    def _load(self, manifest_path: str) -> Release:
        return Release(
            self, **json.loads(Location(self.spark, manifest_path).read_text())
        )
