"""Change data capture (CDC) feed from the HR system.

An upsert contains the full new employee record, and a delete removes the employee. Changes can be late, duplicated
or out of order; the latest by `CHANGE_ORDER` takes precedence, regardless of arrival time.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.functions.parsing import parse_integer
from staffhouse.operators.lookup import find_missing_rows
from staffhouse.operators.survivorship import latest_per_key
from staffhouse.sources.keyed_table import KeyedTable
from staffhouse.sources.scratch import materialize
from staffhouse.sources.store import Draft, Release
from staffhouse.warehouse.facts import VALIDATION_COLUMNS, rejected_rows
from staffhouse.warehouse.model import REJECTED_CHANGES

CHANGE_COLUMNS = ("change_id", "changed_at", "received_at", "is_delete")
CHANGE_ORDER = ("changed_at", "change_id")

# Last applied change per employee. Deletes are kept as tombstones so a late, older upsert cannot restore the record.
APPLIED_CHANGES = KeyedTable("repositorio.applied_changes", ("emp_id",))


def take_newer_changes(
    draft: Draft, changes: DataFrame, applied_table: KeyedTable = APPLIED_CHANGES
) -> DataFrame:
    """Return each employee's latest change if it is newer than the last applied one, and record it as applied.

    `changes` must have a typed, non-null `emp_id`. Replaying a batch returns no rows.
    """
    latest_df = latest_per_key(changes, ["emp_id"], CHANGE_ORDER)
    if applied_table.name in draft:
        version = F.struct(*CHANGE_ORDER)
        applied_df = applied_table.read(
            draft, matching=materialize(changes.select("emp_id").distinct())
        )
        latest_df = latest_df.join(
            applied_df.select("emp_id", version.alias("standing")), "emp_id", "left"
        )
        latest_df = latest_df.filter(
            F.isnull("standing") | (version > F.col("standing"))
        ).drop("standing")
    newer_df = materialize(latest_df)
    applied_table.merge(draft, newer_df.select("emp_id", *CHANGE_ORDER))
    return newer_df


def quarantine_rejected(draft: Draft, changes: DataFrame) -> None:
    """Quarantine invalid upserts and deletes without a valid `emp_id`, deduplicated and with a rejection reason."""
    candidates_df = changes.filter(
        ~F.col("is_delete") | parse_integer("emp_id").isNull()
    )
    rejected_df = rejected_rows(
        candidates_df, shown=[*CHANGE_COLUMNS, *VALIDATION_COLUMNS]
    ).distinct()
    if REJECTED_CHANGES in draft:
        rejected_df = find_missing_rows(
            materialize(rejected_df), draft.read(REJECTED_CHANGES), ["change_id"]
        )
    draft.append(REJECTED_CHANGES, rejected_df)


def filter_unseen_changes(
    release: Release, changes: DataFrame, seen_table: str
) -> DataFrame:
    """Return changes whose `change_id` is not in `seen_table`. Only IDs are compared; arrival time is ignored."""
    if seen_table not in release:
        return changes
    new_ids_df = materialize(
        changes.select("change_id")
        .distinct()
        .join(release.read(seen_table), "change_id", "left_anti")
    )
    return materialize(changes.join(new_ids_df, "change_id", "left_semi"))


def split_by_arrival_time(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the changes into batches covering equal intervals of `received_at`."""
    received_at = F.col("received_at")
    min_ts, max_ts = changes.agg(
        F.min(received_at).cast("string"), F.max(received_at).cast("string")
    ).first()
    if min_ts is None:
        return
    start = datetime.fromisoformat(min_ts)
    end = datetime.fromisoformat(max_ts)
    for batch_number in range(1, num_batches + 1):
        cutoff = (start + (end - start) * batch_number // num_batches).isoformat()
        yield changes.filter(received_at <= _timestamp_literal(cutoff))
        changes = changes.filter(received_at > _timestamp_literal(cutoff))


def _timestamp_literal(iso_timestamp: str) -> Column:
    return F.lit(iso_timestamp).cast("timestamp_ntz")
