"""Suppression list for erased employees, whom the HR system may keep sending in changes and full extracts.

A store keeps a hash of each ID it was asked to erase, and no other data about those employees. The ID space is small
enough to brute-force the hashes, so the list needs the same protection as staging.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.functions.parsing import parse_integer
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.sources.store import Draft, Release

ERASED = "repositorio.erased_employees"

# Employee ID extractors, keyed by column name and type. In a malformed record, the ID is the first field.
_ID_COLUMNS: dict[tuple[str, str], Callable[[], Column]] = {
    ("emp_id", "bigint"): lambda: F.col("emp_id"),
    ("emp_id", "string"): lambda: parse_integer("emp_id"),
    ("retired_emp_id", "bigint"): lambda: F.col("retired_emp_id"),
    ("record_text", "string"): lambda: parse_integer(
        """replace(substring_index(record_text, ',', 1), '"', '')"""
    ),
}


def employee_id_column(df: DataFrame) -> Column | None:
    """Return an expression for the typed employee ID, or None if `df` has no employee ID column."""
    return next(
        (
            extract_id()
            for name_and_type, extract_id in _ID_COLUMNS.items()
            if name_and_type in df.dtypes
        ),
        None,
    )


def record_erasures(draft: Draft, requests_df: DataFrame) -> bool:
    """Add the hash of each valid requested `emp_id` to the suppression list, and return whether any were new."""
    new_digests_df = (
        requests_df.select(_hash_employee_id(requests_df).alias("id_digest"))
        .dropna()
        .distinct()
    )
    if ERASED in draft:
        new_digests_df = new_digests_df.join(
            draft.read(ERASED), "id_digest", "left_anti"
        )
    if new_digests_df.isEmpty():
        return False
    draft.append(ERASED, new_digests_df)
    return True


def readmit(draft: Draft, employees_df: DataFrame) -> None:
    """Remove IDs from the suppression list (e.g. on rehire) so future records load. Erased data is not restored."""
    if ERASED in draft:
        digests_df = employees_df.select(
            _hash_employee_id(employees_df).alias("id_digest")
        )
        draft.replace(
            ERASED, draft.read(ERASED).join(digests_df, "id_digest", "left_anti")
        )


def exclude_erased(release: Release, df: DataFrame) -> DataFrame:
    """Drop rows whose employee ID is on the suppression list. This is a no-op if no erasure was ever recorded."""
    if ERASED not in release:
        return df
    hashed_df = df.withColumn("id_digest", _hash_employee_id(df))
    join_keys = ["id_digest"]
    return skew_join(
        hashed_df,
        release.read(ERASED),
        join_keys,
        "left_anti",
        HotKeys.find(hashed_df, join_keys),
    ).drop(*join_keys)


def _hash_employee_id(df: DataFrame) -> Column:
    return F.unhex(F.sha2(employee_id_column(df).cast("string"), 256))
