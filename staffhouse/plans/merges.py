"""Idempotent merges of newer data into the staging and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.parsing import parse_integer
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.operators.rows import union_all
from staffhouse.plans.loads import (
    add_members,
    assign_surrogate_keys,
    get_last_assigned_key,
    load_geography,
)
from staffhouse.sources.keyed_table import KeyedTable
from staffhouse.sources.scratch import materialize, temporary_tables
from staffhouse.sources.store import Draft, Store
from staffhouse.sources.tables import (
    CHANGES,
    EXTRACT,
    PREVIOUS_EXTRACT,
    STAGING_COLUMNS,
    read_table,
)
from staffhouse.warehouse import star
from staffhouse.warehouse.changes import quarantine_rejected, take_newer_changes
from staffhouse.warehouse.dimensions import build_employees, filter_valid_emp_ids
from staffhouse.warehouse.model import (
    EMPLOYEE,
    EMPLOYEE_ATTRIBUTES,
    EMPLOYEE_UPDATES,
    LOCATION,
    STAGING,
    STATE,
)
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows

MERGED_CHANGES = KeyedTable("repositorio.merged_changes", ("emp_id",))


def merge_into_staging(draft: Draft, changes: DataFrame) -> None:
    """Apply each employee's latest change, replacing or deleting all staging rows with that ID.

    Adds a `change_id` column, null for rows from the extract. Changes without a parseable ID are quarantined.
    """

    def with_parsed_emp_id(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("emp_id", "written_id").withColumn(
            "emp_id", parse_integer("written_id")
        )

    staged_df = with_parsed_emp_id(draft.read(STAGING))
    with temporary_tables(draft.spark):
        newer_changes_df, hot_keys, _ = run_concurrently(
            draft.spark,
            lambda: take_newer_changes(
                draft, filter_valid_emp_ids(with_parsed_emp_id(changes)), MERGED_CHANGES
            ),
            lambda: HotKeys.find(staged_df, ["emp_id"]),
            lambda: quarantine_rejected(
                draft, changes.filter(parse_integer("emp_id").isNull())
            ),
        )
        unchanged_df = skew_join(
            staged_df,
            newer_changes_df.select("emp_id"),
            ["emp_id"],
            "left_anti",
            hot_keys,
        )
        merged_df = union_all(
            [newer_changes_df.filter("NOT is_delete"), unchanged_df]
        ).withColumn("emp_id", F.col("written_id"))
        draft.replace(STAGING, merged_df.selectExpr("change_id", *STAGING_COLUMNS))


def merge_employees(draft: Draft, typed_df: DataFrame) -> DataFrame:
    """Upsert an extract into the employee dimension, preserving existing surrogate keys.

    Returns each member with its `previous_id` and the `action` taken: inserted, updated, unchanged or absent.
    """
    attributes = F.struct(*EMPLOYEE_ATTRIBUTES)
    employees_df = star.live_employees(draft)
    existing_df = employees_df.select(
        "emp_id", F.col(EMPLOYEE.key).alias("previous_id"), attributes.alias("standing")
    )
    incoming_df = build_employees(typed_df).select(
        "emp_id", attributes.alias("incoming")
    )
    action_sql = """
        CASE WHEN standing IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'absent'
             WHEN incoming <=> standing THEN 'unchanged' ELSE 'updated' END AS action
    """
    diff_df = materialize(
        existing_df.join(incoming_df, "emp_id", "full")
        .selectExpr(
            "previous_id",
            "emp_id",
            "coalesce(incoming, standing) AS merged",
            action_sql,
        )
        .select("previous_id", "emp_id", "merged.*", "action")
    )
    existing_members_df = diff_df.filter("previous_id IS NOT NULL").selectExpr(
        f"previous_id AS {EMPLOYEE.key}", "*"
    )
    new_members_df = assign_surrogate_keys(
        draft, EMPLOYEE, diff_df.filter("previous_id IS NULL"), ["emp_id"]
    )
    merged_df = (
        existing_members_df
        if new_members_df is None
        else existing_members_df.unionByName(new_members_df)
    )
    draft.replace(EMPLOYEE.name, EMPLOYEE.conform(merged_df))
    draft.omit(EMPLOYEE_UPDATES)
    return merged_df


def extend_geography(draft: Draft, changes: DataFrame) -> DataFrame:
    """Insert new states and cities from upserts, and return all locations with `is_new` and `new_state` flags."""
    last_location_key, last_state_key = (
        get_last_assigned_key(draft, table) for table in (LOCATION, STATE)
    )
    load_geography(draft, parse_staged_rows(changes.filter("NOT is_delete")))
    return star.read_geography(draft).withColumns(
        {
            "is_new": F.col(LOCATION.key) > last_location_key,
            "new_state": F.col(STATE.key) > last_state_key,
        }
    )


def staging_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the extract, merge the change feed into it, and return the up-to-date staging rows."""
    draft = Store.scratch(spark).draft()
    draft.replace(STAGING, read_table(spark, folder, EXTRACT))
    merge_into_staging(draft, read_table(spark, folder, CHANGES))
    return draft.publish().read(STAGING)


def dim_employee_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the employee dimension from the previous extract, then upsert the current extract into it."""
    draft = Store.scratch(spark).draft()
    add_members(
        draft,
        EMPLOYEE,
        build_employees(parse_staged_rows(read_table(spark, folder, PREVIOUS_EXTRACT))),
    )
    merged_df = merge_employees(draft, staging_typed(spark, folder))
    draft.publish()
    return merged_df


def dim_location_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Load the geography dimensions from the extract, then add new locations from the change feed."""
    draft = Store.scratch(spark).draft()
    load_geography(draft, staging_typed(spark, folder))
    locations_df = extend_geography(draft, read_table(spark, folder, CHANGES))
    draft.publish()
    return locations_df
