"""Incremental updates to the fact table and a summary table from change feed batches, without a full reload."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.money import mean_sql
from staffhouse.operators.lookup import skew_join
from staffhouse.operators.rows import union_all
from staffhouse.plans.loads import (
    append_facts,
    assign_surrogate_keys,
    get_last_assigned_key,
    load_shared_dimensions,
    assign_fact_keys,
    load_scratch_star,
)
from staffhouse.plans.refresh import IntegrityError
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.keyed_table import is_keyed
from staffhouse.sources.scratch import materialize, temporary_tables
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.sources.tables import CHANGES, read_table
from staffhouse.warehouse import star, views
from staffhouse.warehouse.changes import (
    APPLIED_CHANGES,
    split_by_arrival_time,
    quarantine_rejected,
    take_newer_changes,
    filter_unseen_changes,
)
from staffhouse.warehouse.dimensions import build_employees, filter_valid_emp_ids
from staffhouse.warehouse.erased import exclude_erased
from staffhouse.warehouse.facts import FACT_COLUMNS, accepted_facts
from staffhouse.warehouse.live_summary import LiveSummary, is_ledger, net_ledger_entries
from staffhouse.warehouse.model import (
    EMPLOYEE,
    EMPLOYEE_ATTRIBUTES,
    EMPLOYEE_UPDATES,
    FACT,
    RETIRED_FACTS,
    TABLES,
)
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows

SALARY_BY_STATE = LiveSummary("salario_por_estado", ("state",), with_extremes=True)


def apply_pending_changes(
    store: Store,
    changes: DataFrame,
    job_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    batches: int = 2,
) -> Release:
    """Apply the changes that `job_name` has not yet processed, in arrival order, publishing after each batch.

    Each release checkpoints the processed change IDs, so an interrupted run resumes at the next batch and
    late-arriving changes are still applied. Changes to erased employees are marked as processed but not applied.
    """
    checkpoint_table = f"repositorio.changes_seen_by_{job_name}"
    with temporary_tables(store.spark):
        for batch_df in split_by_arrival_time(
            filter_unseen_changes(store.current(), changes, checkpoint_table), batches
        ):
            draft = store.draft()
            with temporary_tables(store.spark):
                eligible_df, change_ids_df = exclude_erased(
                    draft, batch_df
                ), batch_df.select("change_id")
                run_concurrently(
                    store.spark,
                    partial(apply_batch, draft, eligible_df),
                    partial(draft.append, checkpoint_table, change_ids_df),
                )
            draft.publish()
    return store.current()


def merge_into_fact(draft: Draft, changes: DataFrame) -> None:
    """Replace each employee's facts based on their latest change: one fact for a valid upsert, otherwise none.

    New facts and new or changed dimension members are appended. Superseded facts are retired with one tombstone per
    employee, so write volume is independent of the existing table sizes and all surrogate keys are preserved.
    """

    def merge_changes() -> None:
        newer_changes_df = take_newer_changes(
            draft, filter_valid_emp_ids(parse_staged_rows(changes))
        )
        upserts_df = newer_changes_df.filter("NOT is_delete")
        tombstones_df = newer_changes_df.selectExpr(
            "emp_id AS retired_emp_id",
            f"{get_last_assigned_key(draft, FACT)}L AS retired_up_to",
        )
        keyed_facts_df, employees_df, *_ = run_concurrently(
            draft.spark,
            lambda: assign_fact_keys(draft, accepted_facts(upserts_df)),
            lambda: _upsert_employees(draft, upserts_df),
            lambda: load_shared_dimensions(draft, upserts_df),
            lambda: draft.append(RETIRED_FACTS, tombstones_df),
        )
        append_facts(draft, keyed_facts_df, employees_df)

    run_concurrently(
        draft.spark, merge_changes, lambda: quarantine_rejected(draft, changes)
    )


def _upsert_employees(draft: Draft, upserts_df: DataFrame) -> DataFrame:
    """Upsert employees with a single scan of the dimension, and return the batch's members with their keys."""
    attributes = F.struct(*EMPLOYEE_ATTRIBUTES)
    existing_df = star.live_employees(draft, matching=upserts_df).select(
        "emp_id", EMPLOYEE.key, attributes.alias("standing")
    )
    joined_df = build_employees(upserts_df).join(existing_df, "emp_id", "left")
    diff_df = materialize(
        joined_df.withColumn("changed", attributes != F.col("standing")).drop(
            "standing"
        )
    )

    def insert_new() -> list[DataFrame]:
        new_df = assign_surrogate_keys(
            draft,
            EMPLOYEE,
            diff_df.filter("changed IS NULL").drop(EMPLOYEE.key),
            ["emp_id"],
        )
        return (
            []
            if new_df is None
            else [draft.append(EMPLOYEE.name, EMPLOYEE.conform(new_df))]
        )

    def update_changed() -> None:
        changed_df = EMPLOYEE.conform(diff_df.filter("changed"))
        if not changed_df.isEmpty():
            draft.append(
                EMPLOYEE_UPDATES,
                changed_df.withColumn("updated_in", F.lit(draft.number)),
            )

    return union_all(
        [
            diff_df.filter("changed IS NOT NULL"),
            *run_concurrently(draft.spark, insert_new, update_changed)[0],
        ]
    )


def merge_into_summary(draft: Draft, changes: DataFrame) -> None:
    """Update the stored salary summary per state with one batch of changes."""
    SALARY_BY_STATE.apply(draft, SALARY_BY_STATE.project(changes))


def update_warehouse(store: Store, changes: DataFrame, batches: int = 2) -> Release:
    """Apply pending changes to the existing warehouse and register the result in the catalog."""
    return star.register_all_in_catalog(
        apply_pending_changes(store, changes, "fact", merge_into_fact, batches)
    )


def compact_store(store: Store) -> Release:
    """Compact each appended table into one folder, dropping retired facts, stale members and offsetting ledger entries.

    A warehouse is published and registered in the catalog only if all table and view checksums are unchanged.
    """
    release, draft = store.current(), store.draft()
    fragmented_tables = [
        table
        for table in release.names()
        if len(release.folders(table)) > 1 and not is_keyed(release, table)
    ]
    dfs_by_table = {table: release.read(table) for table in fragmented_tables}
    dfs_by_table |= {
        table: net_ledger_entries(df)
        for table, df in dfs_by_table.items()
        if is_ledger(release, table)
    }
    merge_on_read_tables = [
        (FACT, RETIRED_FACTS, star.live_facts),
        (EMPLOYEE, EMPLOYEE_UPDATES, star.live_employees),
    ]
    for table, change_table, read_live_rows in merge_on_read_tables:
        if change_table in release:
            dfs_by_table[table.name] = read_live_rows(release)
            dfs_by_table.pop(change_table, None)
            draft.omit(change_table)
    run_concurrently(
        store.spark,
        *[partial(draft.replace, table, df) for table, df in dfs_by_table.items()],
    )
    if FACT.name not in release:
        return draft.publish()
    old_checksums, new_checksums = run_concurrently(
        store.spark,
        lambda: _compute_checksums(release),
        lambda: _compute_checksums(draft),
    )
    if old_checksums != new_checksums:
        raise IntegrityError(
            f"Compaction would change {sorted({row.name for row in old_checksums ^ new_checksums})}."
        )
    return star.register_all_in_catalog(draft.publish())


def _compute_checksums(release: Release) -> set[Row]:
    """Return the row count and the sum of row hashes for each table and view in the star schema."""
    queries = star.build_release_queries(
        release, tables=[table.name for table in TABLES]
    )
    hash_queries = [
        f"SELECT '{name}' AS name, xxhash64(*) AS h FROM ({sql})"
        for name, sql in queries.items()
    ]
    checksum_sql = f"SELECT name, count(*), sum(CAST(h AS decimal(38, 0))) FROM ({' UNION ALL '.join(hash_queries)}) GROUP BY name"
    return set(release.spark.sql(checksum_sql).collect())


def read_facts_with_lineage(release: Release, *keys: str) -> DataFrame:
    """Return the live facts with their source `change_id` (null for extract rows) and the given surrogate `keys`."""
    facts_df = star.resolved_facts(release, *keys)
    if APPLIED_CHANGES.name in release:
        facts_df = skew_join(
            facts_df,
            APPLIED_CHANGES.read(release),
            ["emp_id"],
            "left",
            star.hot_employees(release),
        )
    else:
        facts_df = facts_df.withColumn("change_id", F.lit(None).cast("bigint"))
    return facts_df.selectExpr(
        "fato_id", "change_id", "emp_id", *keys, *FACT_COLUMNS[1:]
    )


def read_salary_summary(release: Release) -> DataFrame:
    """Read the stored salary summary per state, using the mart column names."""
    return release.read(SALARY_BY_STATE.table).selectExpr(
        "state AS estado",
        "facts AS qtd_funcionarios",
        f"{mean_sql('payroll', 'facts')} AS salario_medio",
        "lowest AS salario_minimo",
        "highest AS salario_maximo",
        "payroll AS folha_total",
    )


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract, then apply the change feed to the fact table in batches."""
    store = load_scratch_star(spark, folder).store
    return read_facts_with_lineage(
        apply_pending_changes(
            store, read_table(spark, folder, CHANGES), "fact", merge_into_fact
        )
    )


def mart_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the salary summary per state from the extract, then refresh it incrementally from the change feed."""
    draft = Store.scratch(spark).draft()
    SALARY_BY_STATE.start(draft, staging_typed(spark, folder))
    store = draft.publish().store
    return read_salary_summary(
        apply_pending_changes(
            store, read_table(spark, folder, CHANGES), "summary", merge_into_summary
        )
    )


def changes_to_role_views(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed and return the director view joined with the masked SSN from the HR view."""
    store = update_warehouse(
        load_scratch_star(spark, folder).store, read_table(spark, folder, CHANGES)
    ).store
    catalog = Catalog.for_store(store)
    masked_ssn_df = catalog.table(views.HR.name).select("fato_id", "ssn_mascarado")
    return catalog.table(views.DIRECTOR.name).join(masked_ssn_df, "fato_id")


def warehouse_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed, compact the warehouse, and return the facts and their keys before and after compaction."""
    uncompacted_release = apply_pending_changes(
        load_scratch_star(spark, folder).store,
        read_table(spark, folder, CHANGES),
        "fact",
        merge_into_fact,
    )
    keys = [EMPLOYEE.key, "localizacao_id", *star.CALENDAR_ROLES.values()]
    return union_all(
        read_facts_with_lineage(release, *keys).select(
            F.lit(phase).alias("moment"), "*"
        )
        for phase, release in (
            ("before", uncompacted_release),
            ("after", compact_store(uncompacted_release.store)),
        )
    )
