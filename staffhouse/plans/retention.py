"""Personal data retention: purge old loads after a rerun and process employee erasure requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.parsing import parse_integer
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.operators.rows import union_all
from staffhouse.plans.incremental import (
    apply_pending_changes,
    read_facts_with_lineage,
    merge_into_fact,
    update_warehouse,
)
from staffhouse.plans.loads import load_scratch_star
from staffhouse.plans.publishing import (
    list_published_views,
    publish_views,
    read_published_metrics,
)
from staffhouse.plans.refresh import (
    purge_old_loads,
    refresh_warehouse,
    simulate_cancelled_refresh,
)
from staffhouse.plans.serving import view_metrics
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.filesystem import LeftoverFiles
from staffhouse.sources.scratch import materialize, temporary_tables
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.sources.tables import (
    CHANGES,
    ERASURE_REQUESTS,
    EXTRACT,
    PREVIOUS_EXTRACT,
    read_table,
)
from staffhouse.warehouse import model, star, views
from staffhouse.warehouse.access import GRANTS
from staffhouse.warehouse.changes import split_by_arrival_time
from staffhouse.warehouse.erased import employee_id_column, readmit, record_erasures


def erase_employees(store: Store, publish_root: str, requests_df: DataFrame) -> Release:
    """Delete every requested `emp_id` from all stored tables and role folders. All other rows keep their keys.

    Erasure is idempotent and tolerates unparseable, unknown and duplicate ids. Older copies written by this run are
    deleted. If other runs left copies, LeftoverFiles is raised with their paths after the warehouse is updated; delete
    them and retry. Later changes and refreshes exclude these ids until `readmit_employees` is called for them.
    """
    draft = store.draft()
    with temporary_tables(store.spark):
        ids = materialize(_distinct_ids(requests_df))
        changed = run_concurrently(
            store.spark,
            *[partial(_erase_from, draft, table, ids) for table in draft.names()],
        )
        changed = [*changed, record_erasures(draft, requests_df)]
    release = star.register_all_in_catalog(
        draft.publish() if any(changed) else store.current()
    )
    stale_folders = purge_old_loads(store)
    views_by_role = {
        role: list_published_views(store.spark, publish_root, role) for role in GRANTS
    }
    try:
        publish_views(Catalog.for_store(store), publish_root, views_by_role)
    except LeftoverFiles as error:
        stale_folders += error.paths
    if stale_folders:
        raise LeftoverFiles(stale_folders)
    return release


def readmit_employees(store: Store, employees_df: DataFrame) -> Release:
    """Allow future changes and extracts to load each previously erased `emp_id` in `employees_df`."""
    draft = store.draft()
    readmit(draft, employees_df)
    return star.register_all_in_catalog(draft.publish())


def audit_stored_copies(store: Store, extract_df: DataFrame) -> DataFrame:
    """Count each layer's rows across all stored copies, referenced or not, and those with ids not in the extract."""
    release = store.current()
    active_ids_df = materialize(_distinct_ids(extract_df)).withColumn(
        "employed", F.lit(True)
    )

    def audit_layer(layer: str, table: str) -> DataFrame:
        df = store.spark.read.schema(release.schema(table)).parquet(
            *store.written_folders(table)
        )
        departed_expr = "bigint(NULL)"
        if (employee_id := employee_id_column(df)) is not None:
            df = skew_join(
                df.select(employee_id.alias("_id")),
                active_ids_df,
                ["_id"],
                "left",
                star.hot_employees(release),
            )
            departed_expr = "count_if(_id IS NOT NULL AND employed IS NULL)"
        return df.selectExpr(
            f"'{layer}' AS camada",
            "count(*) AS stored_rows",
            f"{departed_expr} AS departed_rows",
        )

    layers = model.COUNTED_LAYERS | {"quarantine": model.REJECTED_ROWS}
    return union_all(audit_layer(layer, table) for layer, table in layers.items())


def old_load_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the warehouse's files after the initial load, and again after a cancelled and a completed refresh."""
    store = Store.scratch(spark)
    extract_df = read_table(spark, folder, EXTRACT)

    def run_audit(phase: str) -> DataFrame:
        return materialize(
            audit_stored_copies(store, extract_df).select(
                F.lit(phase).alias("moment"), "*"
            )
        )

    refresh_warehouse(read_table(spark, folder, PREVIOUS_EXTRACT), store.root)
    initial_audit_df = run_audit("first")
    simulate_cancelled_refresh(extract_df, store.root)
    refresh_warehouse(extract_df, store.root)
    return initial_audit_df.union(run_audit("purged"))


def employee_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Load and publish the warehouse, apply all erasure requests, and return metrics to reconcile the remaining data."""
    store = Store.scratch(spark)
    publish_root = Store.scratch(spark).root
    release = refresh_warehouse(read_table(spark, folder, EXTRACT), store.root)
    publish_views(Catalog.for_store(store), publish_root)
    before_df = materialize(
        _build_data_inventory(release, publish_root).selectExpr(
            "holder", "dataset", "row_count AS rows_before"
        )
    )
    after_df = _build_data_inventory(
        erase_employees(
            store, publish_root, read_table(spark, folder, ERASURE_REQUESTS)
        ),
        publish_root,
    )
    return before_df.join(
        after_df.withColumnRenamed("row_count", "rows_after"), ["holder", "dataset"]
    )


def erasure_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Erase employees halfway through the change feed, then replay the full feed to show their facts stay deleted."""
    store = load_scratch_star(spark, folder).store
    changes_df = read_table(spark, folder, CHANGES)
    apply_pending_changes(
        store,
        next(split_by_arrival_time(changes_df, 2), changes_df),
        "fact",
        merge_into_fact,
        batches=1,
    )
    erase_employees(
        store, Store.scratch(spark).root, read_table(spark, folder, ERASURE_REQUESTS)
    )
    return read_facts_with_lineage(update_warehouse(store, changes_df, batches=1)).drop(
        "fato_id"
    )


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select(parse_integer("emp_id").alias("_id")).dropna().distinct()


def _erase_from(draft: Draft, table: str, ids: DataFrame) -> bool:
    """Rewrite the table without the rows matching `ids`, if there are any. Return whether the table changed."""
    df = draft.read(table)
    if (employee_id := employee_id_column(df)) is None:
        return False
    keyed_df = df.withColumn("_id", employee_id)
    if keyed_df.select("_id").distinct().join(ids, "_id").isEmpty():
        return False
    draft.replace(
        table,
        skew_join(
            keyed_df, ids, ["_id"], "left_anti", HotKeys.find(keyed_df, ["_id"])
        ).drop("_id"),
    )
    return True


def _build_data_inventory(release: Release, publish_root: str) -> DataFrame:
    tables = {
        "staging": model.STAGING,
        "quarantine": model.REJECTED_ROWS,
        "dim_funcionario": model.EMPLOYEE.name,
    }
    metrics = {
        name: release.read(table).select(F.count("*").alias("row_count"))
        for name, table in tables.items()
    }
    metrics["fato"] = star.live_facts(release).select(*view_metrics(views.FLAT.name))
    warehouse_dfs = [
        df.selectExpr("'warehouse' AS holder", f"'{name}' AS dataset", "*")
        for name, df in metrics.items()
    ]
    published_df = read_published_metrics(release.spark, publish_root).drop(
        "path", "column_names"
    )
    return union_all(
        [
            *warehouse_dfs,
            published_df.withColumnsRenamed(
                {"role_name": "holder", "view_name": "dataset"}
            ),
        ]
    )
