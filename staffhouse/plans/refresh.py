"""Full refresh: rebuild every layer from an extract, validate the result, and only then publish it."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.operators.constraints import find_constraint_violations
from staffhouse.operators.rows import union_all
from staffhouse.plans.loads import (
    LANGUAGE,
    append_facts,
    load_dimensions,
    assign_fact_keys,
    materialize_typed_rows,
)
from staffhouse.sources.catalog import Catalog, drop_external_tables
from staffhouse.sources.scratch import materialize, temporary_tables
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.sources.tables import (
    EXTRACT,
    PREVIOUS_EXTRACT,
    STAGING_COLUMNS,
    literal_table,
    read_table,
)
from staffhouse.warehouse import model, star
from staffhouse.warehouse.erased import ERASED, exclude_erased
from staffhouse.warehouse.facts import VALIDATION_COLUMNS
from staffhouse.warehouse.staging import parse_staged_rows_with_errors

logger = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """The new tables failed validation and were not published."""


class RefreshCancelled(Exception):
    """Raised from `RefreshOptions.before_step` to cancel a refresh."""


def _log_step(step: str) -> None:
    logger.info("Refresh is starting its step: %s", step)


@dataclass(frozen=True)
class RefreshOptions:
    """Options for a full refresh.

    `language` sets the language of the calendar labels. With `strict`, an unparseable value, a region conflict or a
    rejected file fails the refresh instead of only being reported. `before_step` is called before the 'dimensions',
    'fact' and 'publish' steps, and may raise to abort. After publishing, older loads written by this run are deleted,
    unless `keep_old_loads` retains them for active readers.
    """

    language: str = "en"
    strict: bool = False
    before_step: Callable[[str], None] = _log_step
    keep_old_loads: bool = False


def refresh_warehouse(
    source_df: DataFrame, destination: str, options: RefreshOptions = RefreshOptions()
) -> Release:
    """Rebuild the warehouse at `destination` from the staff records in `source_df` and register its views.

    If the refresh fails or is cancelled, readers still see the previous warehouse and it is safe to retry.
    Employees erased from the previous warehouse are excluded from the new one.
    """
    draft = Store(source_df.sparkSession, destination).draft(
        from_scratch=True, keeping=[ERASED]
    )
    string_df = source_df.selectExpr(
        *[f"string({column}) AS {column}" for column in STAGING_COLUMNS]
    )
    staged_df = exclude_erased(draft, string_df)
    run_concurrently(
        draft.spark,
        lambda: load_with_reports(draft, staged_df, options),
        lambda: draft.replace(model.STAGING, staged_df),
    )
    return publish_warehouse(draft, options)


def load_with_reports(
    draft: Draft, staged_df: DataFrame, options: RefreshOptions
) -> None:
    """Write dimensions, facts, rejected rows with their reasons, and parse error counts from a single scan."""
    draft.notes[LANGUAGE] = options.language
    with temporary_tables(draft.spark):
        options.before_step("dimensions")
        checked_df = parse_staged_rows_with_errors(
            staged_df.withColumn("as_staged", F.struct(*VALIDATION_COLUMNS))
        )
        parsed_df, facts_df = materialize_typed_rows(
            checked_df, "unreadable", "nvl2(reason, as_staged, NULL) AS as_staged"
        )
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(
            "reason", "as_staged.*"
        )
        errors_by_column = parsed_df.selectExpr(
            "explode(split(unreadable, ',')) AS column_name"
        ).groupBy("column_name")
        keyed_facts, *_ = run_concurrently(
            draft.spark,
            lambda: assign_fact_keys(draft, facts_df),
            lambda: load_dimensions(draft, parsed_df),
            lambda: draft.replace(model.REJECTED_ROWS, rejected_df),
            lambda: draft.replace(
                model.UNREADABLE_VALUES,
                errors_by_column.agg(F.count("*").alias("violations")),
            ),
        )
        options.before_step("fact")
        append_facts(draft, keyed_facts)


def broken_constraints(release: Release) -> DataFrame:
    """Return the not-null, unique key and foreign key violations in the nine stored tables."""
    return find_constraint_violations(
        {table: release.read(table.name) for table in model.TABLES}
    )


def publish_warehouse(
    draft: Draft, options: RefreshOptions = RefreshOptions()
) -> Release:
    """Validate the draft, then publish it and register it in the catalog."""
    options.before_step("publish")
    errors = [
        f"{rule} on {subject}: {row_count} rows"
        for rule, subject, row_count in broken_constraints(draft).collect()
    ]
    if options.strict:
        reports = (model.UNREADABLE_VALUES, model.DISPUTED_REGIONS, model.REFUSED_FILES)
        non_empty_reports = [
            report
            for report in reports
            if report in draft and not draft.read(report).isEmpty()
        ]
        errors += [
            f"see {report} at {draft.folders(report)[0]}"
            for report in non_empty_reports
        ]
    if errors:
        raise IntegrityError("; ".join(errors))
    release = star.register_all_in_catalog(draft.publish())
    if not options.keep_old_loads and (stale_folders := purge_old_loads(draft.store)):
        logger.warning(
            "Earlier runs left %d superseded folders; the command `superseded` lists them.",
            len(stale_folders),
        )
    return release


def purge_old_loads(store: Store) -> list[str]:
    """Delete this run's superseded and aborted loads, and return the stale folders left by other runs."""
    drop_external_tables(store.spark, store.purge())
    return store.superseded_folders()


def layer_counts(release: Release) -> DataFrame:
    """Return row counts for staging, the fact table and each dimension."""
    layer_dfs = {
        layer: release.read(table) for layer, table in model.COUNTED_LAYERS.items()
    }
    return _row_counts(release.spark, layer_dfs | {"fato": star.live_facts(release)})


def layer_counts_by_name(catalog: Catalog) -> DataFrame:
    """Return the same counts as `layer_counts`, reading the tables through the catalog."""
    table_dfs = run_concurrently(
        catalog.spark,
        *[partial(catalog.table, table) for table in model.COUNTED_LAYERS.values()],
    )
    return _row_counts(catalog.spark, dict(zip(model.COUNTED_LAYERS, table_dfs)))


def _row_counts(spark: SparkSession, layer_dfs: dict[str, DataFrame]) -> DataFrame:
    zero_counts_df = literal_table(
        spark, [(layer, 0) for layer in layer_dfs], "camada string, one bigint"
    )
    labeled_dfs = [
        df.selectExpr(f"'{layer}' AS camada", "1L AS one")
        for layer, df in layer_dfs.items()
    ]
    return (
        union_all([zero_counts_df, *labeled_dfs])
        .groupBy("camada")
        .agg(F.sum("one").alias("count"))
    )


def simulate_cancelled_refresh(source_df: DataFrame, destination: str) -> None:
    """Start a refresh and cancel it between the dimension and fact loads, for recovery testing."""

    def cancel_before_fact(step: str) -> None:
        if step == "fact":
            raise RefreshCancelled

    with suppress(RefreshCancelled):
        refresh_warehouse(
            source_df, destination, RefreshOptions(before_step=cancel_before_fact)
        )


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the whole warehouse from the current extract and return row counts per layer."""
    return layer_counts(
        refresh_warehouse(read_table(spark, folder, EXTRACT), Store.scratch(spark).root)
    )


def warehouse_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery and return the row counts readers see before a refresh, after cancellation and after restart."""
    store = Store.scratch(spark)
    extract_df = read_table(spark, folder, EXTRACT)

    def snapshot_counts(phase: str) -> DataFrame:
        return materialize(
            layer_counts_by_name(Catalog.for_store(store)).select(
                F.lit(phase).alias("moment"), "*"
            )
        )

    refresh_warehouse(read_table(spark, folder, PREVIOUS_EXTRACT), store.root)
    before_df = snapshot_counts("before")
    simulate_cancelled_refresh(extract_df, store.root)
    after_cancel_df = snapshot_counts("stopped")
    refresh_warehouse(extract_df, store.root)
    return union_all([before_df, after_cancel_df, snapshot_counts("restarted")])
