"""Publish each role's granted views as plain Parquet at `<role>/<schema>/<view>`.

The paths are stable, and dashboard tools can read them without a catalog or this library.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.text import MASKED_SSN
from staffhouse.operators.rows import union_all
from staffhouse.plans.loads import load_scratch_star
from staffhouse.plans.refresh import refresh_warehouse
from staffhouse.plans.serving import view_metrics
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.filesystem import LeftoverFiles, Location, ManagedFolder
from staffhouse.sources.scratch import materialize
from staffhouse.sources.store import Store
from staffhouse.sources.tables import (
    EXTRACT,
    PREVIOUS_EXTRACT,
    literal_table,
    read_table,
)
from staffhouse.warehouse import star
from staffhouse.warehouse.access import GRANTS, check_grants, granted_views
from staffhouse.warehouse.views import SUPERSET_VIEWS, VIEWS


def view_path(role: str, view_name: str) -> str:
    """Return the path of a role's view, relative to the destination."""
    return f"{role}/{view_name.replace('.', '/')}"


def list_published_views(spark: SparkSession, destination: str, role: str) -> list[str]:
    """Return the names of the views currently published in the role's folder."""
    return [
        view.name
        for view in VIEWS
        if Location(spark, f"{destination}/{view_path(role, view.name)}").exists()
    ]


def publish_views(
    catalog: Catalog,
    destination: str,
    views_by_role: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Replace each role's published views with those in `views_by_role` (default: all granted views for every role).

    All views are written to temporary folders and then moved into place, so a failed write leaves the previous output
    intact. Nothing is written if a role is unknown or a view is not granted (AccessDenied), or if a path contains
    files from another run (LeftoverFiles): this library only deletes files it created.
    """
    spark = catalog.spark
    views_by_role = (
        {role: granted_views(role) for role in GRANTS}
        if views_by_role is None
        else views_by_role
    )
    for role, names in views_by_role.items():
        check_grants(role, names)
    paths = {
        (role, view.name): f"{destination}/{view_path(role, view.name)}"
        for role in views_by_role
        for view in VIEWS
    }
    existing_paths = [path for path in paths.values() if Location(spark, path).exists()]
    if unowned_paths := [
        path for path in existing_paths if not Location(spark, path).is_own()
    ]:
        raise LeftoverFiles(unowned_paths)

    role_view_pairs = [
        (role, name) for role, names in views_by_role.items() for name in set(names)
    ]
    temp_folders = {
        (role, name): ManagedFolder(spark, f"{destination}/{role}", "_incoming")
        for role, name in role_view_pairs
    }
    try:
        _write_views(
            catalog, {folder.path: name for (_, name), folder in temp_folders.items()}
        )
        for path in existing_paths:
            Location(spark, path).remove()
        for pair, folder in temp_folders.items():
            folder.move_to(paths[pair])
    finally:
        for folder in temp_folders.values():
            folder.remove()


def _write_views(catalog: Catalog, view_by_folder: Mapping[str, str]) -> None:
    """Write each view to its folder, minimizing star schema joins.

    Computing a row-level view shuffles all facts and all employees. A view that is shared by several roles, or is a
    subset of a wider view, is therefore derived from the files just written.
    """
    spark = catalog.spark
    primary_folders = {name: folder for folder, name in view_by_folder.items()}
    view_dfs = dict(
        zip(
            primary_folders,
            run_concurrently(
                spark, *[partial(catalog.table, name) for name in primary_folders]
            ),
        )
    )
    source_views = {
        name: SUPERSET_VIEWS[name] if SUPERSET_VIEWS.get(name) in view_dfs else name
        for name in view_dfs
    }
    source_dfs = {
        primary_folders[name]: view_dfs[name] for name in source_views.values()
    }
    run_concurrently(
        spark, *[partial(df.write.parquet, folder) for folder, df in source_dfs.items()]
    )

    def write_derived_view(folder: str, name: str) -> None:
        df = spark.read.schema(view_dfs[source_views[name]].schema).parquet(
            primary_folders[source_views[name]]
        )
        if "ssn_completo" in df.columns:
            df = df.withColumn("ssn", F.col("ssn_completo")).withColumn(
                "ssn_mascarado", F.expr(MASKED_SSN)
            )
        df.select(view_dfs[name].columns).write.parquet(folder)

    run_concurrently(
        spark,
        *[
            partial(write_derived_view, folder, name)
            for folder, name in view_by_folder.items()
            if folder not in source_dfs
        ],
    )


def read_published_metrics(spark: SparkSession, destination: str) -> DataFrame:
    """Read each published path and return its `column_names`, `row_count`, `facts` and `payroll`."""

    def compute_metrics(role: str, view_name: str) -> DataFrame:
        path = view_path(role, view_name)
        df = spark.read.option("recursiveFileLookup", True).parquet(
            f"{destination}/{path}"
        )
        labels = {
            "role_name": role,
            "view_name": view_name,
            "path": path,
            "column_names": ",".join(df.columns),
        }
        return df.select(
            *[F.lit(value).alias(label) for label, value in labels.items()],
            *view_metrics(view_name),
        )

    tasks = [
        partial(compute_metrics, role, name)
        for role in GRANTS
        for name in list_published_views(spark, destination, role)
    ]
    return materialize(union_all(run_concurrently(spark, *tasks)))


def publish_roles(catalog: Catalog, destination: str) -> DataFrame:
    """Publish views for all roles and return one row per role and view, with row and column counts if published."""
    publish_views(catalog, destination)
    role_view_pairs = [(role, view.name) for role in GRANTS for view in VIEWS]
    role_views_df = literal_table(
        catalog.spark, role_view_pairs, "role_name string, view_name string"
    )
    return role_views_df.join(
        read_published_metrics(catalog.spark, destination),
        role_views_df.columns,
        "left",
    ).selectExpr(
        *role_views_df.columns,
        "path IS NOT NULL AS published",
        "row_count",
        "array_size(split(column_names, ',')) AS column_count",
    )


def audience_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish exactly the granted views to each role's folder and summarize the output."""
    return publish_roles(
        star.register_in_catalog(load_scratch_star(spark, folder)),
        Store.scratch(spark).root,
    )


def dashboard_path_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and publish twice to the same paths, and return the published metrics after each run."""
    store = Store.scratch(spark)
    destination = Store.scratch(spark).root
    snapshots = []
    for phase, extract in (("first", PREVIOUS_EXTRACT), ("refreshed", EXTRACT)):
        refresh_warehouse(read_table(spark, folder, extract), store.root)
        publish_views(Catalog.for_store(store), destination)
        snapshots.append(
            read_published_metrics(spark, destination).select(
                F.lit(phase).alias("moment"), "*"
            )
        )
    return union_all(snapshots)
