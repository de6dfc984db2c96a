"""Register stored tables and views in the Spark catalog for SQL clients and BI tools.

The catalog updates one object at a time, but readers must never see a mix of two loads. A single *pointer* view
therefore holds every query as a branch of a union, and each registered name is a static view that selects its branch;
the optimizer prunes the others. Replacing the pointer switches all views atomically.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffhouse.concurrency import run_concurrently
from staffhouse.sources.store import Release, Store

FILES_DATABASE = "staffhouse_files"
_PERSISTENT_COMMENT = "Points at a warehouse that outlasts the application."


@dataclass(frozen=True)
class Catalog:
    """The names of one warehouse, such as `datamart.vw_fato_rh`, each behind a `prefix`."""

    spark: SparkSession
    prefix: str = ""

    @classmethod
    def for_store(cls, store: Store) -> "Catalog":
        """Return the store's catalog, prefixed with `scratch_` if a scratch store would replace persistent entries."""
        unprefixed = cls(store.spark)
        spark_catalog = store.spark.catalog
        has_persistent_pointer = (
            spark_catalog.tableExists(unprefixed.pointer)
            and spark_catalog.getTable(unprefixed.pointer).description
            == _PERSISTENT_COMMENT
        )
        return (
            cls(store.spark, "scratch_")
            if has_persistent_pointer and store.is_scratch
            else unprefixed
        )

    @property
    def pointer(self) -> str:
        return f"{FILES_DATABASE}.{self.prefix}current_release"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.prefix + name)

    def switch(self, store: Store, queries: Mapping[str, str]) -> None:
        """Atomically point all views at their new queries. Views missing from `queries` can no longer be read."""
        create_databases(
            store, {self.prefix + name.partition(".")[0] for name in queries}
        )
        columns = {name: name.replace(".", "__") for name in queries}

        def build_branch_sql(name: str) -> str:
            select_exprs = [
                f"{'struct(*)' if view_name == name else 'NULL'} AS {column}"
                for view_name, column in columns.items()
            ]
            return f"SELECT '{name}' AS name, {', '.join(select_exprs)} FROM ({queries[name]})"

        comment = "" if store.is_scratch else f"COMMENT '{_PERSISTENT_COMMENT}'"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.pointer} {comment} AS {' UNION ALL '.join(map(build_branch_sql, queries))}"
        )

        def create_view_if_missing(name: str) -> None:
            if not self.spark.catalog.tableExists(self.prefix + name):
                query = f"SELECT {columns[name]}.* FROM {self.pointer} WHERE name = '{name}'"
                self.spark.sql(
                    f"CREATE VIEW {self.prefix}{name} WITH SCHEMA EVOLUTION AS {query}"
                )

        run_concurrently(
            self.spark, *[partial(create_view_if_missing, name) for name in queries]
        )


def create_databases(store: Store, names: Iterable[str] = ()) -> None:
    """Create any missing databases under the store's root folder."""
    for name in {FILES_DATABASE, *names}:
        store.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(f'{store.root}/{name}')}"
        )


def pinned_relation(release: Release, table: str) -> str:
    """Return a SQL subquery for the table as of this release, registering each folder as an immutable external table."""
    schema_ddl = release.schema(table).toDDL()
    selects = []
    for folder in release.folders(table):
        name = _external_table_name(folder)
        release.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION {_quote_sql_string(folder)}"
        )
        selects.append(f"SELECT * FROM {name}")
    return f"({' UNION ALL '.join(selects)})"


def drop_external_tables(spark: SparkSession, folders: Iterable[str]) -> None:
    """Drop the external tables that point to the given deleted folders."""
    if spark.catalog.databaseExists(FILES_DATABASE):
        for folder in folders:
            spark.sql(f"DROP TABLE IF EXISTS {_external_table_name(folder)}")


def _external_table_name(folder: str) -> str:
    return f"{FILES_DATABASE}.{'_'.join(folder.split('/')[-2:])}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
