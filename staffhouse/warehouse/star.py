"""Read the star schema from a stored release, by name through the catalog, or directly from an extract."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.operators.lookup import HotKeys
from staffhouse.sources.catalog import Catalog, create_databases, pinned_relation
from staffhouse.sources.keyed_table import is_keyed
from staffhouse.sources.store import Release
from staffhouse.warehouse import dimensions, model
from staffhouse.warehouse.facts import FACT_COLUMNS, accepted_facts
from staffhouse.warehouse.views import VIEWS, View

# The two fact date columns, each mapped to its foreign key to the calendar dimension.
CALENDAR_ROLES = {
    "data_admissao": "tempo_id_admissao",
    "data_nascimento": "tempo_id_nascimento",
}

# Release metadata key for the skewed employee IDs that require salted joins.
HOT_EMPLOYEES = "hot_employees"


def hot_employees(release: Release) -> HotKeys:
    """Return the skewed employee IDs detected during the release's initial load."""
    return HotKeys(release.notes.get(HOT_EMPLOYEES, ()))


def _live_facts_sql(release: Release) -> str:
    """Build a SQL template over `{fact}` and `{retired}` for current facts, with a `lane` salt for joins on the ID.

    Incremental loads record the last superseded key per changed employee instead of rewriting the fact table.
    """
    hot_keys = hot_employees(release)
    facts_sql = (
        f"SELECT *, {hot_keys.one_lane(['emp_id'], 'fato_id')} AS lane FROM {{fact}}"
    )
    if model.RETIRED_FACTS not in release:
        return facts_sql
    return f"""
        SELECT * FROM ({facts_sql})
        LEFT ANTI JOIN (SELECT *, {hot_keys.every_lane(["retired_emp_id"])} AS retired_lane FROM {{retired}})
        ON emp_id = retired_emp_id AND lane = retired_lane AND fato_id <= retired_up_to
    """


def live_facts(release: Release) -> DataFrame:
    """Read the fact table, excluding rows superseded by later changes."""
    facts_df = release.read(model.FACT.name)
    if model.RETIRED_FACTS not in release:
        return facts_df
    retired_df = release.read(model.RETIRED_FACTS)
    return release.spark.sql(
        _live_facts_sql(release), fact=facts_df, retired=retired_df
    ).drop("lane")


def _live_employees_sql(release: Release) -> str:
    """Build a SQL template over `{employee}` and `{updates}` for the latest version of each employee.

    Incremental loads append changed members under their existing surrogate keys instead of rewriting the dimension.
    """
    if model.EMPLOYEE_UPDATES not in release:
        return "SELECT * FROM {employee}"
    return f"""
        SELECT * FROM {{employee}} LEFT ANTI JOIN {{updates}} USING (funcionario_id)
        UNION ALL
        SELECT newest.* FROM (
            SELECT max_by(struct({", ".join(model.EMPLOYEE.columns)}), updated_in) AS newest
            FROM {{updates}} GROUP BY funcionario_id
        )
    """


def live_employees(release: Release, matching: DataFrame | None = None) -> DataFrame:
    """Read the employee dimension with all updates applied. `matching` filters it by `emp_id` before the shuffle."""

    def read_filtered(table: str) -> DataFrame:
        df = release.read(table)
        return (
            df
            if matching is None
            else df.join(matching.select("emp_id"), "emp_id", "semi").select(df.columns)
        )

    if model.EMPLOYEE_UPDATES not in release:
        return read_filtered(model.EMPLOYEE.name)
    relations = {
        "employee": read_filtered(model.EMPLOYEE.name),
        "updates": read_filtered(model.EMPLOYEE_UPDATES),
    }
    return release.spark.sql(_live_employees_sql(release), **relations)


def read_geography(release: Release) -> DataFrame:
    """Read the location dimension joined with state names."""
    joined_df = release.read(model.LOCATION.name).join(
        release.read(model.STATE.name), "estado_id"
    )
    return joined_df.select(*model.LOCATION.columns, "state")


def read_role_playing_calendar(release: Release, date_column: str) -> DataFrame:
    """Read the calendar dimension's date and key, aliased for one of the `CALENDAR_ROLES`."""
    calendar_df = release.read(model.CALENDAR.name)
    return calendar_df.selectExpr(
        f"data_completa AS {date_column}", f"tempo_id AS {CALENDAR_ROLES[date_column]}"
    )


def resolved_facts(release: Release, *surrogate_keys: str) -> DataFrame:
    """Return current facts with locations and dates (the input schema for all reports), plus any `surrogate_keys`.

    Dimensions are joined one at a time. Spark knows the size of a stored table, but overestimates the size of a
    join between two and would shuffle the fact table instead of broadcasting.
    """
    facts_df = live_facts(release)
    for table in (model.LOCATION, model.STATE):
        facts_df = facts_df.join(release.read(table.name), table.key)
    for date_column, join_key in CALENDAR_ROLES.items():
        facts_df = facts_df.join(
            read_role_playing_calendar(release, date_column), join_key
        )
    return facts_df.selectExpr("fato_id", *FACT_COLUMNS, *surrogate_keys)


def build_release_queries(
    release: Release, views: Sequence[View] = VIEWS, tables: Sequence[str] = ()
) -> dict[str, str]:
    """Return SQL for the `views` and stored `tables`, keyed by name and pinned to this release."""
    create_databases(release.store)
    star_tables = {
        model.RETIRED_FACTS,
        model.EMPLOYEE_UPDATES,
        *(table.name for table in model.TABLES),
    }
    names = [name for name in release.names() if name in tables or name in star_tables]
    pinned = dict(
        zip(
            names,
            run_concurrently(
                release.spark,
                *[partial(pinned_relation, release, name) for name in names],
            ),
        )
    )
    queries = {table: pinned[table] for table in tables}
    if views or model.FACT.name in tables:
        relations = _stored_relations(release, pinned)
        queries |= {view.name: view.sql.format(**relations) for view in views}
        for table, relation in (
            (model.FACT, "fact"),
            (model.EMPLOYEE, "live_employee"),
        ):
            if table.name in tables:
                queries[table.name] = (
                    f"SELECT {', '.join(table.columns)} FROM {relations[relation]}"
                )
    return queries


def register_in_catalog(
    release: Release, views: Sequence[View] = VIEWS, tables: Sequence[str] = ()
) -> Catalog:
    """Atomically switch the catalog to this release's `views` and stored `tables`."""
    catalog = Catalog.for_store(release.store)
    catalog.switch(release.store, build_release_queries(release, views, tables))
    return catalog


def register_all_in_catalog(release: Release) -> Release:
    """Register this release's seven views and all of its non-keyed tables in the catalog."""
    register_in_catalog(
        release,
        tables=[table for table in release.names() if not is_keyed(release, table)],
    )
    return release


def _stored_relations(release: Release, pinned: dict[str, str]) -> dict[str, str]:
    if model.FACT.name not in release:
        raise LookupError(f"No warehouse has been published at {release.store.root}.")
    facts_sql = _live_facts_sql(release).format(
        fact=pinned[model.FACT.name], retired=pinned.get(model.RETIRED_FACTS)
    )
    employee_relations = {
        "employee": pinned[model.EMPLOYEE.name],
        "updates": pinned.get(model.EMPLOYEE_UPDATES),
    }
    employees_sql = f"({_live_employees_sql(release).format(**employee_relations)})"
    salt_sql = hot_employees(release).every_lane(["emp_id"])
    return {
        "fact": f"({facts_sql})",
        "live_employee": employees_sql,
        "employee": f"(SELECT *, {salt_sql} AS lane FROM {employees_sql})",
        "location": pinned[model.LOCATION.name],
        "state": pinned[model.STATE.name],
        "country": pinned[model.COUNTRY.name],
        "place": f"(SELECT * FROM {pinned[model.LOCATION.name]} JOIN {pinned[model.STATE.name]} USING (estado_id))",
        "calendar": pinned[model.CALENDAR.name],
        "gender": pinned[model.GENDER.name],
        "age_band": pinned[model.AGE_BAND.name],
        "salary_band": pinned[model.SALARY_BAND.name],
    }


def summarize_extract(typed_df: DataFrame, mart: View) -> DataFrame:
    """Compute a summary mart directly from typed rows, without a stored warehouse.

    These marts expose no surrogate keys, so locations and dates use natural keys, avoiding sorting and key assignment.
    """
    spark = typed_df.sparkSession
    location_key = {"localizacao_id": F.struct("state", "city")}
    relation_builders = {
        "fact": lambda: accepted_facts(typed_df)
        .withColumns(location_key)
        .withColumnsRenamed(CALENDAR_ROLES),
        "place": lambda: dimensions.places(typed_df).withColumns(location_key),
        "calendar": lambda: dimensions.build_calendar(typed_df).withColumnRenamed(
            "data_completa", "tempo_id"
        ),
        "gender": lambda: dimensions.build_fixed_dimension(spark, model.GENDER),
        "salary_band": lambda: dimensions.build_fixed_dimension(
            spark, model.SALARY_BAND
        ),
    }
    return spark.sql(
        mart.sql, **{name: relation_builders[name]() for name in mart.relations}
    )
