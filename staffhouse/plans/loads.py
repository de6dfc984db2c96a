"""Dimension and fact table loads.

Each load inserts missing rows and leaves existing members unchanged, so the same code handles initial and
incremental loads. Surrogate keys are assigned in natural key order, independent of input partitioning.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.money import AMOUNT_TYPE
from staffhouse.operators.constraints import Table
from staffhouse.operators.lookup import HotKeys, find_missing_rows, skew_join
from staffhouse.operators.ordering import add_row_numbers_with_max, add_row_numbers
from staffhouse.operators.rows import explode_named_rows, union_all
from staffhouse.sources.scratch import materialize, temporary_tables
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.warehouse import dimensions, model, star
from staffhouse.warehouse.facts import (
    FACT_COLUMNS,
    FACT_ORDER,
    FIXED_KEYS,
    extract_facts,
    validate_rows,
    with_fixed_keys,
)
from staffhouse.warehouse.staging import staging_typed

# Release metadata key for the calendar's language, so that dates added later use the same language.
LANGUAGE = "language"
_LOCATION_COLUMNS = ["city", "state"]


def get_max_key(df: DataFrame, table: Table) -> int:
    """Return the maximum primary key in `df`, or 0 if it is empty."""
    return df.agg(F.max(table.key)).first()[0] or 0


def get_last_assigned_key(draft: Draft, table: Table) -> int:
    """Return the highest surrogate key ever assigned, even if its row has since been retired or erased."""
    if _last_key_property(table) in draft.notes or table.name not in draft:
        return draft.notes.get(_last_key_property(table), 0)
    return get_max_key(draft.read(table.name), table)


def assign_surrogate_keys(
    draft: Draft, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame | None:
    """Assign the table's next keys, ordered by `order_by`. Return None if `df` is empty and the table exists."""
    previous_max_key = get_last_assigned_key(draft, table)
    keyed_df, max_key = add_row_numbers_with_max(
        df, order_by, table.key, previous_max_key
    )
    draft.notes[_last_key_property(table)] = max_key
    return None if max_key == previous_max_key and table.name in draft else keyed_df


def _last_key_property(table: Table) -> str:
    return f"last_key_of_{table.name}"


def add_members(
    draft: Draft, table: Table, members_df: DataFrame, wide: bool = False
) -> None:
    """Append members missing from the dimension, assigning surrogate keys in natural key order.

    With `wide`, the input must be grouped by a non-null natural key, and only that key is sorted. The surrogate keys
    are then merge-joined back on the existing partitioning, so attributes are not reshuffled or written twice.
    """
    missing_df = members_df.select(*table.unique) if wide else members_df
    if table.name in draft:
        missing_df = find_missing_rows(missing_df, draft.read(table.name), table.unique)
    with temporary_tables(draft.spark):
        if (
            keyed_df := assign_surrogate_keys(draft, table, missing_df, table.unique)
        ) is not None:
            new_members_df = (
                members_df.join(keyed_df.hint("merge"), list(table.unique))
                if wide
                else keyed_df
            )
            draft.append(table.name, table.conform(new_members_df))


def load_fixed_dimensions(draft: Draft) -> None:
    """Load the country, gender, age band and salary band dimensions if they do not exist yet."""

    def load_dimension(table: Table) -> None:
        draft.replace(table.name, dimensions.build_fixed_dimension(draft.spark, table))

    run_concurrently(
        draft.spark,
        *[
            partial(load_dimension, table)
            for table in dimensions.FIXED_MEMBERS
            if table.name not in draft
        ],
    )


def load_geography(draft: Draft, typed_df: DataFrame) -> None:
    """Insert new states, then new cities, and report cities that now map to more than one region."""
    locations_df = dimensions.aggregate_locations(typed_df).withColumn(
        "is_new", F.lit(True)
    )
    if model.LOCATION.name in draft:
        existing_df = star.read_geography(draft).selectExpr(
            "city", "state", "struct(region) AS stored"
        )
        conflict_sql = "stored IS NOT NULL AND NOT region <=> stored.region"
        status_columns = {
            "is_new": F.isnull("stored"),
            "regions": F.expr(f"greatest(regions, if({conflict_sql}, 2, 1))"),
        }
        locations_df = (
            locations_df.join(existing_df, _LOCATION_COLUMNS, "left")
            .withColumns(status_columns)
            .drop("stored")
        )
    with temporary_tables(draft.spark):
        new_or_conflicting_df = materialize(
            locations_df.filter("is_new OR regions > 1")
        )
        valid_locations_df = new_or_conflicting_df.filter(dimensions.has_location())
        new_cities_df, *_ = run_concurrently(
            draft.spark,
            lambda: assign_surrogate_keys(
                draft,
                model.LOCATION,
                valid_locations_df.filter("is_new"),
                _LOCATION_COLUMNS,
            ),
            lambda: add_members(
                draft, model.STATE, dimensions.build_states(new_or_conflicting_df)
            ),
            lambda: _report_region_conflicts(
                draft, valid_locations_df.filter("regions > 1").drop("is_new")
            ),
        )
        if new_cities_df is not None:
            cities_with_state_df = new_cities_df.join(
                draft.read(model.STATE.name), "state"
            )
            draft.append(
                model.LOCATION.name, model.LOCATION.conform(cities_with_state_df)
            )


def _report_region_conflicts(draft: Draft, conflicts_df: DataFrame) -> None:
    """Append new region conflicts. A city already reported keeps the values from the load that first flagged it."""
    if model.DISPUTED_REGIONS in draft:
        conflicts_df = conflicts_df.join(
            draft.read(model.DISPUTED_REGIONS), _LOCATION_COLUMNS, "left_anti"
        )
        if conflicts_df.isEmpty():
            return
    draft.append(model.DISPUTED_REGIONS, conflicts_df)


def load_shared_dimensions(draft: Draft, typed_df: DataFrame) -> None:
    """Update every dimension except the employee dimension from the typed rows."""
    run_concurrently(
        draft.spark,
        lambda: load_geography(draft, typed_df),
        lambda: add_members(
            draft,
            model.CALENDAR,
            dimensions.build_calendar(typed_df, draft.notes.get(LANGUAGE, "en")),
        ),
        lambda: load_fixed_dimensions(draft),
    )


def load_dimensions(draft: Draft, typed_df: DataFrame) -> None:
    """Insert missing members into all eight dimensions."""
    run_concurrently(
        draft.spark,
        lambda: add_members(
            draft, model.EMPLOYEE, dimensions.build_employees(typed_df), wide=True
        ),
        lambda: load_shared_dimensions(draft, typed_df),
    )


def assign_fact_keys(draft: Draft, facts_df: DataFrame) -> DataFrame | None:
    """Run `assign_surrogate_keys` on materialized facts. This reads no dimensions, so it can run while they load.

    The initial load also records the hot employee IDs, so that later fact joins on `emp_id` are salted.
    """

    def record_hot_employees() -> None:
        if star.HOT_EMPLOYEES not in draft.notes:
            draft.notes[star.HOT_EMPLOYEES] = HotKeys.find(facts_df, ["emp_id"]).lanes

    return run_concurrently(
        draft.spark,
        lambda: assign_surrogate_keys(draft, model.FACT, facts_df, FACT_ORDER),
        record_hot_employees,
    )[0]


def append_facts(
    draft: Draft,
    keyed_facts_df: DataFrame | None,
    employees_df: DataFrame | None = None,
) -> None:
    """Look up dimension keys and append the facts. Pass a batch's `employees_df` to avoid a full dimension scan.

    The lookups are left joins, so a missing member surfaces in the constraint check instead of dropping a fact.
    """
    if keyed_facts_df is None:
        return
    employee_keys_df = (
        draft.read(model.EMPLOYEE.name) if employees_df is None else employees_df
    ).select("emp_id", "funcionario_id")
    facts_df = skew_join(
        keyed_facts_df, employee_keys_df, ["emp_id"], "left", star.hot_employees(draft)
    )
    facts_df = facts_df.join(draft.read(model.STATE.name), "state", "left")
    facts_df = facts_df.join(
        draft.read(model.LOCATION.name), ["city", "estado_id"], "left"
    )
    for date_column in star.CALENDAR_ROLES:
        facts_df = facts_df.join(
            star.read_role_playing_calendar(draft, date_column), date_column, "left"
        )
    draft.append(model.FACT.name, model.FACT.conform(facts_df))


def materialize_typed_rows(
    typed_df: DataFrame, *extra_exprs: str
) -> tuple[DataFrame, DataFrame]:
    """Validate and materialize the columns a load needs, plus `extra_exprs`. Return all rows and the accepted facts."""
    select_exprs = [
        *FACT_COLUMNS,
        *model.PERSONAL_COLUMNS,
        "region",
        "reason",
        *extra_exprs,
    ]
    validated_df = materialize(validate_rows(typed_df).selectExpr(*select_exprs))
    typed_to_fact_columns = {
        "date_of_joining": "data_admissao",
        "date_of_birth": "data_nascimento",
    }
    typed_to_fact_columns["last_hike_percent"] = "percentual_ultimo_aumento"
    parsed_df = validated_df.withColumns(
        {
            name: F.col(fact_column)
            for name, fact_column in typed_to_fact_columns.items()
        }
    )
    return parsed_df, validated_df.filter("reason IS NULL").selectExpr(*FACT_COLUMNS)


def load_star(draft: Draft, typed_df: DataFrame) -> None:
    """Load the dimensions, then append the accepted rows to the fact table."""
    with temporary_tables(draft.spark):
        parsed_df, facts_df = materialize_typed_rows(typed_df)
        keyed_facts_df, _ = run_concurrently(
            draft.spark,
            lambda: assign_fact_keys(draft, facts_df),
            lambda: load_dimensions(draft, parsed_df),
        )
        append_facts(draft, keyed_facts_df)


def load_scratch_star(spark: SparkSession, folder: str) -> Release:
    """Load the current extract's dimensions and facts into a scratch store, and return the published release."""
    draft = Store.scratch(spark).draft()
    load_star(draft, staging_typed(spark, folder))
    return draft.publish()


def count_fixed_member_usage(release: Release, typed_df: DataFrame) -> DataFrame:
    """Return every member of the four fixed dimensions with its count of matching typed rows."""
    display_columns = {
        model.COUNTRY: ["country AS label"],
        model.GENDER: ["descricao AS label", "sigla AS code"],
        model.AGE_BAND: [
            "faixa AS label",
            "idade_min AS lower_bound",
            "idade_max AS upper_bound",
        ],
        model.SALARY_BAND: [
            "faixa AS label",
            "salario_min AS lower_bound",
            "salario_max AS upper_bound",
        ],
    }
    members_df = union_all(
        release.read(table.name).selectExpr(
            f"'{table.short_name}' AS dimension", f"{table.key} AS member_id", *columns
        )
        for table, columns in display_columns.items()
    )
    key_counts_df = (
        with_fixed_keys(typed_df)
        .groupBy(*FIXED_KEYS)
        .count()
        .withColumn("pais_id", F.lit(model.COUNTRY_ID))
    )
    keys_by_dimension = {
        table.short_name: [F.col(table.key).cast("bigint").alias("member_id")]
        for table in display_columns
    }
    usage_df = (
        key_counts_df.select(
            explode_named_rows("dimension", keys_by_dimension), "count"
        )
        .groupBy("dimension", "member_id")
        .agg(F.sum("count").alias("staging_rows"))
    )
    bounds = {
        bound: F.col(bound).cast(AMOUNT_TYPE)
        for bound in ("lower_bound", "upper_bound")
    }
    return (
        members_df.withColumns(bounds)
        .join(usage_df, ["dimension", "member_id"], "left")
        .fillna(0, "staging_rows")
    )


def fixed_dimensions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the country, gender and both band dimensions, and count the staging rows that match each member."""
    draft = Store.scratch(spark).draft()
    load_fixed_dimensions(draft)
    return count_fixed_member_usage(draft.publish(), staging_typed(spark, folder))


def dim_state_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the state dimension, with every state referencing the single country member."""
    draft = Store.scratch(spark).draft()
    add_members(
        draft, model.STATE, dimensions.build_states(staging_typed(spark, folder))
    )
    return draft.publish().read(model.STATE.name)


def dim_location_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the state and location dimensions, treating same-named cities in different states as distinct."""
    draft = Store.scratch(spark).draft()
    load_geography(draft, staging_typed(spark, folder))
    return star.read_geography(draft.publish())


def dim_calendar_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the role-playing calendar dimension used for both hire and birth dates."""
    draft = Store.scratch(spark).draft()
    add_members(
        draft, model.CALENDAR, dimensions.build_calendar(staging_typed(spark, folder))
    )
    return draft.publish().read(model.CALENDAR.name)


def dim_employee_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the employee dimension, deduplicated by employee ID."""
    draft = Store.scratch(spark).draft()
    add_members(
        draft,
        model.EMPLOYEE,
        dimensions.build_employees(staging_typed(spark, folder)),
        wide=True,
    )
    return draft.publish().read(model.EMPLOYEE.name)


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions and the fact table, and return the facts joined to their dimensions."""
    return star.resolved_facts(load_scratch_star(spark, folder))


def repeatable_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deterministic fact keys that any load of this extract assigns, using the first three sort columns."""
    sort_columns = FACT_ORDER[:3]
    return add_row_numbers(
        materialize(extract_facts(spark, folder).select(*sort_columns)),
        sort_columns,
        model.FACT.key,
    )
