"""Key audits: duplicate keys, orphaned foreign keys, unused dimension members and conflicting records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.text import is_non_empty
from staffhouse.operators.lookup import split_by_group_size
from staffhouse.operators.rows import (
    filter_without_pushdown,
    explode_matching_labels,
    union_all,
)
from staffhouse.sources.scratch import materialize
from staffhouse.sources.tables import CHANGES, read_table
from staffhouse.warehouse import dimensions
from staffhouse.warehouse.facts import validate_rows, with_fixed_keys
from staffhouse.warehouse.model import PERSONAL_COLUMNS
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows


def find_duplicate_keys(typed_df: DataFrame) -> DataFrame:
    """Return duplicate employee ids and cities mapped to multiple regions, with their `occurrences`."""
    id_counts_df = (
        dimensions.filter_valid_emp_ids(typed_df)
        .groupBy("emp_id")
        .agg(F.count("*").alias("occurrences"))
    )
    cities_df = dimensions.places(typed_df).withColumnRenamed("regions", "occurrences")
    keys_df = union_all(
        [
            id_counts_df.withColumn("key_name", F.lit("emp_id")),
            cities_df.withColumn("key_name", F.lit("city_state")),
        ]
    )
    return keys_df.filter("occurrences > 1").select(
        "key_name", "emp_id", "city", "state", "occurrences"
    )


def extract_natural_keys(typed_df: DataFrame) -> dict[str, DataFrame]:
    """Return the natural keys of the four extract-derived dimensions, materialized so small ones can be broadcast."""
    key_dfs = {
        "employees": dimensions.build_employees(typed_df).select("emp_id"),
        "states": dimensions.build_states(typed_df).select("state"),
        "places": dimensions.places(typed_df).select("city", "state"),
        "days": dimensions.build_calendar(typed_df).select("data_completa"),
    }
    return dict(
        zip(
            key_dfs,
            run_concurrently(
                typed_df.sparkSession,
                *[partial(materialize, df) for df in key_dfs.values()],
            ),
        )
    )


def find_orphaned_changes(
    changes: DataFrame, natural_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per upsert and `foreign_key` whose value is fully populated but missing from `natural_keys`."""
    upserts_df = with_fixed_keys(parse_staged_rows(changes.filter("NOT is_delete")))
    dimension_lookups = {
        "funcionario": (natural_keys["employees"], F.isnotnull("emp_id")),
        "estado": (natural_keys["states"], is_non_empty("state")),
        "localizacao": (natural_keys["places"], dimensions.has_location()),
        "tempo_admissao": (
            natural_keys["days"].toDF("date_of_joining"),
            F.isnotnull("date_of_joining"),
        ),
        "tempo_nascimento": (
            natural_keys["days"].toDF("date_of_birth"),
            F.isnotnull("date_of_birth"),
        ),
    }
    orphan_dfs = [
        filter_without_pushdown(
            upserts_df.select("change_id", *keys_df.columns),
            is_complete,
            *keys_df.columns,
        )
        .join(keys_df, keys_df.columns, "left_anti")
        .select("change_id", F.lit(name).alias("foreign_key"))
        for name, (keys_df, is_complete) in dimension_lookups.items()
    ]
    fixed_key_violations = {
        "genero": F.expr("genero_id IS NULL"),
        "faixa_etaria": F.expr("faixa_etaria_id IS NULL AND age_in_yrs IS NOT NULL"),
        "faixa_salarial": F.expr("faixa_salarial_id IS NULL AND salary IS NOT NULL"),
    }
    orphan_dfs.append(
        explode_matching_labels(upserts_df, "foreign_key", fixed_key_violations).select(
            "change_id", "foreign_key"
        )
    )
    return union_all(orphan_dfs).distinct()


def find_unused_members(typed_df: DataFrame) -> DataFrame:
    """Return dimension members referenced only by rejected rows, using a single scan and no joins."""
    references_df = validate_rows(typed_df).selectExpr(
        "reason IS NULL AS used",
        """stack(5, 'dim_funcionario', emp_id, NULL, NULL, NULL,
                    'dim_estado', NULL, NULL, state, NULL,
                    'dim_localizacao', NULL, NULL, if(state != '', city, NULL), state,
                    'dim_tempo', NULL, date_of_joining, NULL, NULL,
                    'dim_tempo', NULL, date_of_birth, NULL, NULL) AS (dimension, id, day, name, state)""",
    )
    members_df = references_df.groupBy("dimension", "id", "day", "name", "state").agg(
        F.bool_or("used").alias("used")
    )
    unused_df = members_df.withColumn(
        "member", F.expr("if(used, NULL, coalesce(string(id), string(day), name))")
    )
    return unused_df.filter(is_non_empty("member")).select(
        "dimension", "member", "state"
    )


def find_conflicting_versions(typed_df: DataFrame) -> DataFrame:
    """Return the ids with conflicting versions of name, email and ssn, and whether the dimension row blends them.

    A version that holds the minimum of every column also sorts first (nulls last). The dimension row is therefore
    blended if and only if it differs from the first version, which an aggregation can detect without collecting them.
    """
    sort_key = ", ".join(f"{column} IS NULL, {column}" for column in PERSONAL_COLUMNS)
    _, duplicates_df = split_by_group_size(
        dimensions.filter_valid_emp_ids(typed_df), "emp_id", max_rows=1
    )
    versions_df = duplicates_df.groupBy("emp_id", *PERSONAL_COLUMNS).count()
    min_exprs = [
        F.min(column).alias(column) for column in PERSONAL_COLUMNS if column != "ssn"
    ]
    per_ssn_df = versions_df.groupBy("emp_id", "ssn").agg(
        F.sum("count").alias("source_rows"),
        F.count("*").alias("versions"),
        F.expr(f"min(struct({sort_key})) AS leading"),
        *min_exprs,
    )
    is_blended_sql = " OR ".join(
        f"NOT min({column}) <=> min(leading).{column}" for column in PERSONAL_COLUMNS
    )
    per_id_df = per_ssn_df.groupBy("emp_id").agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("versions").alias("versions"),
        F.count_if(is_non_empty("ssn")).alias("distinct_ssns"),
        F.expr(is_blended_sql).alias("blended"),
    )
    return per_id_df.filter("versions > 1")


def audit_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys in the current extract that violate the warehouse's uniqueness constraints."""
    return find_duplicate_keys(staging_typed(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed upserts that reference members missing from the current extract's dimensions."""
    return find_orphaned_changes(
        read_table(spark, folder, CHANGES),
        extract_natural_keys(staging_typed(spark, folder)),
    )


def unused_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current extract's dimension members that no fact references."""
    return find_unused_members(staging_typed(spark, folder))


def survivorship_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee ids with conflicting rows in the current extract."""
    return find_conflicting_versions(staging_typed(spark, folder))
