"""Cluster employee ids into persons by shared Social Security numbers and email addresses."""

from pyspark.sql import DataFrame, SparkSession

from staffhouse.functions.text import is_non_empty
from staffhouse.operators.graph import connected_components, find_small_groups
from staffhouse.warehouse.dimensions import filter_valid_emp_ids
from staffhouse.warehouse.staging import staging_typed

# An SSN or email shared by more ids than this is treated as a placeholder and excluded from matching.
MAX_IDENTIFIER_HOLDERS = 10


def assign_person_ids(typed_df: DataFrame) -> DataFrame:
    """Return each employee id with its cluster's minimum id (`person_id`) and size (`id_count`)."""
    valid_df = filter_valid_emp_ids(typed_df)
    identifiers = valid_df.selectExpr(
        "emp_id", "posexplode(array(replace(ssn, '-'), email)) AS (kind, token)"
    )
    id_groups = find_small_groups(
        identifiers.filter(is_non_empty("token")),
        ["kind", "token"],
        "emp_id",
        MAX_IDENTIFIER_HOLDERS,
    )
    components = connected_components(
        id_groups.selectExpr("array_min(members)", "explode(members)")
    )
    clustered_ids = (
        valid_df.select("emp_id")
        .distinct()
        .join(components.withColumnRenamed("node", "emp_id"), "emp_id", "left")
    )
    return clustered_ids.selectExpr(
        "emp_id",
        "coalesce(component, emp_id) AS person_id",
        "coalesce(size, 1) AS id_count",
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the current extract's employee ids into persons, linking rehires transitively."""
    return assign_person_ids(staging_typed(spark, folder))
