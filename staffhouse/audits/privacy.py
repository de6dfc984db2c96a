"""Privacy audits: access reviews and re-identification risk from the open employee directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.operators.ordering import as_of_join
from staffhouse.operators.rows import union_all
from staffhouse.operators.survivorship import latest_per_key
from staffhouse.sources.scratch import materialize
from staffhouse.sources.tables import (
    ACCESS_REQUESTS,
    CHANGES,
    literal_table,
    read_table,
)
from staffhouse.warehouse.access import (
    ALLOWED,
    GRANTS,
    evaluate_access_requests,
    granted_views,
)
from staffhouse.warehouse.changes import CHANGE_ORDER
from staffhouse.warehouse.dimensions import filter_valid_emp_ids
from staffhouse.warehouse.facts import extract_facts, with_labels
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows

# Quasi-identifiers an anonymized pay extract may expose, from the most detailed level to the least.
GENERALIZATION_LEVELS = (
    ("genero_id", "estado", "cidade", "ano_admissao"),
    ("genero_id", "estado", "ano_admissao"),
    ("genero_id", "estado"),
    ("genero_id",),
)


def measure_anonymity_by_state(
    facts_df: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Summarize, per state, the sizes of employee groups that share a gender, city and hire date."""
    quasi_identifiers = ["state", "city", "genero_id", "data_admissao"]
    groups_df = facts_df.groupBy(*quasi_identifiers).agg(
        F.count_distinct("emp_id").alias("size")
    )
    return groups_df.groupBy(F.col("state").alias("estado")).agg(
        F.count("*").alias("group_count"),
        F.sum("size").alias("members"),
        F.expr("count_if(size = 1) AS singled_out"),
        F.expr(f"sum(if(size < {min_group_size}, size, 0)) AS in_small_groups"),
        F.max("size").alias("largest_group"),
    )


def generalize_pay(facts_df: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Return each salary with only the quasi-identifiers shared by at least `min_group_size` employees (k-anonymity).

    A fact's `nivel` is the first of `GENERALIZATION_LEVELS` at which its group is large enough, counting only facts
    not assigned to an earlier level. If no level qualifies, everything except the salary is suppressed.
    """
    quasi_identifiers = list(GENERALIZATION_LEVELS[0])
    select_exprs = [
        "genero_id",
        "state AS estado",
        "city AS cidade",
        "year(data_admissao) AS ano_admissao",
    ]
    pay_df = materialize(facts_df.selectExpr("emp_id", *select_exprs, "salario"))
    # Assign levels per distinct quasi-identifier group. Large groups pass at level 1, so only small ones are generalized.
    employee_count = F.count_distinct("emp_id").alias("size")
    groups_df = materialize(
        pay_df.groupBy(*quasi_identifiers).agg(
            employee_count, F.count("*").alias("count")
        )
    )
    hot_keys = HotKeys.from_counts(groups_df, quasi_identifiers)
    small_groups_df = groups_df.filter(F.col("size") < min_group_size).select(
        *quasi_identifiers
    )
    at_risk_df = skew_join(
        pay_df.select("emp_id", *quasi_identifiers),
        small_groups_df,
        quasi_identifiers,
        "left_semi",
        hot_keys,
    )
    for level, level_cols in enumerate(GENERALIZATION_LEVELS[1:], 2):
        at_risk_df = materialize(at_risk_df)
        sizes_df = at_risk_df.groupBy(*level_cols).agg(employee_count)
        safe_df = sizes_df.filter(F.col("size") >= min_group_size).selectExpr(
            *level_cols, f"{level} AS safe_{level}"
        )
        at_risk_df = skew_join(at_risk_df, safe_df, level_cols, "left_anti")
        small_groups_df = skew_join(small_groups_df, safe_df, level_cols, "left")
    fallback_level = F.coalesce(
        *small_groups_df.columns[len(quasi_identifiers) :],
        F.lit(len(GENERALIZATION_LEVELS) + 1),
    )
    pay_df = skew_join(
        pay_df,
        small_groups_df.select(*quasi_identifiers, fallback_level.alias("later")),
        quasi_identifiers,
        "left",
        hot_keys,
    )
    assigned_level = F.coalesce("later", F.lit(1))
    generalized_cols = [
        F.when(
            assigned_level
            <= sum(name in level_cols for level_cols in GENERALIZATION_LEVELS),
            F.col(name),
        ).alias(name)
        for name in quasi_identifiers
    ]
    return with_labels(
        pay_df.select(assigned_level.alias("nivel"), *generalized_cols, "salario")
    )


def summarize_grant_usage(requests_df: DataFrame) -> DataFrame:
    """Return request count, login count and last use per role, object and decision. Unused grants have zero counts."""
    grants = [(role, name, ALLOWED) for role in GRANTS for name in granted_views(role)]
    grants_df = literal_table(
        requests_df.sparkSession,
        grants,
        "role_name string, object_name string, decision string",
    )
    per_login_df = (
        evaluate_access_requests(requests_df)
        .distinct()
        .groupBy(*grants_df.columns, "emp_id")
        .agg(
            F.count("*").alias("requests"), F.max("requested_at").alias("requested_at")
        )
    )
    return (
        union_all([per_login_df, grants_df])
        .groupBy(*grants_df.columns)
        .agg(
            F.expr("coalesce(sum(requests), 0) AS requests"),
            F.count("emp_id").alias("logins"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def find_non_employee_requests(
    requests_df: DataFrame, typed_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the requests whose login did not belong to an employee at request time.

    `status` is 'removed' if the login's latest change as of the request was a delete, so a rehire clears it. It is
    'unknown' if the id appears in neither the typed extract nor any change up to that time.
    """
    change_feed_df = filter_valid_emp_ids(parse_staged_rows(changes)).select(
        "emp_id", *CHANGE_ORDER, "is_delete"
    )
    deduped_changes_df = latest_per_key(
        change_feed_df, ["emp_id", "changed_at"], ["change_id"]
    )
    decisions_df = (
        filter_valid_emp_ids(evaluate_access_requests(requests_df))
        .select("request_id", "emp_id", "requested_at", "decision")
        .distinct()
    )
    joined_df = as_of_join(
        decisions_df,
        deduped_changes_df,
        ["emp_id"],
        at="requested_at",
        since="changed_at",
        name="change",
    )
    removed_df = joined_df.filter("change.is_delete").withColumn(
        "status", F.lit("removed")
    )
    # Force a sort-merge join: Spark underestimates one column of a wide extract and would broadcast all employee ids.
    employee_ids_df = typed_df.select("emp_id").distinct().hint("merge")
    unknown_df = skew_join(
        joined_df.filter("change IS NULL"), employee_ids_df, ["emp_id"], "left_anti"
    )
    non_employee_df = removed_df.unionByName(
        unknown_df.withColumn("status", F.lit("unknown"))
    )
    return non_employee_df.selectExpr(
        *decisions_df.columns, "status", "change.changed_at AS removed_at"
    )


def grant_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize grant usage for an access review, including unused grants and each role's denied requests."""
    return summarize_grant_usage(read_table(spark, folder, ACCESS_REQUESTS))


def access_outside_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged requests made under the id of someone who was not employed at request time."""
    requests_df = read_table(spark, folder, ACCESS_REQUESTS)
    changes_df = read_table(spark, folder, CHANGES)
    return find_non_employee_requests(
        requests_df, staging_typed(spark, folder), changes_df
    )


def access_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate logged read requests against the warehouse's grants and deduplicate the decisions."""
    decisions_df = evaluate_access_requests(read_table(spark, folder, ACCESS_REQUESTS))
    return decisions_df.select(
        "request_id", "role_name", "object_name", "decision"
    ).distinct()


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count the employees in a de-identified pay extract who could be re-identified from the open directory."""
    return measure_anonymity_by_state(extract_facts(spark, folder))


def anonymous_pay_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current salaries, with gender, location and hire year only where at least five employees share them."""
    return generalize_pay(extract_facts(spark, folder))
