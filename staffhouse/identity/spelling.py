"""Fuzzy matching of city and employee names by edit distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.text import FULL_NAME, is_non_empty
from staffhouse.operators.edit_distance import (
    find_min_rank_within_one_edit,
    find_pairs_one_edit_apart,
)
from staffhouse.operators.ordering import add_row_numbers
from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.sources.scratch import materialize
from staffhouse.warehouse.dimensions import places
from staffhouse.warehouse.staging import staging_typed


def suggest_city_spellings(locations: DataFrame) -> DataFrame:
    """For each city, suggest the most frequent city in its state with more rows and within one edit, ignoring case."""
    normalized = locations.selectExpr(
        "state",
        "city",
        "staging_rows",
        "lower(city) AS name",
        "-staging_rows AS rarity",
    )
    ranked = add_row_numbers(normalized, ["state", "rarity", "city"], "rank")
    best_matches = find_min_rank_within_one_edit(
        ranked, ["state"], "name", "rank", "best_rank"
    )
    candidates = ranked.selectExpr(
        "rank AS best_rank",
        "city AS suggested_city",
        "staging_rows AS suggested_rows",
        "name AS suggested_name",
    )
    suggestions = (
        best_matches.join(ranked, "rank")
        .join(candidates, "best_rank")
        .selectExpr(
            "state",
            "city",
            "staging_rows",
            "suggested_city",
            "suggested_rows",
            "int(name != suggested_name) AS distance",
        )
    )
    return suggestions.filter("suggested_rows > staging_rows")


def find_similar_name_pairs(
    typed_df: DataFrame, ids_per_bucket: int = 1000
) -> DataFrame:
    """Return employee id pairs with the same birth date and names within one edit, with their minimum `distance`.

    Names are deduplicated before matching. The ids of a frequent name are salted into buckets to avoid skew, so that
    pair generation is spread across many tasks.
    """
    person_keys = ["date_of_birth", "name"]
    is_complete = (
        F.isnotnull("emp_id")
        & F.isnotnull("date_of_birth")
        & is_non_empty("first_name")
        & is_non_empty("last_name")
    )
    employees = filter_without_pushdown(typed_df, is_complete).selectExpr(
        "emp_id", "date_of_birth", f"lower({FULL_NAME}) AS name"
    )
    employees = materialize(employees.distinct())
    name_counts = materialize(
        employees.groupBy(*person_keys).agg(F.count("*").alias("ids"))
    )

    fuzzy_matches = find_pairs_one_edit_apart(
        name_counts, ["date_of_birth"], "name"
    ).selectExpr(
        "one.date_of_birth",
        "one.name",
        "other.name AS other_name",
        "other.ids",
        "1 AS distance",
    )
    exact_matches = name_counts.filter("ids > 1").selectExpr(
        *person_keys, "name AS other_name", "ids", "0 AS distance"
    )
    matches = fuzzy_matches.unionByName(exact_matches).withColumn(
        "tiles", F.expr(f"ids DIV {ids_per_bucket} + 1")
    )
    matches = materialize(matches.withColumn("match", F.monotonically_increasing_id()))

    left_df = matches.join(employees, person_keys).selectExpr(
        "match", "explode(sequence(0, tiles - 1)) AS tile", "emp_id AS one", "distance"
    )
    right_df = matches.join(
        employees.withColumnRenamed("name", "other_name"),
        ["date_of_birth", "other_name"],
    )
    right_df = right_df.selectExpr(
        "match", "pmod(xxhash64(emp_id), tiles) AS tile", "emp_id AS other"
    )
    return (
        left_df.join(right_df.hint("merge"), ["match", "tile"])
        .filter("one != other")
        .groupBy(
            F.least("one", "other").alias("emp_id_a"),
            F.greatest("one", "other").alias("emp_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations in the current extract that are likely spelling variants of a more frequent city."""
    return suggest_city_spellings(places(staging_typed(spark, folder)))


def similar_employee_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate employees in the current extract: same birth date and nearly the same name."""
    return find_similar_name_pairs(staging_typed(spark, folder))
