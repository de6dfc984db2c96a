"""Unsupervised entity resolution: find the staging rows that refer to the same person, regardless of employee id.

The model (`match_model`) is fitted on all record pairs without enumerating them. Grouping by a set of fields counts the
pairs that agree on at least those fields, and inclusion-exclusion gives exact counts per agreement pattern. Linking
works similarly: records that agree on a sufficient set of fields are each linked to the first record of their group.

Most records are unique on their identifiers, their parents' names and any two of their other fields. These blocking
keys are checked first, and a record that is unique on one is pruned from every field set that contains it.
"""

import json
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.text import normalize_name
from staffhouse.identity.match_model import (
    FIELD_BITS,
    MASK_HAS_FIELD,
    IDENTIFIERS,
    MASKS,
    MATCH_FIELDS,
    MatchModel,
    fit_match_model,
)
from staffhouse.operators.edit_distance import find_min_rank_within_one_edit
from staffhouse.operators.graph import connected_components
from staffhouse.operators.lookup import HotKeys, broadcast_if_small, skew_join
from staffhouse.operators.ordering import add_row_numbers
from staffhouse.operators.rows import union_all
from staffhouse.sources.scratch import materialize
from staffhouse.sources.tables import EXTRACT, read_table
from staffhouse.warehouse.staging import typed_columns

NAME_FIELDS = ("first_name", "last_name")
_PARENT_NAME_COLUMNS = ("fathers_name", "mothers_name", "mothers_maiden_name")
_LOW_SELECTIVITY_FIELDS = (*NAME_FIELDS, "date_of_birth")
# Minimal field sets with high selectivity. Every larger set contains at least one of them.
_BLOCKING_KEYS = [
    *((field,) for field in MATCH_FIELDS if field not in _LOW_SELECTIVITY_FIELDS),
    *combinations(_LOW_SELECTIVITY_FIELDS, 2),
]
_MAX_BROADCAST_TYPOS = 500_000


def build_identity_records(staging_df: DataFrame) -> DataFrame:
    """Deduplicate rows on employee id and normalized match fields, adding a `record_id` and a `source_rows` count.

    Names are mapped to their canonical spelling so that typos still match. `present` is a bitmask of the record's
    non-null fields, and `shared` is a bitmask of the blocking keys it shares with another record. `ssn_holders` and
    `email_holders` estimate how many distinct people use each of its identifiers.
    """
    typed_cols = typed_columns()
    parent_names = [
        F.concat(normalize_name(col_name), F.lit("/"))
        for col_name in _PARENT_NAME_COLUMNS
    ]
    normalized_cols = {
        "emp_id": typed_cols["emp_id"],
        "first_name": normalize_name("first_name"),
        "last_name": normalize_name("last_name"),
        "parents": F.concat(*parent_names),
        "date_of_birth": typed_cols["date_of_birth"],
        "ssn": F.nullif(F.replace(typed_cols["ssn"], F.lit("-")), F.lit("")),
        "email": F.nullif(typed_cols["email"], F.lit("")),
    }
    deduplicated = (
        staging_df.withColumns(normalized_cols)
        .groupBy(*normalized_cols)
        .agg(F.count("*").alias("source_rows"))
    )
    records = _with_canonical_spellings(
        add_row_numbers(deduplicated, list(normalized_cols), "record_id")
    )
    present_mask_sql = " + ".join(
        f"if({field} IS NULL, 0, {bit})" for field, bit in FIELD_BITS.items()
    )
    return _with_identifier_holder_counts(
        materialize(
            _with_shared_blocking_keys(records).withColumn(
                "present", F.expr(present_mask_sql)
            )
        )
    )


def _with_canonical_spellings(records: DataFrame) -> DataFrame:
    """Replace each name with the most frequent spelling within one edit, unless it is canonical for another name."""
    stack_args = ", ".join(f"'{field}', {field}" for field in NAME_FIELDS)
    spellings = records.selectExpr(
        f"stack({len(NAME_FIELDS)}, {stack_args}) AS (trait, spelling)"
    ).dropna()
    rank = F.struct((-F.count("*")).alias("rarity"), "trait", "spelling").alias("rank")
    ranked = materialize(spellings.groupBy("trait", "spelling").agg(rank))
    candidates = materialize(
        find_min_rank_within_one_edit(
            ranked, ["trait"], "spelling", "rank", "usual"
        ).filter("rank != usual")
    )
    typos = materialize(
        candidates.join(candidates.selectExpr("usual AS rank"), "rank", "left_anti")
    )
    for field in NAME_FIELDS:
        corrections = typos.filter(f"rank.trait = '{field}'").selectExpr(
            f"rank.spelling AS {field}", "usual.spelling"
        )
        records = skew_join(
            records,
            broadcast_if_small(corrections, _MAX_BROADCAST_TYPOS),
            [field],
            "left",
        )
        records = records.withColumn(field, F.coalesce("spelling", field)).drop(
            "spelling"
        )
    return records


def _with_shared_blocking_keys(records: DataFrame) -> DataFrame:
    """Add `shared`, a bitmask of the record's non-null blocking keys, excluding those on which it is unique.

    A singleton block identifies its record, so an aggregation is enough and no join on the blocking key is needed.
    """
    stack_args, mask_terms = [], []
    for i, blocking_key in enumerate(_BLOCKING_KEYS):
        not_null_sql = " AND ".join(f"{field} IS NOT NULL" for field in blocking_key)
        stack_args.append(
            f"{1 << i}, if({not_null_sql}, xxhash64({i}, {', '.join(blocking_key)}), NULL)"
        )
        mask_terms.append(f"if({not_null_sql}, {1 << i}, 0)")
    key_hashes = records.selectExpr(
        "record_id",
        f"stack({len(_BLOCKING_KEYS)}, {', '.join(stack_args)}) AS (probe, value)",
    ).dropna()
    blocks = key_hashes.groupBy("probe", "value").agg(
        F.min("record_id").alias("record_id"), F.count("*").alias("size")
    )
    singletons = (
        blocks.filter("size = 1")
        .groupBy("record_id")
        .agg(F.bit_or("probe").alias("alone"))
    )
    shared_mask = F.expr(f"({' + '.join(mask_terms)}) & ~coalesce(alone, 0)")
    return (
        records.join(singletons.hint("merge"), "record_id", "left")
        .withColumn("shared", shared_mask)
        .drop("alone")
    )


def _with_identifier_holder_counts(records: DataFrame) -> DataFrame:
    """Add a holder count per identifier to materialized records. Only the few that share an identifier are shuffled.

    The number of holders is the median of the distinct counts of first name, last name and birth date. A person with
    many records therefore counts once, even after a surname change or a mistyped date.
    """
    shared_predicates = {
        identifier: f"shared & {1 << _BLOCKING_KEYS.index((identifier,))} > 0"
        for identifier in IDENTIFIERS
    }
    has_shared_identifier = F.expr(" OR ".join(shared_predicates.values()))
    holder_count = F.greatest(
        F.sort_array(F.array(*map(F.count_distinct, _LOW_SELECTIVITY_FIELDS)))[1],
        F.lit(1),
    )
    shared_records = records.filter(has_shared_identifier)
    for identifier, predicate in shared_predicates.items():
        holders = (
            records.filter(predicate)
            .groupBy(identifier)
            .agg(holder_count.alias(f"{identifier}_holders"))
        )
        shared_records = skew_join(
            shared_records,
            materialize(holders.filter(f"{identifier}_holders > 1")),
            [identifier],
            "left",
        )
    combined = union_all(
        [records.filter(~has_shared_identifier), materialize(shared_records)]
    )
    return combined.fillna({f"{identifier}_holders": 1 for identifier in IDENTIFIERS})


def explode_by_pattern(records: DataFrame, patterns: list[int]) -> DataFrame:
    """Emit each record once per pattern on which it could match another, hashing the pattern's fields into `values`."""

    def get_blocking_key_mask(pattern: int) -> int:
        return sum(
            1 << i
            for i, blocking_key in enumerate(_BLOCKING_KEYS)
            if all(pattern & FIELD_BITS[field] for field in blocking_key)
        )

    patterns_json = json.dumps(
        [
            {"pattern": pattern, "probes": get_blocking_key_mask(pattern)}
            for pattern in patterns
        ]
    )
    exploded = records.select(
        "*",
        F.inline(
            F.from_json(
                F.lit(patterns_json), "array<struct<pattern: int, probes: int>>"
            )
        ),
    )
    hash_args = ", ".join(
        f"if(pattern & {bit} > 0, {field}, NULL)" for field, bit in FIELD_BITS.items()
    )
    candidates = exploded.filter(
        "pattern & present = pattern AND probes & shared = probes"
    )
    return candidates.withColumn("values", F.expr(f"xxhash64({hash_args})"))


def count_pairs_per_pattern(records: DataFrame) -> np.ndarray:
    """Count record pairs, indexed by [compared mask, pattern]. Identifiers with multiple holders count as missing."""
    ambiguous_mask_sql = " + ".join(
        f"if({identifier}_holders > 1, {FIELD_BITS[identifier]}, 0)"
        for identifier in IDENTIFIERS
    )
    exploded = explode_by_pattern(
        records.withColumn("present", F.expr(f"present - ({ambiguous_mask_sql})")),
        MASKS.tolist(),
    )
    mask_counts = exploded.groupBy("pattern", "values", "present").agg(
        F.expr("double(count(*)) AS n")
    )
    # The collected list is bounded: each group has at most one entry per `present` mask.
    groups = mask_counts.groupBy("pattern", "values").agg(
        F.collect_list(F.struct("present", "n")).alias("kinds")
    )
    mask_pairs = groups.withColumn("a", F.explode("kinds")).withColumn(
        "b", F.explode("kinds")
    )
    inclusive_count = F.expr("sum(a.n * (b.n - int(a.present = b.present))) / 2")
    pair_counts = np.zeros((len(MASKS), len(MASKS)))
    for compared_mask, pattern, count in (
        mask_pairs.groupBy(F.expr("a.present & b.present"), "pattern")
        .agg(inclusive_count)
        .collect()
    ):
        pair_counts[compared_mask, pattern] = count
    for has_field in MASK_HAS_FIELD.T:
        pair_counts[:, ~has_field] -= pair_counts[:, has_field]
    return pair_counts.clip(min=0)


def match_probability(model: MatchModel) -> Column:
    """Return the match probability of a record pair from its `present`, `other_present` and `pattern` masks.

    An identifier with h holders counts as agreeing with weight 1/h and as missing with the remaining weight, so
    placeholder values contribute almost no evidence.
    """
    probabilities = F.from_json(
        F.lit(json.dumps(model.probabilities.ravel().tolist())), "array<double>"
    )

    def compute_probability(remaining: tuple[str, ...], ignored_mask: int) -> Column:
        if not remaining:
            return probabilities[
                F.expr(
                    f"(present & other_present & ~{ignored_mask}) * {len(MASKS)} + (pattern & ~{ignored_mask})"
                )
            ]
        bit = FIELD_BITS[remaining[0]]
        weight = F.expr(f"if(pattern & {bit} > 0, 1 / {remaining[0]}_holders, 1)")
        return weight * compute_probability(remaining[1:], ignored_mask) + (
            1 - weight
        ) * compute_probability(remaining[1:], ignored_mask | bit)

    return compute_probability(IDENTIFIERS, 0)


def resolve_persons(
    records: DataFrame, model: MatchModel, threshold: float = 0.9
) -> DataFrame:
    """Assign each record a `person_id`: the minimum record id connected to it by matches at or above `threshold`.

    `matched_record_id` and `match_probability` describe its best match. `ids_of_person` > 1 indicates a rehire, and
    `persons_of_id` > 1 indicates an employee id that was reused for several people.
    """
    masked_fields = {
        field: F.expr(f"if(pattern & {bit} > 0, {field}, NULL)")
        for field, bit in FIELD_BITS.items()
    }
    exploded = explode_by_pattern(
        records, model.promising_patterns(threshold)
    ).withColumns(masked_fields)
    join_keys = ["pattern", *MATCH_FIELDS]
    representatives = exploded.groupBy(
        *join_keys, F.col("present").alias("other_present")
    ).agg(F.min("record_id").alias("other_id"))
    candidate_pairs = skew_join(
        exploded, materialize(representatives), join_keys
    ).filter("record_id != other_id")
    max_probability = F.max(match_probability(model)).alias("match_probability")
    scored_pairs = candidate_pairs.groupBy(
        F.col("record_id").alias("one_id"), "other_id"
    ).agg(max_probability)
    matches = materialize(scored_pairs.filter(F.col("match_probability") >= threshold))
    symmetric_matches = matches.select(
        F.expr(
            "stack(2, one_id, other_id, other_id, one_id) AS (record_id, matched_record_id)"
        ),
        "match_probability",
    )
    best_matches = symmetric_matches.groupBy("record_id").agg(
        F.expr("max(struct(match_probability, matched_record_id)) AS link")
    )

    components = connected_components(
        matches.select("one_id", "other_id")
    ).withColumnRenamed("node", "record_id")
    components = components.join(best_matches, "record_id")
    resolved = materialize(
        records.join(components, "record_id", "left").selectExpr(
            "record_id",
            "emp_id",
            "first_name",
            "last_name",
            "date_of_birth",
            "source_rows",
            "coalesce(component, record_id) AS person_id",
            "link.matched_record_id",
            "link.match_probability",
        )
    )
    ids_per_person = resolved.groupBy("person_id").agg(
        F.count_distinct("emp_id").alias("ids_of_person")
    )
    persons_per_id = (
        resolved.groupBy("emp_id")
        .agg(F.count_distinct("person_id").alias("persons_of_id"))
        .dropna()
    )
    # Nearly every count is 1, so join only the exceptions and default the rest.
    id_count_exceptions, person_count_exceptions, hot_person_ids, hot_emp_ids = (
        run_concurrently(
            records.sparkSession,
            lambda: materialize(ids_per_person.filter("ids_of_person != 1")),
            lambda: materialize(persons_per_id.filter("persons_of_id != 1")),
            lambda: HotKeys.find(resolved, ["person_id"]),
            lambda: HotKeys.find(resolved, ["emp_id"]),
        )
    )
    with_counts = skew_join(
        resolved, id_count_exceptions, ["person_id"], "left", hot_person_ids
    ).fillna({"ids_of_person": 1})
    with_counts = skew_join(
        with_counts, person_count_exceptions, ["emp_id"], "left", hot_emp_ids
    )
    return with_counts.withColumn(
        "persons_of_id", F.expr("nvl2(emp_id, coalesce(persons_of_id, 1), NULL)")
    )


def employee_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run entity resolution on the current extract, splitting reused ids and linking rehires."""
    records = build_identity_records(read_table(spark, folder, EXTRACT))
    return resolve_persons(records, fit_match_model(count_pairs_per_pattern(records)))
