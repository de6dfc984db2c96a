"""Test the match model against synthetic ground truth and brute-force pairwise scoring."""

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from staffhouse.identity import matching
from staffhouse.identity.match_model import (
    FIELD_BITS,
    IDENTIFIERS,
    MASKS,
    fit_match_model,
)
from tests.records import make_staff, make_staged_df


def generate_staff_rows(num_people: int = 500) -> tuple[list[dict], dict[int, int]]:
    """Return staging rows with unique IDs and a map from ID to true person. Includes rehires and siblings."""
    rng, rows, person_by_emp_id = Random(6), [], {}

    def generate_name(pool_size: int) -> str:
        return "".join(
            Random(rng.randrange(pool_size)).choices("abcdefghijklmnop", k=6)
        ).title()

    def generate_identifiers() -> dict:
        return {
            "ssn": f"9{rng.randrange(10**8)}",
            "email": f"{rng.randrange(10**9)}@example.com",
        }

    family = dict.fromkeys(
        ["last_name", "fathers_name", "mothers_name", "mothers_maiden_name"]
    )
    for person in range(num_people):
        if person % 10 != 9:
            family = {field: generate_name(150) for field in family}
        birth_date = (
            f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1960, 2000)}"
        )
        record = (
            family
            | generate_identifiers()
            | {"first_name": generate_name(80), "date_of_birth": birth_date}
        )
        for _ in range(rng.choices([1, 2, 4], [75, 20, 5])[0]):
            data_errors = [
                {"last_name": record["last_name"][1:]},
                {"fathers_name": None},
                {"date_of_birth": "13/13/1990"},
            ]
            data_errors += [
                {"first_name": record["first_name"].upper()},
                {"ssn": "000-00-0000", "email": "none@example.com"},
            ]
            person_by_emp_id[len(rows)] = person
            rows.append(
                make_staff(len(rows), **record | rng.choice([{}] * 10 + data_errors))
            )
            changed_field = rng.choice(["ssn", "email", "phone"])
            record[changed_field] = generate_identifiers().get(changed_field)
    return rows, person_by_emp_id


def pairs_within(groups: dict) -> set[tuple]:
    return {
        (a, b) for a, b in combinations(sorted(groups), 2) if groups[a] == groups[b]
    }


def comparison_pattern(
    left: dict, right: dict, ignored_mask: int = 0
) -> tuple[int, int]:
    compared_mask = left["present"] & right["present"] & ~ignored_mask
    return (
        compared_mask,
        sum(bit for field, bit in FIELD_BITS.items() if left[field] == right[field])
        & compared_mask,
    )


def shared_identifier_mask(record: dict) -> int:
    return sum(
        FIELD_BITS[identifier]
        for identifier in IDENTIFIERS
        if record[f"{identifier}_holders"] > 1
    )


def reference_match_probability(model, left: dict, right: dict) -> float:
    ssn, email = (
        1 / left[f"{name}_holders"] if left[name] == right[name] else 1
        for name in IDENTIFIERS
    )
    weights = product(
        [(0, ssn), (FIELD_BITS["ssn"], 1 - ssn)],
        [(0, email), (FIELD_BITS["email"], 1 - email)],
    )
    return sum(
        a * b * model.probabilities[comparison_pattern(left, right, x | y)]
        for (x, a), (y, b) in weights
        if a * b
    )


@pytest.fixture(scope="module")
def fitted(spark):
    rows, person_by_emp_id = generate_staff_rows()
    records_df = matching.build_identity_records(make_staged_df(spark, rows))
    pair_counts = matching.count_pairs_per_pattern(records_df)
    model = fit_match_model(pair_counts)
    resolved = matching.resolve_persons(records_df, model).collect()
    return (
        person_by_emp_id,
        [row.asDict() for row in records_df.collect()],
        pair_counts,
        model,
        resolved,
    )


def test_pair_counts_match_brute_force(fitted):
    _, records, pair_counts, _, _ = fitted
    patterns = [
        comparison_pattern(a, b, shared_identifier_mask(a) | shared_identifier_mask(b))
        for a, b in combinations(records, 2)
    ]
    assert +Counter(dict(np.ndenumerate(pair_counts))) == Counter(patterns)


def test_resolved_persons_match_transitive_closure_of_pairs_above_threshold(fitted):
    _, records, _, model, resolved = fitted
    person_by_record = {record["record_id"]: record["record_id"] for record in records}
    for left, right in combinations(records, 2):
        if reference_match_probability(model, left, right) >= 0.9:
            canonical_id, merged_id = sorted(
                person_by_record[record["record_id"]] for record in (left, right)
            )
            person_by_record = {
                record: canonical_id if person_id == merged_id else person_id
                for record, person_id in person_by_record.items()
            }
    assert {row.record_id: row.person_id for row in resolved} == person_by_record
    assert all(
        row.match_probability >= 0.9 for row in resolved if row.ids_of_person > 1
    )


def test_links_rehires_but_not_siblings(fitted):
    person_by_emp_id, _, _, _, resolved = fitted
    true_pairs = pairs_within(person_by_emp_id)
    predicted_pairs = pairs_within({row.emp_id: row.person_id for row in resolved})
    assert len(true_pairs & predicted_pairs) / len(predicted_pairs) >= 0.98
    assert len(true_pairs & predicted_pairs) / len(true_pairs) >= 0.97


def test_reused_emp_id_resolves_to_separate_persons(spark, fitted):
    model = fitted[3]
    other_person = {
        "first_name": "Rui",
        "last_name": "Dias",
        "date_of_birth": "5/5/1975",
    }
    other_person |= {"ssn": "9", "email": "r@example.com"}
    records_df = matching.build_identity_records(
        make_staged_df(
            spark,
            [
                make_staff(1),
                make_staff(1),
                make_staff(2),
                make_staff(None),
                make_staff(1, **other_person),
            ],
        )
    )
    resolved_df = matching.resolve_persons(records_df, model)
    assert set(
        resolved_df.select(
            "emp_id", "first_name", "source_rows", "ids_of_person", "persons_of_id"
        ).collect()
    ) == {
        (1, "ana", 2, 2, 2),
        (2, "ana", 1, 2, 1),
        (None, "ana", 1, 2, None),
        (1, "rui", 1, 1, 2),
    }


def test_large_clusters_stay_intact_and_placeholders_do_not_link_records(spark, fitted):
    rows, person_by_emp_id = [], {}

    def add_records(person: str, count: int = 1, **fields) -> None:
        for _ in range(count):
            person_by_emp_id[len(rows)] = person
            rows.append(
                make_staff(
                    len(rows),
                    **{"first_name": person, "ssn": person, "email": person} | fields,
                )
            )

    for person, num_records, birth_date in (
        ("Ana", 11, "1/2/1980"),
        ("Ruben", 50, "3/4/1970"),
    ):
        add_records(person, num_records - 1, date_of_birth=birth_date)
        add_records(person, last_name="Silvq", date_of_birth=birth_date)
    for letter in "cdefghijklmnop":
        add_records(
            letter * 5,
            ssn="000-00-0000",
            email="none@example.com",
            date_of_birth=f"5/{ord(letter) - 96}/1990",
        )
    resolved_df = matching.resolve_persons(
        matching.build_identity_records(make_staged_df(spark, rows)), fitted[3]
    )
    assert pairs_within(
        dict(resolved_df.select("emp_id", "person_id").collect())
    ) == pairs_within(person_by_emp_id)


def test_last_name_tolerates_typo_and_parent_names_are_compared_as_one_field(spark):
    parents = {
        "fathers_name": "Jo Dias",
        "mothers_name": "Eva Dias",
        "mothers_maiden_name": "Reis",
    }
    rows = [
        make_staff(1, **parents),
        make_staff(2, last_name="Slva", **parents | {"fathers_name": "Jo Lima"}),
    ]
    left, right = matching.build_identity_records(make_staged_df(spark, rows)).collect()
    assert left.last_name == right.last_name and left.parents != right.parents


def test_explode_by_pattern_has_bounded_fan_out(spark, sample_tables):
    records_df = matching.build_identity_records(
        spark.read.parquet(f"{sample_tables}/rh_raw.parquet")
    )
    assert (
        matching.explode_by_pattern(records_df, MASKS.tolist()).count()
        < 7 * records_df.count()
    )


def test_shared_field_flags_are_materialized_and_read_without_shuffle(spark, capsys):
    # The SSNs are synthetic.
    other_person = {
        "first_name": "Rui",
        "last_name": "Dias",
        "date_of_birth": "5/5/1975",
        "email": None,
    }
    unrelated_person = {
        "first_name": "Eva",
        "last_name": "Reis",
        "date_of_birth": None,
        "ssn": "9",
        "email": "e@example.com",
    }
    records_df = matching.build_identity_records(
        make_staged_df(
            spark,
            [
                make_staff(1),
                make_staff(2),
                make_staff(3, **other_person),
                make_staff(4, **unrelated_person),
            ],
        )
    )
    shared_counts_df = records_df.selectExpr(
        "emp_id", "bit_count(shared)", "ssn_holders", "email_holders"
    )
    assert set(shared_counts_df.collect()) == {
        (1, 5, 2, 1),
        (2, 5, 2, 1),
        (3, 1, 2, 1),
        (4, 0, 1, 1),
    }
    records_df.explain()
    assert "Exchange" not in capsys.readouterr().out
