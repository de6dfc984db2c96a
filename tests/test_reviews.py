"""Test the pay and access review reports against hand-computed results and invariants."""

from collections import Counter
from decimal import Decimal
from random import Random

from staffhouse.analytics.band_schemes import build_equal_frequency_salary_bands
from staffhouse.analytics.movement import (
    count_band_transitions,
    payroll_bridge,
    build_payroll_bridge_by_state,
)
from staffhouse.audits.privacy import (
    generalize_pay,
    find_non_employee_requests,
    summarize_grant_usage,
)
from staffhouse.sources.tables import ACCESS_REQUESTS
from tests.comparison import assert_same_rows
from tests.records import (
    delete,
    make_facts_df,
    make_changes_df,
    make_request,
    make_staff,
    make_staged_df,
    table,
    make_typed_df,
    make_upsert,
)

EARLIER_EXTRACT = [
    make_staff(1, salary=100),
    make_staff(2, salary=200),
    make_staff(3, salary=400),
]
LATER_EXTRACT = [
    make_staff(1, salary=50000),
    make_staff(2, salary=250, state="MA"),
    make_staff(4, salary=800),
]


def test_payroll_bridge_matches_expected_amounts(spark):
    bridge_df = build_payroll_bridge_by_state(
        make_staged_df(spark, EARLIER_EXTRACT), make_staged_df(spark, LATER_EXTRACT)
    )
    amounts_df = bridge_df.select(
        "estado",
        "opening",
        "hired",
        "moved_in",
        "pay_changes",
        "moved_out",
        "departed",
        "closing",
    )
    assert_same_rows(
        amounts_df,
        [("IL", 700, 800, 0, 49900, 200, 400, 50800), ("MA", 0, 0, 250, 0, 0, 0, 250)],
    )


def test_payroll_bridge_balances(spark, tables):
    rows = payroll_bridge(spark, tables).collect()
    assert rows and all(
        row.opening
        + row.hired
        + row.moved_in
        + row.pay_changes
        - row.moved_out
        - row.departed
        == row.closing
        for row in rows
    )


def test_band_transitions_match_expected_counts(spark):
    low_band, middle_band = "Até 40k", "40k a 70k"
    transitions_df = count_band_transitions(
        make_staged_df(spark, EARLIER_EXTRACT),
        make_staged_df(spark, [*LATER_EXTRACT, make_staff(1, salary=5)]),
    )
    assert_same_rows(
        transitions_df,
        [
            (low_band, middle_band, 1),
            (low_band, low_band, 1),
            (low_band, None, 1),
            (None, low_band, 1),
        ],
    )


def test_salary_bands_have_equal_counts_rounded_bounds_and_no_gaps(spark):
    salaries = ["500", "1000", "1000.01", "2500", "40000.50", "99999999", "-1", "n/a"]
    bands_df = build_equal_frequency_salary_bands(
        make_typed_df(spark, [make_staff(salary=salary) for salary in salaries]),
        bands=3,
    ).drop("folha_total")
    assert_same_rows(
        bands_df,
        [
            (1, None, 1000, 2),
            (2, Decimal("1000.01"), 3000, 2),
            (3, Decimal("3000.01"), None, 2),
        ],
    )


def test_grant_usage_deduplicates_requests_and_includes_unused_grants(spark):
    access_log = [make_request(1, 1, 7, name="security.vw_rh")] * 2 + [
        make_request(2, 2, 7, " RH", "security.vw_rh"),
        make_request(3, 3, 8),
    ]
    usage_df = summarize_grant_usage(table(spark, ACCESS_REQUESTS, access_log)).drop(
        "last_requested_at"
    )
    expected = [
        ("rh", "security.vw_rh", "allowed", 2, 1),
        ("rh", "dw.x", "not_granted", 1, 1),
    ]
    assert_same_rows(usage_df.filter("requests > 0"), expected)
    assert usage_df.filter("requests = 0").count() == 10


def test_flags_only_requests_outside_employment_periods(spark):
    minutes_per_day = 24 * 60
    access_log = [
        make_request(1, 0, 1),
        make_request(2, 2 * minutes_per_day, 1),
        make_request(3, 4 * minutes_per_day, 1),
        make_request(4, 0, 2),
        make_request(5, 4 * minutes_per_day, 2),
    ]
    changes_df = make_changes_df(
        spark, [delete(1, 1, 1), make_upsert(2, 3, 1), make_upsert(3, 3, 2)]
    )
    result_df = find_non_employee_requests(
        table(spark, ACCESS_REQUESTS, access_log),
        make_typed_df(spark, [make_staff(1)]),
        changes_df,
    )
    assert_same_rows(
        result_df.select("request_id", "status"), [(2, "removed"), (4, "unknown")]
    )


def test_generalized_pay_extract_is_k_anonymous(spark):
    rng = Random(2)

    def make_employee(emp_id: int) -> dict:
        location = {
            "state": f"S{int(60 ** rng.random())}",
            "city": f"C{int(9 ** rng.random())}",
        }
        hire_date = f"1/1/{2000 + int(9 ** rng.random())}"
        gender = "U" if emp_id < 3 else "MF"[emp_id % 2]
        return make_staff(
            emp_id, salary=emp_id, gender=gender, date_of_joining=hire_date, **location
        )

    # Salary uniquely identifies an employee here, and one employee has duplicate fact rows.
    rows = [make_employee(emp_id) for emp_id in range(1, 900)]
    anonymized_rows = generalize_pay(
        make_facts_df(spark, rows + rows[:1] * 9)
    ).collect()
    group_sizes = Counter(row[:-1] for row in set(anonymized_rows))
    assert len(anonymized_rows) == 908 and {group[0] for group in group_sizes} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert all(
        size >= 5 or group == (5, None, None, None, None)
        for group, size in group_sizes.items()
    )
