"""Test that sketches and the audit sample match exact results within their stated error bounds."""

from collections import Counter
from math import ceil, sqrt

import numpy as np
import pytest

from staffhouse.analytics.estimates import (
    approx_distinct_employees,
    approx_frequent_values,
    approx_salary_quantiles,
)
from staffhouse.audits.payroll import find_salary_outliers, stratified_audit_sample
from staffhouse.expected import load_expected_queries, load_reference_query
from staffhouse.warehouse.facts import extract_facts
from tests.comparison import assert_matches_sql, assert_same_rows, sql_rows
from tests.records import make_facts_df, make_staff


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_employees(spark, tables):
    exact_rows = sql_rows(tables, load_reference_query("distinct_employees"))
    estimates = approx_distinct_employees(spark, tables).collect()
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in exact_rows])
    true_counts = {row[:2]: row[3] for row in exact_rows}
    errors = np.array(
        [
            abs(row[3] - true_counts[row[:2]]) / max(0.05 * true_counts[row[:2]], 2)
            for row in estimates
        ]
    )
    assert errors.max() <= 2 and (errors <= 1).mean() >= 0.99


def test_salary_quantiles(spark, tables):
    salaries_by_state = dict(sql_rows(tables, load_reference_query("sorted_salaries")))
    rows = approx_salary_quantiles(spark, tables).collect()
    expected = [
        (state, percentile, len(salaries))
        for state, salaries in salaries_by_state.items()
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for state, percentile, n, salary in rows:
        left_rank, right_rank = (
            np.searchsorted(salaries_by_state[state], float(salary), side)
            for side in ("left", "right")
        )
        assert left_rank < right_rank
        assert (
            left_rank + 1 - (0.002 * n + 1)
            <= n * percentile / 100
            <= right_rank + (0.002 * n + 1)
        )


def test_frequent_values(spark, tables):
    exact_rows = sql_rows(tables, load_reference_query("value_counts"))
    true_counts = {(name, value): count for name, value, count, _ in exact_rows}
    n = exact_rows[0][3]
    estimates = {
        (name, value): count
        for name, value, count in approx_frequent_values(spark, tables).collect()
    }
    assert {
        key for key, count in true_counts.items() if count >= 0.003 * n
    } <= estimates.keys()
    assert all(
        true_counts[key] >= 0.002 * n and abs(count - true_counts[key]) <= 0.001 * n
        for key, count in estimates.items()
    )


def test_audit_sample_is_unbiased_subset_that_fills_stratum_quotas(spark, tables):
    population = sql_rows(tables, load_reference_query("standing_in_stratum"))
    sample = stratified_audit_sample(spark, tables).collect()
    stratum_sizes = Counter(row[:2] for row in population)
    expected_draws = [
        (*stratum, draw + 1, size)
        for stratum, size in stratum_sizes.items()
        for draw in range(ceil(size / 50))
    ]
    assert_same_rows([row[:4] for row in sample], expected_draws)
    sampled_facts = [row[:2] + row[4:] for row in sample]
    assert Counter(sampled_facts) <= Counter(row[:4] for row in population)
    percentile_ranks = {row[:4]: row[4:] for row in population}
    assert np.abs(
        np.mean([percentile_ranks[fact] for fact in sampled_facts], axis=0) - 0.5
    ).max() <= 1.5 / sqrt(len(sampled_facts))


def test_outliers_do_not_depend_on_bin_count(spark, awkward_tables):
    outliers = find_salary_outliers(extract_facts(spark, awkward_tables), bins=2)
    assert not outliers.isEmpty()
    assert_matches_sql(
        outliers, awkward_tables, load_expected_queries()["salary_outlier_trim"]
    )


@pytest.mark.parametrize("bins", [1, 2**17])
def test_detects_masked_outlier_and_keeps_value_at_exactly_three_sigma(spark, bins):
    masked_outlier_rows = [make_staff(1)] * 20 + [
        make_staff(2, salary=50100),
        make_staff(3, salary=9_000_000),
    ]
    boundary_rows = [make_staff(4, state="MA")] * 9 + [
        make_staff(5, state="MA", salary="77777.77")
    ]
    outliers = find_salary_outliers(
        make_facts_df(spark, masked_outlier_rows + boundary_rows), bins=bins
    )
    assert_same_rows(outliers, [("IL", 3, 9_000_000, 1), ("IL", 2, 50100, 2)])
