"""Test each job against its reference SQL query on realistic and edge-case tables."""

import pytest

from staffhouse.expected import load_expected_queries
from staffhouse.jobs import JOBS
from staffhouse.sources.tables import SCHEMAS
from tests.comparison import assert_matches_sql
from tests.records import append_input_file

EXPECTED = load_expected_queries()


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_input_file(input_dir, table, [])
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_sample_tables(spark, sample_tables, job):
    assert_matches_sql(JOBS[job](spark, sample_tables), sample_tables, EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED)
def test_edge_case_tables_with_many_partitions(
    spark, awkward_tables, as_on_a_cluster, job
):
    assert_matches_sql(JOBS[job](spark, awkward_tables), awkward_tables, EXPECTED[job])


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables(spark, empty_tables, job):
    result = JOBS[job](spark, empty_tables)
    if job in EXPECTED:
        assert_matches_sql(result, empty_tables, EXPECTED[job])
    elif job == "adjusted_pay_gap":
        assert [(row.coefficient, row.observations) for row in result.collect()] == [
            (None, 0)
        ] * 3
    else:
        assert result.collect() == []
