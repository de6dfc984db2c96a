"""Check physical plans for performance problems that small inputs would otherwise hide."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.jobs import JOBS
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.sources.tables import CHANGES, EXTRACT, read_parquet
from staffhouse.warehouse.facts import VALIDATION_COLUMNS, extract_facts
from tests.comparison import assert_same_rows
from tests.records import append_input_file, make_staff, make_upsert


def final_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture
def skew_shows_early(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


def test_report_prunes_columns_and_parses_each_value_once(
    spark, sample_tables, configure
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )
    plan = final_plan(
        extract_facts(spark, sample_tables)
        .filter("salario > 0")
        .groupBy("state")
        .sum("salario")
    )
    assert re.findall(
        r"(\w+):string", re.search(r"ReadSchema: (\S+)", plan)[1]
    ) == list(VALIDATION_COLUMNS)
    assert plan.count("RLIKE") == 5
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    """audit_types audit_dropped_rows unused_dimension_members workforce_cube gender_pay_gap salary_percentiles_by_city
    payroll_deciles hiring_trend approx_frequent_values""".split(),
)
def test_job_uses_single_scan_without_joins_or_python_udfs(spark, sample_tables, job):
    plan = final_plan(JOBS[job](spark, sample_tables))
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    "mart_flat reband_facts band_scheme_coverage payroll_month_end salary_position audit_foreign_keys".split(),
)
def test_range_lookups_and_totals_avoid_nested_loop_and_cartesian_joins(
    spark, sample_tables, job
):
    plan = final_plan(JOBS[job](spark, sample_tables))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_access_audit_does_not_broadcast_employee_ids(spark, sample_tables):
    assert "Broadcast" not in final_plan(
        JOBS["access_outside_employment"](spark, sample_tables)
    )


def test_read_parquet_repartitions_only_large_single_row_group_files(spark, tmp_path):
    arrow_table = pa.table({"n": range(120_000), "unused": range(120_000)})
    for name, group_size in [("whole", 120_000), ("split", 60_000)]:
        pq.write_table(arrow_table, tmp_path / name, row_group_size=group_size)
    single_group_df, multi_group_df = (
        read_parquet(spark, str(tmp_path / name), "n long, unused long")
        for name in ("whole", "split")
    )
    assert largest_partition_share(
        single_group_df
    ) < 0.15 and "unused" not in final_plan(single_group_df.select("n"))
    assert "Exchange" not in final_plan(multi_group_df)


def test_aqe_splits_hot_key_in_skew_join_but_not_plain_join(spark, skew_shows_early):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in final_plan(df.join(counts_df, "key"))
    assert "skew=true" in final_plan(skew_join(df, counts_df, ["key"]))


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_balances_partitions_and_preserves_join_result(
    spark, as_on_a_cluster, how
):
    df = spark.range(0, 9000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = (
        spark.range(9000)
        .toDF("key")
        .filter("key % 50 = 1" if how == "left_anti" else "key % 50 != 1")
    )
    unsalted_df, salted_df = (
        skew_join(df, lookup_df, ["key"], how, hot_keys)
        for hot_keys in (HotKeys(), HotKeys.find(df, ["key"]))
    )
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df) < 0.25
        and largest_partition_share(unsalted_df) > 0.4
    )


@pytest.mark.parametrize(
    "job",
    [
        "view_director",
        "salary_position",
        "staging_merge_changes",
        "fact_incremental_load",
    ],
)
def test_duplicate_rows_do_not_skew_partitions(
    spark, tmp_path, as_on_a_cluster, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    for part in range(8):
        unique_rows = [
            make_staff(n, salary=41000 + n)
            for n in range(part * 2000 + 1, (part + 1) * 2000)
        ]
        append_input_file(tmp_path, EXTRACT, unique_rows + [make_staff(0)] * 1000)
    append_input_file(
        tmp_path, CHANGES, [make_upsert(n, n % 20, n) for n in range(1, 16000, 4)]
    )
    assert largest_partition_share(JOBS[job](spark, str(tmp_path))) < 0.27


@pytest.mark.parametrize(
    "job, keys",
    [("top_payroll", 1), ("mart_hires_by_quarter", 2), ("mart_band_by_gender", 2)],
)
def test_report_output_is_sorted(spark, sample_tables, as_on_a_cluster, job, keys):
    sort_keys = [row[:keys] for row in JOBS[job](spark, sample_tables).collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("job", ["salary_model", "anonymous_pay_extract"])
def test_hot_city_key_does_not_skew_partitions(
    spark, tmp_path, as_on_a_cluster, configure, job
):
    configure({"spark.sql.shuffle.partitions": 40})
    for part in range(4):
        emp_ids = range(part * 3000, (part + 1) * 3000)
        append_input_file(
            tmp_path,
            EXTRACT,
            [
                make_staff(n, salary=41000 + n, city=f"Town {n % 3 and n % 2000}")
                for n in emp_ids
            ],
        )
    assert largest_partition_share(JOBS[job](spark, str(tmp_path))) < 0.06
