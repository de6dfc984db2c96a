"""Payroll audits: stratified sampling and salary outlier detection."""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.money import to_cents
from staffhouse.operators.rows import union_all
from staffhouse.operators.sampling import stratified_sample
from staffhouse.sources.scratch import materialize
from staffhouse.warehouse.facts import extract_facts, with_labels
from staffhouse.warehouse.model import SALARY_BANDS


def draw_audit_sample(
    facts_df: DataFrame, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample facts from every state and salary band. The result is deterministic and independent of row order."""
    candidates_df = facts_df.selectExpr(
        "state AS estado", "faixa_salarial_id", "emp_id AS cod_funcionario", "salario"
    )
    return with_labels(
        stratified_sample(candidates_df, ["estado", "faixa_salarial_id"], one_in, seed)
    )


def find_salary_outliers(
    facts_df: DataFrame, num_stddevs: int = 3, bins: int = 2**17
) -> DataFrame:
    """Return the facts removed by iterative sigma clipping per state, with the `round_no` that removed each one.

    A state's remaining salaries always form an interval, so each round is just a pair of bounds and only distinct
    salaries are scanned. Each scan aggregates the interval into at most `bins` bins, which yield exact bounds for as
    long as those fall between bins. If a bound splits a bin, the state is rescanned over its narrower interval.
    """
    salaries_df = materialize(
        facts_df.select(
            "state", "emp_id", "salario", to_cents("salario").alias("cents")
        )
    )
    low = SALARY_BANDS[0].low * 100
    high = SALARY_BANDS[-1].high * 100
    salary_counts_df = materialize(salaries_df.groupBy("state", "cents").count())
    remaining_df = salary_counts_df.selectExpr(
        "*", "0 AS round_no", f"{low}L AS low", f"{high}L AS high"
    )
    bounds_dfs = []
    while True:
        bounds_dfs.append(
            materialize(_compute_next_clip_bounds(remaining_df, num_stddevs, bins))
        )
        unconverged_df = bounds_dfs[-1].where("splits_a_bin")
        if unconverged_df.isEmpty():
            break
        remaining_df = salary_counts_df.join(unconverged_df, "state").where(
            "cents BETWEEN low AND high"
        )
    state_bounds_df = (
        union_all(bounds_dfs)
        .groupBy("state")
        .agg(
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            F.sort_array(F.collect_list(F.struct("round_no", "low", "high"))).alias(
                "cuts"
            ),
        )
    )
    outliers_df = salaries_df.join(state_bounds_df, "state").where(
        "cents NOT BETWEEN low AND high"
    )
    clip_round_sql = "filter(cuts, cut -> cents < cut.low OR cents > cut.high)[0].round_no AS round_no"
    return outliers_df.selectExpr(
        "state AS estado", "emp_id", "salario", clip_round_sql
    )


def _compute_next_clip_bounds(
    remaining_df: DataFrame, num_stddevs: int, bins: int
) -> DataFrame:
    """Compute each state's exact inclusive bounds, in whole cents, for the clipping rounds after `round_no`."""

    def compute_state_bounds(key: tuple, histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        state, round_no = key
        # Python's integers keep the moments exact at any size, so a salary exactly on a bound is never removed.
        histogram_pdf = histogram_pdf.sort_values("lowest")
        prefix_sums = [
            list(accumulate(map(int, histogram_pdf[moment]), initial=0))
            for moment in ("n", "sum", "squares")
        ]
        bin_mins = histogram_pdf["lowest"].tolist()
        bin_maxes = histogram_pdf["highest"].tolist()
        bounds, splits_a_bin, start, end = [], False, 0, len(histogram_pdf)
        while not splits_a_bin:
            n, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
            scaled_margin = isqrt(num_stddevs**2 * (n * sum_squares - total**2))
            low = -((scaled_margin - total) // n)
            high = (total + scaled_margin) // n
            if low <= bin_mins[start] and bin_maxes[end - 1] <= high:
                break
            start, end = bisect_left(bin_maxes, low, start, end), bisect_right(
                bin_mins, high, start, end
            )
            splits_a_bin = bin_mins[start] < low or bin_maxes[end - 1] > high
            bounds.append((state, round_no + len(bounds) + 1, low, high, splits_a_bin))
        return pd.DataFrame(
            bounds, columns=["state", "round_no", "low", "high", "splits_a_bin"]
        )

    binned_df = remaining_df.groupBy(
        "state", "round_no", F.expr(f"(cents - low) DIV ((high - low) DIV {bins} + 1)")
    ).agg(
        F.sum("count").alias("n"),
        F.expr("sum(CAST(cents AS decimal(18,0)) * count) AS sum"),
        F.expr("sum(CAST(cents * cents AS decimal(18,0)) * count) AS squares"),
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
    )
    schema = "state string, round_no int, low bigint, high bigint, splits_a_bin boolean"
    return binned_df.groupBy("state", "round_no").applyInPandas(
        compute_state_bounds, schema
    )


def stratified_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 2% sample of the current facts for a payroll audit."""
    return draw_audit_sample(extract_facts(spark, folder))


def salary_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Return current salary outliers per state, clipping iteratively so extreme outliers do not mask smaller ones."""
    return find_salary_outliers(extract_facts(spark, folder))
