"""Headcount and payroll by warehouse dimension. Facts are pre-aggregated before labels and subtotals are added."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.money import TOTAL_TYPE, exact_mean, mean_sql, total
from staffhouse.warehouse.dimensions import places
from staffhouse.warehouse.facts import (
    FIXED_KEYS,
    accepted_facts,
    extract_facts,
    with_labels,
)
from staffhouse.warehouse.model import COUNTRY_NAME, MEASURE
from staffhouse.warehouse.staging import staging_typed

GEOGRAPHY_LEVELS = ("pais", "regiao", "estado", "cidade")


def _count_and_payroll_aggs() -> list[Column]:
    return [F.count("*").alias("facts"), total("salario").alias("payroll")]


def _total_and_mean_aggs() -> list[Column]:
    mean = F.expr(mean_sql("sum(payroll)", "sum(facts)"))
    return [total("payroll").alias("folha_total"), mean.alias("salario_medio")]


def roll_up_geography(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up headcount and payroll by country, region, state and city.

    The `nivel` column distinguishes a total row from a row with a null region.
    """
    city_totals = (
        facts.groupBy("city", "state")
        .agg(*_count_and_payroll_aggs())
        .join(locations, ["city", "state"])
    )
    renamed = city_totals.selectExpr(
        f"'{COUNTRY_NAME}' AS pais",
        "region AS regiao",
        "state AS estado",
        "city AS cidade",
        "facts",
        "payroll",
    )
    level = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in reversed(GEOGRAPHY_LEVELS)]
    )
    grouping_sets = [
        GEOGRAPHY_LEVELS[:depth] for depth in range(1, len(GEOGRAPHY_LEVELS) + 1)
    ]
    totals = renamed.groupingSets(grouping_sets, *GEOGRAPHY_LEVELS).agg(
        level.alias("nivel"),
        F.sum("facts").alias("qtd_funcionarios"),
        *_total_and_mean_aggs(),
    )
    return totals.select(
        "nivel", *GEOGRAPHY_LEVELS, "qtd_funcionarios", "folha_total", "salario_medio"
    )


def cube_with_distinct_employees(facts: DataFrame) -> DataFrame:
    """Cube by gender, age band and salary band, with fact counts, exact distinct employee counts and payroll.

    A plain cube would shuffle every id eight times. The cube has 90 cells, and nearly every employee's facts fall in
    one or two. Employees are therefore counted per *set of cells*, and only those sets are expanded into cube slices.
    A set's employees are counted once per slice, regardless of how many of its cells the slice contains.
    """
    per_cell = facts.groupBy("emp_id", *FIXED_KEYS).agg(*_count_and_payroll_aggs())
    entries = F.collect_list(
        F.struct(F.struct(*FIXED_KEYS).alias("cell"), "facts", "payroll")
    )
    per_employee = per_cell.groupBy("emp_id").agg(
        F.sort_array(entries).alias("entries")
    )
    per_cell_set = (
        per_employee.select(F.col("entries.cell").alias("cells"), F.inline("entries"))
        .groupBy("cells", "cell")
        .agg(
            F.count("*").alias("employees"),
            F.sum("facts").alias("facts"),
            total("payroll").alias("payroll"),
        )
    )
    slice_keys = [
        F.struct(
            *[
                F.when(F.lit(is_included), F.col(f"cell.{key}")).alias(key)
                for key, is_included in zip(FIXED_KEYS, grouping_mask)
            ]
        )
        for grouping_mask in product((True, False), repeat=len(FIXED_KEYS))
    ]
    per_cell_set_and_slice = (
        per_cell_set.select("*", F.inline(F.array(*slice_keys)))
        .groupBy("cells", *FIXED_KEYS)
        .agg(
            F.max("employees").alias("employees"),
            F.sum("facts").alias("facts"),
            total("payroll").alias("payroll"),
        )
    )
    count_aggs = [
        F.sum("facts").alias("qtd_funcionarios"),
        F.sum("employees").alias("qtd_distintos"),
    ]
    return with_labels(
        per_cell_set_and_slice.groupBy(*FIXED_KEYS).agg(
            *count_aggs, *_total_and_mean_aggs()
        )
    )


def summarize_raises_by_tenure(facts: DataFrame) -> DataFrame:
    """Compute the mean last raise and the cost of repeating it, by completed years of tenure and salary band."""
    tenure_years = F.floor("tempo_empresa_anos").cast("int").alias("anos_de_casa")
    return with_labels(
        facts.groupBy(tenure_years, "faixa_salarial_id").agg(
            F.count("*").alias("qtd_funcionarios"),
            F.count("percentual_ultimo_aumento").alias("qtd_com_percentual"),
            exact_mean("percentual_ultimo_aumento", MEASURE).alias("aumento_medio"),
            F.expr("sum(salario * percentual_ultimo_aumento) * 0.01")
            .cast(TOTAL_TYPE)
            .alias("custo_repeticao"),
        )
    )


def payroll_geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report current payroll at every level of the geography hierarchy, for drill-down from country to city."""
    typed_rows = staging_typed(spark, folder)
    return roll_up_geography(accepted_facts(typed_rows), places(typed_rows))


def workforce_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current workforce cube for dashboards, with separate fact row and distinct employee counts."""
    return cube_with_distinct_employees(extract_facts(spark, folder))


def raise_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the current workforce's most recent raises by tenure and salary band."""
    return summarize_raises_by_tenure(extract_facts(spark, folder))
