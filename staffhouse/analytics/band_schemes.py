"""Evaluate table-driven band schemes, whose bands may overlap, leave gaps or be open-ended.

To avoid a range join between facts and bands, facts are aggregated per value and each band's totals are computed as
the difference between the running totals at its bounds. The cost is therefore independent of the number of bands.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from staffhouse.operators.distribution import with_running_totals
from staffhouse.operators.rows import filter_without_pushdown, union_all
from staffhouse.sources.scratch import materialize
from staffhouse.sources.tables import BAND_RULES, read_table
from staffhouse.warehouse.facts import extract_facts
from staffhouse.warehouse.staging import staging_typed

BANDED_MEASURES = ("salario", "idade_anos", "tempo_empresa_anos")
SCHEME_KEYS = ["scheme_name", "measure_name"]

# Null (open-ended) bounds default to the minimum or maximum of their data type.
_LOWER_BOUND_SQL = "coalesce(valor_min, -9999999999.99)"
_UPPER_BOUND_SQL = "coalesce(valor_max, 9999999999.99)"


def _compute_totals_at_bounds(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute running counts and payroll at every rule bound and at each measure's minimum value."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {AMOUNT_TYPE})" for name in BANDED_MEASURES
    )
    values = facts.selectExpr(
        f"stack({len(BANDED_MEASURES)}, {stack_args}) AS (measure_name, value)",
        "salario",
    )
    bounds = rules.selectExpr(
        "measure_name",
        f"explode(array({_LOWER_BOUND_SQL}, {_UPPER_BOUND_SQL})) AS value",
        "true AS is_bound",
    )
    value_totals = (
        union_all([values.filter("value IS NOT NULL"), bounds])
        .groupBy("measure_name", "value")
        .agg(
            F.count("salario").alias("n"),
            total("salario").alias("payroll"),
            F.count("is_bound").alias("bounds"),
        )
    )
    running_totals = with_running_totals(
        materialize(value_totals), ["measure_name"], "value", ["n", "payroll"]
    )
    return materialize(running_totals.filter("bounds > 0 OR n_below = 0"))


def _compute_band_ranges(bound_totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each rule's range in the facts sorted by its measure: offset (`before`), count (`facts`) and `payroll`."""
    lower_totals = bound_totals.selectExpr(
        "measure_name",
        "value AS low",
        "n_below AS before",
        "payroll_below AS paid_before",
    )
    upper_totals = bound_totals.selectExpr(
        "measure_name",
        "value AS high",
        "n_below + n AS through",
        "payroll_below + payroll AS paid_through",
    )
    bounded_rules = rules.selectExpr(
        "*", f"{_LOWER_BOUND_SQL} AS low", f"{_UPPER_BOUND_SQL} AS high"
    )
    joined = bounded_rules.join(lower_totals, ["measure_name", "low"]).join(
        upper_totals, ["measure_name", "high"]
    )
    return joined.selectExpr(
        *rules.columns,
        "before",
        "if(low <= high, through - before, 0) AS facts",
        f"CAST(if(low <= high, paid_through - paid_before, 0) AS {TOTAL_TYPE}) AS payroll",
    )


def compute_band_totals(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute headcount and payroll per band. A fact is counted in every band it matches."""
    band_ranges = _compute_band_ranges(_compute_totals_at_bounds(facts, rules), rules)
    return band_ranges.selectExpr(
        "band_id",
        "scheme_name",
        "faixa",
        "facts AS qtd_funcionarios",
        "payroll AS folha_total",
    )


def compute_scheme_coverage(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count facts matching zero, one or multiple bands, and the rows a load would produce, per scheme and measure."""
    bound_totals = _compute_totals_at_bounds(facts, rules)
    # Salary is never null, so the largest per-measure count equals the total fact count.
    fact_count = bound_totals.agg(F.max("n_total")).first()[0] or 0
    band_ranges = _compute_band_ranges(bound_totals, rules)
    endpoints = band_ranges.selectExpr(
        *SCHEME_KEYS, "stack(2, before, 1, before + facts, -1) AS (at, step)"
    )
    scheme_window = Window.partitionBy(*SCHEME_KEYS).orderBy("at")
    segments = endpoints.select(
        *SCHEME_KEYS,
        F.sum("step").over(scheme_window).alias("bands"),
        (F.lead("at").over(scheme_window) - F.col("at")).alias("facts"),
    )
    return segments.groupBy(*SCHEME_KEYS).agg(
        F.expr(f"{fact_count} - sum(if(bands > 0, facts, 0)) AS unmatched"),
        F.expr("sum(if(bands = 1, facts, 0)) AS matched_once"),
        F.expr("sum(if(bands > 1, facts, 0)) AS matched_many"),
        F.expr("sum(bands * facts) AS loaded_rows"),
    )


def build_equal_frequency_salary_bands(
    typed_rows: DataFrame, bands: int = 5, step: int = 1000
) -> DataFrame:
    """Build at most `bands` contiguous salary bands of roughly equal headcount, with bounds at multiples of `step`.

    Includes all parseable, non-negative salaries, even those outside the current bands. The outer bands are open-ended.
    """
    salaries = filter_without_pushdown(
        typed_rows.select("salary"), F.col("salary") >= 0
    ).select(F.col("salary").cast(AMOUNT_TYPE))
    bucket_totals = salaries.groupBy(F.expr(f"ceil(salary / {step}) AS steps")).agg(
        F.count("*").alias("n"), total("salary").alias("payroll")
    )
    band_totals = (
        with_running_totals(bucket_totals, [], "steps", ["n", "payroll"])
        .groupBy(F.expr(f"n_below * {bands} DIV n_total AS band"))
        .agg(
            F.expr(f"max(steps) * {step} AS top"),
            F.sum("n").alias("n"),
            total("payroll").alias("payroll"),
        )
    )
    return band_totals.selectExpr(
        "row_number() OVER (ORDER BY band) AS nivel",
        f"CAST(lag(top) OVER (ORDER BY band) + 0.01 AS {AMOUNT_TYPE}) AS valor_min",
        f"CAST(if(lead(top) OVER (ORDER BY band) IS NULL, NULL, top) AS {AMOUNT_TYPE}) AS valor_max",
        "n AS qtd_funcionarios",
        "payroll AS folha_total",
    )


def reband_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report current headcount and payroll for every proposed band."""
    return compute_band_totals(
        extract_facts(spark, folder), read_table(spark, folder, BAND_RULES)
    )


def band_scheme_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many current facts each proposed scheme would drop due to gaps or duplicate due to overlaps."""
    return compute_scheme_coverage(
        extract_facts(spark, folder), read_table(spark, folder, BAND_RULES)
    )


def salary_band_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Propose up to five contiguous, equal-frequency salary bands with rounded bounds for the current extract."""
    return build_equal_frequency_salary_bands(staging_typed(spark, folder))
