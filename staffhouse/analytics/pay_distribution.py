"""Exact salary medians, percentiles, ranks and deciles, without shuffling a whole city or state to a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.functions.money import total
from staffhouse.functions.text import FULL_NAME
from staffhouse.operators.distribution import (
    compute_exact_percentiles,
    with_running_totals,
    compute_value_ranks,
)
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.sources.scratch import materialize
from staffhouse.warehouse.dimensions import build_employees, filter_valid_emp_ids
from staffhouse.warehouse.facts import accepted_facts, extract_facts, with_labels
from staffhouse.warehouse.model import GENDER_IDS
from staffhouse.warehouse.staging import staging_typed

LOCATION_KEYS = ["estado", "cidade"]
LOCATION_SALARY_KEYS = [*LOCATION_KEYS, "salario"]


def _select_pay_by_location(facts: DataFrame) -> DataFrame:
    return facts.selectExpr("emp_id", "state AS estado", "city AS cidade", "salario")


def summarize_pay_by_gender(facts: DataFrame) -> DataFrame:
    """Compare female (`_f`) and male (`_m`) headcount, mean and median pay per state and age band, with pay ratios."""
    gender_by_suffix = {"f": GENDER_IDS["F"], "m": GENDER_IDS["M"]}
    filtered_facts = facts.filter(
        F.col("genero_id").isin(*gender_by_suffix.values())
    ).withColumnRenamed("state", "estado")
    group_stats = compute_exact_percentiles(
        filtered_facts,
        ["estado", "faixa_etaria_id", "genero_id"],
        "salario",
        {"median": 50},
    )
    pivoted = group_stats.groupBy("estado", "faixa_etaria_id").agg(
        *[
            F.expr(
                f"max({metric}) FILTER (WHERE genero_id = {gender_id}) AS {name}_{suffix}"
            )
            for name, metric in {
                "qtd": "n",
                "media": "mean",
                "mediana": "median",
            }.items()
            for suffix, gender_id in gender_by_suffix.items()
        ]
    )
    ratios = {
        f"razao_{name}": F.try_divide(f"{name}_f", f"{name}_m")
        for name in ("media", "mediana")
    }
    return with_labels(pivoted.fillna(0, ["qtd_f", "qtd_m"]).withColumns(ratios))


def compute_city_percentiles(facts: DataFrame) -> DataFrame:
    """Compute five exact, interpolated salary percentiles per city."""
    percentiles = {f"p{percentile}": percentile for percentile in (10, 25, 50, 75, 90)}
    city_stats = compute_exact_percentiles(
        _select_pay_by_location(facts), LOCATION_KEYS, "salario", percentiles
    )
    return city_stats.withColumnRenamed("n", "qtd_funcionarios").drop("mean")


def find_top_earners(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the facts ranked in their city's `top_n` by salary, including ties, with the rank in `posicao`.

    Each task emits only its local top rows per city to determine the top salaries. A join then finds all facts
    with those salaries, so even a very large tie stays distributed.
    """
    salaries = materialize(_select_pay_by_location(facts))
    row_number = F.row_number().over(
        Window.partitionBy(*LOCATION_KEYS).orderBy(F.desc("salario"))
    )
    top_salaries = salaries.select(
        *LOCATION_SALARY_KEYS, row_number.alias("row")
    ).filter(F.col("row") <= top_n)
    return salaries.join(
        materialize(
            top_salaries.groupBy(*LOCATION_SALARY_KEYS).agg(
                F.min("row").alias("posicao")
            )
        ),
        LOCATION_SALARY_KEYS,
    )


def rank_salaries(facts: DataFrame) -> DataFrame:
    """Return each fact's company-wide and city salary ranks, and the ratio of its salary to the city mean."""
    salaries = materialize(_select_pay_by_location(facts))
    rank_sql = "n_total - n_below - n + 1"
    company_ranks = compute_value_ranks(salaries, [], "salario").selectExpr(
        "salario", f"{rank_sql} AS posicao_geral"
    )
    salary_totals = salaries.groupBy(*LOCATION_SALARY_KEYS).agg(
        F.count("*").alias("n"), total("salario").alias("payroll")
    )
    city_ranks = with_running_totals(
        salary_totals, LOCATION_KEYS, "salario", ["n", "payroll"]
    ).selectExpr(
        *LOCATION_SALARY_KEYS,
        f"{rank_sql} AS posicao_cidade",
        "try_divide(double(salario), double(payroll_total) / n_total) AS razao_cidade",
    )
    ranked = skew_join(
        salaries,
        skew_join(city_ranks, company_ranks, ["salario"]),
        LOCATION_SALARY_KEYS,
        hot=HotKeys.find(salaries, LOCATION_SALARY_KEYS),
    )
    return ranked.select(
        *salaries.columns, "posicao_geral", "posicao_cidade", "razao_cidade"
    )


def compute_pay_deciles(facts: DataFrame) -> DataFrame:
    """Compute headcount, salary range, payroll and cumulative payroll share per salary decile.

    Each distinct salary covers a range of positions that is split at decile boundaries, so facts need no row numbers.
    """
    salary_totals = facts.groupBy("salario").agg(
        F.count("*").alias("n"), total("salario").alias("payroll")
    )
    first_decile, last_decile = (
        f"(10 * ({position}) - 1) DIV n_total + 1"
        for position in ("n_below + 1", "n_below + n")
    )
    segments = (
        with_running_totals(salary_totals, [], "salario", ["n", "payroll"])
        .withColumn(
            "decil",
            F.expr(f"explode(sequence(int({first_decile}), int({last_decile})))"),
        )
        .withColumn("last_place", F.expr("least(n_below + n, decil * n_total DIV 10)"))
        .withColumn(
            "places",
            F.expr("last_place - greatest(n_below, (decil - 1) * n_total DIV 10)"),
        )
    )
    cumulative_payroll_sql = (
        "double(max(payroll_below + salario * (last_place - n_below)))"
    )
    return segments.groupBy("decil").agg(
        F.sum("places").alias("qtd_funcionarios"),
        F.min("salario").alias("salario_minimo"),
        F.max("salario").alias("salario_maximo"),
        total(F.expr("salario * places")).alias("folha_total"),
        F.expr(
            f"try_divide({cumulative_payroll_sql}, double(max(payroll_total))) AS parcela_acumulada"
        ),
    )


def gender_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Report the current gender pay gap per state and age band."""
    return summarize_pay_by_gender(extract_facts(spark, folder))


def salary_percentiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact salary percentiles for every location, including the head office."""
    return compute_city_percentiles(extract_facts(spark, folder))


def top_earners_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top three earners per city, including ties. Names are resolved only for these ids."""
    typed_rows = staging_typed(spark, folder)
    top_earners = find_top_earners(accepted_facts(typed_rows))
    employees = build_employees(
        filter_valid_emp_ids(typed_rows).join(
            materialize(top_earners.select("emp_id").distinct()), "emp_id", "left_semi"
        )
    )
    return skew_join(top_earners, employees, ["emp_id"]).selectExpr(
        *LOCATION_KEYS,
        "posicao",
        "emp_id AS cod_funcionario",
        f"{FULL_NAME} AS nome_completo",
        "salario",
    )


def salary_position(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every current salary within the company and within its city, for pay reviews."""
    return rank_salaries(extract_facts(spark, folder))


def payroll_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Report current payroll concentration by salary decile."""
    return compute_pay_deciles(extract_facts(spark, folder))
