"""Hiring trend and cohort reports. Window functions run over monthly aggregates, never over fact rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.functions.dates import calendar_attributes, month_start
from staffhouse.functions.money import exact_mean
from staffhouse.warehouse.facts import extract_facts


def count_monthly_hires(facts: DataFrame) -> DataFrame:
    """Count monthly hires per state, zero-filling gaps, with cumulative, trailing 12-month and prior-year counts."""
    month_window = Window.partitionBy("estado").orderBy("mes")
    monthly_counts = facts.groupBy(
        F.col("state").alias("estado"), month_start("data_admissao").alias("mes")
    ).count()
    gap_months = F.coalesce(
        F.months_between(F.lead("mes").over(month_window), "mes").cast("int") - 1,
        F.lit(0),
    )
    filled_series = (
        monthly_counts.withColumn("idle_months", gap_months)
        .selectExpr("*", "explode(sequence(0, idle_months)) AS later")
        .selectExpr(
            "estado",
            "add_months(mes, later) AS mes",
            "if(later = 0, count, 0) AS qtd_admissoes",
        )
    )
    total_hires = F.sum("qtd_admissoes")
    return filled_series.withColumns(
        {
            "acumulado": total_hires.over(
                month_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "ultimos_12_meses": total_hires.over(month_window.rowsBetween(-11, 0)),
            "ano_anterior": F.lag("qtd_admissoes", 12).over(month_window),
        }
    )


def count_hires_by_month_and_weekday(facts: DataFrame, language: str) -> DataFrame:
    """Count hires per month of the year and weekday, with each weekday's share of the month's hires."""
    daily_counts = (
        facts.groupBy("data_admissao")
        .count()
        .withColumns(calendar_attributes("data_admissao", language))
    )
    grouped = daily_counts.groupBy(
        "mes",
        "dia_semana_num",
        "semestre",
        "nome_mes",
        "nome_dia_semana",
        "eh_fim_semana",
    )
    share = F.col("qtd_admissoes") / F.sum("qtd_admissoes").over(
        Window.partitionBy("mes")
    )
    return grouped.agg(F.sum("count").alias("qtd_admissoes")).withColumn(
        "parcela_do_mes", share
    )


def summarize_cohorts(facts: DataFrame) -> DataFrame:
    """Compute headcount, mean salary and mean age at hire (from birth and hire dates) by hire year and birth decade."""
    hire_year = F.year("data_admissao").alias("ano_admissao")
    birth_decade = F.expr("int(year(data_nascimento) DIV 10 * 10) AS decada_nascimento")
    return facts.groupBy(hire_year, birth_decade).agg(
        F.count("*").alias("qtd_funcionarios"),
        exact_mean("salario").alias("salario_medio"),
        F.expr(
            "sum(datediff(data_admissao, data_nascimento)) / count(*) / 365.25D AS idade_media_admissao"
        ),
    )


def hiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report the current workforce's hires per state as a gap-filled monthly time series."""
    return count_monthly_hires(extract_facts(spark, folder))


def hiring_calendar_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Report hires by month and weekday, with month and weekday names in Portuguese."""
    return count_hires_by_month_and_weekday(extract_facts(spark, folder), "pt")


def hire_birth_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the current workforce by hire year and birth decade."""
    return summarize_cohorts(extract_facts(spark, folder))
