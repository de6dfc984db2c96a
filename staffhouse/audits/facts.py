"""Data-quality audits of the fact load: rejected rows, and accepted rows with implausible values."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.bands import count_bands_below
from staffhouse.functions.money import AMOUNT_TYPE, total
from staffhouse.operators.rows import explode_matching_labels, explode_named_rows
from staffhouse.sources.tables import EXTRACT, read_table
from staffhouse.warehouse.facts import extract_facts, rejected_rows, with_fixed_keys
from staffhouse.warehouse.model import AGE_BANDS, SALARY_BANDS
from staffhouse.warehouse.staging import staging_typed

EXTRACT_DATE = date(2024, 6, 30)


def summarize_band_gap_losses(typed_rows: DataFrame) -> DataFrame:
    """Compute the count and payroll of rows whose age or salary matches no band, by measure and preceding band."""
    banded_measures = {
        "age_in_yrs": ("faixa_etaria_id", AGE_BANDS),
        "salary": ("faixa_salarial_id", SALARY_BANDS),
    }
    gap_exprs = {
        measure: [
            F.when(F.isnull(key), count_bands_below(measure, bands)).alias("after_band")
        ]
        for measure, (key, bands) in banded_measures.items()
    }
    return (
        with_fixed_keys(typed_rows)
        .select(
            explode_named_rows("measure_name", gap_exprs),
            F.col("salary").cast(AMOUNT_TYPE),
        )
        .filter("after_band IS NOT NULL")
        .groupBy("measure_name", "after_band")
        .agg(F.count("*").alias("lost_rows"), total("salary").alias("lost_payroll"))
    )


def find_implausible_dates(facts: DataFrame, extract_date: date) -> DataFrame:
    """Return one row per fact and failed date check (`finding`).

    Flags impossible hire dates, and ages or tenures that differ by more than a year from what the dates imply.
    """
    extract_date_sql = f"DATE '{extract_date.isoformat()}'"

    def differs_by_over_a_year(years_col: str, start_date_col: str) -> Column:
        return F.expr(
            f"abs({years_col} * 365.25 - datediff({extract_date_sql}, {start_date_col})) > 365.25"
        )

    checks = {
        "hired_before_birth": F.expr("data_admissao < data_nascimento"),
        "hired_after_extract": F.expr(f"data_admissao > {extract_date_sql}"),
        "age_mismatch": differs_by_over_a_year("idade_anos", "data_nascimento"),
        "tenure_mismatch": differs_by_over_a_year(
            "tempo_empresa_anos", "data_admissao"
        ),
    }
    output_cols = [
        "emp_id",
        "data_nascimento",
        "data_admissao",
        "idade_anos",
        "tempo_empresa_anos",
    ]
    return explode_matching_labels(facts.select(*output_cols), "finding", checks)


def audit_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging and fact row counts by listing every rejected row with its rejection reason."""
    return rejected_rows(read_table(spark, folder, EXTRACT))


def band_gap_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the current extract falls between or outside the age and salary bands."""
    return summarize_band_gap_losses(staging_typed(spark, folder))


def date_measure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report facts in the current extract whose dates are impossible or contradict the stated age or tenure."""
    return find_implausible_dates(extract_facts(spark, folder), EXTRACT_DATE)
