"""Serving layer: expose the data marts and role-based views through the catalog."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.money import TOTAL_TYPE, total
from staffhouse.operators.rows import union_all
from staffhouse.plans.loads import load_scratch_star
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.store import Store
from staffhouse.warehouse import star, views
from staffhouse.warehouse.access import read_as
from staffhouse.warehouse.staging import staging_typed
from staffhouse.warehouse.views import View

# Maps each row-level view to a role with read access and the preview's row limit.
PREVIEWS = {
    views.FLAT: ("rh", 10),
    views.DIRECTORY: ("funcionario", 5),
    views.HR: ("rh", 5),
    views.DIRECTOR: ("diretor", 5),
}


def refresh_summary_mart(typed_df: DataFrame, mart: View, store: Store) -> DataFrame:
    """Compute, store and register one summary mart directly from an extract, without building a warehouse."""
    draft = store.draft()
    draft.replace(mart.name, star.summarize_extract(typed_df, mart))
    return star.register_in_catalog(
        draft.publish(), views=(), tables=[mart.name]
    ).table(mart.name)


def rank_top_payrolls(salary_by_state_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` rows of the salary-by-state mart by payroll, with the rank `posicao` as the first column."""
    sort_order = [F.desc("folha_total"), F.asc("estado"), F.asc_nulls_last("regiao")]
    top_df = salary_by_state_df.orderBy(*sort_order).limit(top_n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("posicao"), "*"
    ).orderBy("posicao")


def preview_views(catalog: Catalog) -> DataFrame:
    """Return sample rows from each row-level view in the catalog, limited to their common columns."""
    common_columns = ["fato_id", "nome_completo", "genero", "cidade", "estado"]
    samples_df = union_all(
        read_as(catalog, role, view.name)
        .select(F.lit(view.name).alias("view_name"), *common_columns)
        .limit(row_limit)
        for view, (role, row_limit) in PREVIEWS.items()
    )
    line_no = F.row_number().over(Window.partitionBy("view_name").orderBy("fato_id"))
    return samples_df.select("view_name", line_no.alias("line_no"), *common_columns)


def view_metrics(view_name: str) -> list[Column]:
    """Return aggregate expressions for a view's `row_count`, fact count (`facts`) and total `payroll`."""
    [view] = [view for view in views.VIEWS if view.name == view_name]
    fact_count = (
        F.coalesce(F.sum(view.count_column), F.lit(0))
        if view.count_column
        else F.count("*")
    )
    payroll = (
        total(view.payroll_column)
        if view.payroll_column
        else F.lit(None).cast(TOTAL_TYPE)
    )
    return [
        F.count("*").alias("row_count"),
        fact_count.alias("facts"),
        payroll.alias("payroll"),
    ]


def reconcile_views(catalog: Catalog) -> DataFrame:
    """Return the row count, fact count and total payroll of each view in the catalog."""

    def compute_metrics(view_name: str) -> DataFrame:
        return catalog.table(view_name).select(
            F.lit(view_name).alias("view_name"), *view_metrics(view_name)
        )

    return union_all(
        run_concurrently(
            catalog.spark,
            *[partial(compute_metrics, view.name) for view in views.VIEWS]
        )
    )


def _load_and_read(spark: SparkSession, folder: str, view: View) -> DataFrame:
    return star.register_in_catalog(load_scratch_star(spark, folder), [view]).table(
        view.name
    )


def mart_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fact joined to its dimensions, denormalized into the 22 columns that dashboards use."""
    return _load_and_read(spark, folder, views.FLAT)


def view_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staff directory, which all roles can read. It excludes salary, age, email and SSN."""
    return _load_and_read(spark, folder, views.DIRECTORY)


def view_hr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the HR view, which includes salary, age, email and the masked SSN, but no dates."""
    return _load_and_read(spark, folder, views.HR)


def view_director(spark: SparkSession, folder: str) -> DataFrame:
    """Return the director view, which includes salary, the unmasked SSN, employee id, both dates and country."""
    return _load_and_read(spark, folder, views.DIRECTOR)


def mart_salary_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return headcount and mean, minimum, maximum and total salary per state and region."""
    return refresh_summary_mart(
        staging_typed(spark, folder), views.SALARY_BY_STATE, Store.scratch(spark)
    )


def mart_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return hire count and mean salary per hire year and quarter, in chronological order."""
    mart_df = refresh_summary_mart(
        staging_typed(spark, folder), views.HIRES_BY_QUARTER, Store.scratch(spark)
    )
    return mart_df.orderBy("ano_admissao", "trimestre")


def mart_band_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return headcount and mean salary per salary band and gender, sorted by their labels."""
    mart_df = refresh_summary_mart(
        staging_typed(spark, folder), views.BAND_BY_GENDER, Store.scratch(spark)
    )
    return mart_df.orderBy("faixa_salarial", "genero")


def top_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest payrolls by state and region, in descending order."""
    return rank_top_payrolls(
        star.summarize_extract(staging_typed(spark, folder), views.SALARY_BY_STATE)
    )


def view_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse and preview each row-level view using a role with read access."""
    return preview_views(
        star.register_in_catalog(load_scratch_star(spark, folder), list(PREVIEWS))
    )


def view_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse and return metrics showing that all seven views reconcile on fact count and total payroll."""
    return reconcile_views(star.register_in_catalog(load_scratch_star(spark, folder)))
