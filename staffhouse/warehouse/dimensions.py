"""Build dimension members before surrogate key assignment, using all typed rows, including rejected ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.dates import calendar_attributes
from staffhouse.functions.text import is_non_empty
from staffhouse.operators.constraints import Table
from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.operators.survivorship import min_per_column
from staffhouse.sources.tables import literal_table
from staffhouse.warehouse import model

FIXED_MEMBERS = {
    model.COUNTRY: [(model.COUNTRY_NAME,)],
    model.GENDER: list(model.GENDERS.items()),
    model.AGE_BAND: model.AGE_BANDS,
    model.SALARY_BAND: model.SALARY_BANDS,
}


def build_fixed_dimension(spark: SparkSession, table: Table) -> DataFrame:
    """Build one of the four static dimensions, including its surrogate keys."""
    rows = [(key, *member) for key, member in enumerate(FIXED_MEMBERS[table], 1)]
    return literal_table(spark, rows, ", ".join(map(" ".join, table.columns.items())))


def has_location() -> Column:
    return is_non_empty("city") & is_non_empty("state")


def has_region_conflict() -> Column:
    """Return an aggregate expression that is true if a group has multiple regions, counting null as a value."""
    return F.expr(
        "count(region) > 0 AND (count(region) < count(*) OR min(region) != max(region))"
    )


def build_states(typed_df: DataFrame) -> DataFrame:
    """Return the distinct non-blank states with the constant country key."""
    return (
        typed_df.select("state")
        .filter(is_non_empty("state"))
        .distinct()
        .withColumn("pais_id", F.lit(model.COUNTRY_ID))
    )


def aggregate_locations(typed_df: DataFrame) -> DataFrame:
    """Return the minimum `region`, row count and distinct region count per city and state, including blanks."""
    region_counts_df = typed_df.groupBy("city", "state", "region").count()
    return region_counts_df.groupBy("city", "state").agg(
        F.min("region").alias("region"),
        F.sum("count").alias("staging_rows"),
        F.count("*").alias("regions"),
    )


def places(typed_df: DataFrame) -> DataFrame:
    """Return the location dimension members: aggregated locations with both a city and a state."""
    return aggregate_locations(typed_df).filter(has_location())


def build_calendar(typed_df: DataFrame, language: str = "en") -> DataFrame:
    """Return the distinct hire and birth dates with their calendar attributes."""
    dates_df = (
        typed_df.selectExpr(
            "explode(array(date_of_joining, date_of_birth)) AS data_completa"
        )
        .dropna()
        .distinct()
    )
    return dates_df.withColumns(calendar_attributes("data_completa", language))


def filter_valid_emp_ids(typed_df: DataFrame) -> DataFrame:
    """Return the typed rows with a non-null `emp_id`."""
    return filter_without_pushdown(typed_df, F.isnotnull("emp_id"), "emp_id")


def build_employees(typed_df: DataFrame) -> DataFrame:
    """Return one row per `emp_id` with the minimum of each attribute, so values may come from different rows."""
    employees_df = min_per_column(
        filter_valid_emp_ids(typed_df), ["emp_id"], model.EMPLOYEE_ATTRIBUTES
    )
    return employees_df.withColumn(
        "last_hike_percent", F.col("last_hike_percent").cast(model.MEASURE)
    )
