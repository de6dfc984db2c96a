"""Attrition risk model, trained on which employees are missing from the next extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.models.cross_fitting import (
    cross_fit,
    assign_fold,
    linear_score,
    build_measure_features,
)
from staffhouse.operators.rows import union_all
from staffhouse.sources.scratch import materialize
from staffhouse.sources.tables import PREVIOUS_EXTRACT, read_table
from staffhouse.warehouse.dimensions import filter_valid_emp_ids
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows

_MEASURES = ("age_in_yrs", "age_in_company", "last_hike_percent", "salary")
_PREDICTORS = ("age_in_yrs", "age_in_company", "last_hike_percent", "ln(salary)")


def predict_attrition_risk(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the `departed` label, `fold` and out-of-fold `risk` for each employee in the previous typed extract.

    The current extract is used only to derive the label.
    """
    cohort = filter_valid_emp_ids(previous).select(
        "emp_id", *[F.col(measure).cast("double") for measure in _MEASURES]
    )
    extracts = [
        cohort.withColumn("before", F.lit(True)),
        filter_valid_emp_ids(current).selectExpr("emp_id", "false AS before"),
    ]
    per_employee = (
        union_all(extracts)
        .groupBy("emp_id")
        .agg(
            F.bool_or("before").alias("known"),
            F.bool_and("before").alias("departed"),
            *[F.min(measure).alias(measure) for measure in _MEASURES],
        )
    )
    employees = materialize(
        per_employee.filter("known").withColumn("fold", assign_fold("emp_id"))
    )
    features = build_measure_features(employees, _PREDICTORS)
    weights = cross_fit(employees, features, "departed", logistic=True)
    risk = 1 / (1 + F.exp(-linear_score(features, weights)))
    return employees.select("emp_id", "departed", "fold", risk.alias("risk"))


def leaver_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each employee's risk of leaving between the previous and current extracts."""
    return predict_attrition_risk(
        parse_staged_rows(read_table(spark, folder, PREVIOUS_EXTRACT)),
        staging_typed(spark, folder),
    )
