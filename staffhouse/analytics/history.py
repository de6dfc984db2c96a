"""History derived from the change feed: validity periods per employee and month-end payroll snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from staffhouse.operators.ordering import sort_into_partitions, with_adjacent_value
from staffhouse.operators.survivorship import latest_per_key
from staffhouse.sources.store import Store
from staffhouse.sources.tables import CHANGES, read_table
from staffhouse.warehouse.changes import CHANGE_ORDER
from staffhouse.warehouse.dimensions import filter_valid_emp_ids
from staffhouse.warehouse.facts import extract_facts, validate_rows
from staffhouse.warehouse.staging import parse_staged_rows

HISTORY_TABLE = "dw.employee_history"

_MONTH_NUMBER = "year(changed_at) * 12 + month(changed_at) - 1"


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an employee's salary and location are unchanged.

    Events that leave the tracked values unchanged are skipped, and a delete sets them to null. Lag and lead values
    are computed across sorted partitions, so the feed can be arbitrarily skewed toward one id.
    """
    tracked_sql = f"if(is_delete, NULL, struct(CAST(salary AS {AMOUNT_TYPE}) AS salario, city, state)) AS tracked"
    events = filter_valid_emp_ids(parse_staged_rows(changes)).selectExpr(
        "emp_id", *CHANGE_ORDER, tracked_sql
    )
    event_keys = ["emp_id", "changed_at"]
    sorted_events = sort_into_partitions(
        latest_per_key(events, event_keys, ["change_id"]).drop("change_id"), event_keys
    )
    transitions = with_adjacent_value(
        sorted_events, ["emp_id"], F.col("tracked"), "earlier", -1
    ).filter("NOT tracked <=> earlier")
    periods = with_adjacent_value(
        transitions, ["emp_id"], F.col("changed_at"), "valid_to", 1
    ).filter("tracked IS NOT NULL")
    return periods.selectExpr(
        "emp_id",
        "changed_at AS valid_from",
        "valid_to",
        "tracked.*",
        "valid_to IS NULL AS is_current",
    )


def compute_month_end_payroll(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute month-end headcount and payroll per state for every month of the feed, using `facts` as the baseline.

    Each active record emits a positive delta in its first month and a negative delta in the month of the employee's
    next change. Running sums of the deltas yield all months at once, without replicating employee rows per month.
    """
    month_range = changes.agg(
        F.expr(f"min({_MONTH_NUMBER})"), F.expr(f"max({_MONTH_NUMBER})")
    ).first()
    first_month, last_month = month_range if month_range[0] is not None else (1, 0)
    baseline = facts.groupBy("emp_id", "state").agg(
        F.count("*").alias("facts"), total("salario").alias("payroll")
    )
    events = validate_rows(filter_valid_emp_ids(parse_staged_rows(changes))).selectExpr(
        "emp_id",
        f"{_MONTH_NUMBER} AS month",
        *CHANGE_ORDER,
        "if(NOT is_delete AND reason IS NULL, state, NULL) AS state",
        "1L AS facts",
        "salario AS payroll",
    )
    latest_per_month = latest_per_key(events, ["emp_id", "month"], CHANGE_ORDER).drop(
        *CHANGE_ORDER
    )
    # Window partitions stay small: each employee now has one row per state in the extract and at most one per month.
    records = latest_per_month.unionByName(
        baseline.withColumn("month", F.lit(first_month - 1))
    )
    later_months_window = (
        Window.partitionBy("emp_id")
        .orderBy(F.desc("month"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        records.withColumn("replaced_in", F.min("month").over(later_months_window))
        .selectExpr(
            "state",
            "facts",
            "payroll",
            "stack(2, month, 1, replaced_in, -1) AS (step_month, sign)",
        )
        .dropna()
        .groupBy("state", "step_month")
        .agg(
            F.expr("sum(sign * facts) AS facts"),
            F.expr(f"CAST(sum(sign * payroll) AS {TOTAL_TYPE}) AS payroll"),
        )
    )
    effective_deltas = deltas.selectExpr(
        "*", f"explode(sequence(step_month, {last_month})) AS month"
    ).filter(F.col("month") >= first_month)
    month_end = F.expr(
        "last_day(make_date(month DIV 12, month % 12 + 1, 1)) AS month_end"
    )
    return (
        effective_deltas.groupBy(month_end, F.col("state").alias("estado"))
        .agg(
            F.sum("facts").alias("qtd_funcionarios"),
            total("payroll").alias("folha_total"),
        )
        .filter("qtd_funcionarios > 0")
    )


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the validity periods of each employee's salary and location."""
    draft = Store.scratch(spark).draft()
    draft.replace(
        HISTORY_TABLE, build_validity_periods(read_table(spark, folder, CHANGES))
    )
    return draft.publish().read(HISTORY_TABLE)


def payroll_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Report headcount and payroll per state as of each month end since the current extract."""
    return compute_month_end_payroll(
        extract_facts(spark, folder), read_table(spark, folder, CHANGES)
    )
