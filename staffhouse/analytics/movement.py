"""Snapshot diffs and workforce movement reports between two full extracts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.functions.bands import label_at
from staffhouse.functions.money import total
from staffhouse.functions.parsing import parse_integer
from staffhouse.functions.text import is_non_empty
from staffhouse.operators.lookup import split_by_group_size
from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.sources.tables import EXTRACT, PREVIOUS_EXTRACT, read_table
from staffhouse.warehouse.facts import accepted_facts
from staffhouse.warehouse.model import SALARY_BANDS
from staffhouse.warehouse.staging import parse_staged_rows

COMPARED_COLUMNS = tuple(
    "city date_of_birth date_of_joining email first_name gender last_name salary ssn state".split()
)

# Bit flags indicating which extracts contain an id or value.
_EARLIER, _LATER, _BOTH = 1, 2, 3

# SQL predicates classifying how an id enters or leaves a state.
_MOVEMENT_CONDITIONS = {
    "hired": f"anywhere = {_LATER}",
    "moved_in": f"here = {_LATER} AND anywhere = {_BOTH}",
    "moved_out": f"here = {_EARLIER} AND anywhere = {_BOTH}",
    "departed": f"anywhere = {_EARLIER}",
}


def _union_extracts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Union both staged extracts, tagging each row with its `side` and dropping rows without a parseable `id`."""
    combined = previous.withColumn("side", F.lit(_EARLIER)).unionByName(
        current.withColumn("side", F.lit(_LATER))
    )
    return filter_without_pushdown(
        combined.withColumn("id", parse_integer("emp_id")), F.isnotnull("id"), "id"
    )


def find_changed_employees(
    previous: DataFrame, current: DataFrame, max_group_size: int = 1000
) -> DataFrame:
    """Return the ids added, removed or changed between two staged extracts, with their `changed_columns`.

    A column has changed if its set of values for the id differs. Ids with up to `max_group_size` rows are compared in
    one shuffle. Hot keys, such as placeholder ids, use an equivalent comparison that is distributed across all tasks.
    """
    regular_rows, hot_key_rows = split_by_group_size(
        _union_extracts(previous, current), "id", max_group_size
    )
    diffs = _compare_collected_sets(parse_staged_rows(regular_rows)).unionByName(
        _compare_exploded_values(parse_staged_rows(hot_key_rows))
    )
    changed_columns_sql = ", ".join(
        f"if(getbit(differing, {bit}) = 1, '{c}', NULL)"
        for bit, c in enumerate(COMPARED_COLUMNS)
    )
    return filter_without_pushdown(diffs, F.col("differing") != 0).selectExpr(
        "emp_id",
        f"CASE sides WHEN {_EARLIER} THEN 'removed' WHEN {_LATER} THEN 'added' ELSE 'changed' END AS status",
        f"if(sides = {_BOTH}, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
    )


def _compare_collected_sets(df: DataFrame) -> DataFrame:
    """Return two bitmasks per id: the extracts that contain it (`sides`) and its changed columns (`differing`)."""
    record = F.struct(*COMPARED_COLUMNS)
    collected = df.groupBy("emp_id").agg(
        F.bit_or("side").alias("sides"),
        F.collect_list(F.when(F.col("side") == _EARLIER, record)).alias("old"),
        F.collect_list(F.when(F.col("side") == _LATER, record)).alias("new"),
    )
    sets_equal_sql = "old.{0} = new.{0} OR sort_array(array_distinct(old.{0})) = sort_array(array_distinct(new.{0}))"
    bit_exprs = [
        f"if({sets_equal_sql.format(column)}, 0, {1 << bit})"
        for bit, column in enumerate(COMPARED_COLUMNS)
    ]
    return collected.selectExpr(
        "emp_id", "sides", f"{' | '.join(bit_exprs)} AS differing"
    )


def _compare_exploded_values(df: DataFrame) -> DataFrame:
    """Skew-safe equivalent of `_compare_collected_sets`: a column differs if any value occurs in only one extract."""
    stack_args = ", ".join(
        f"{1 << bit}, string({column})" for bit, column in enumerate(COMPARED_COLUMNS)
    )
    return (
        df.selectExpr(
            "emp_id",
            "side",
            f"stack({len(COMPARED_COLUMNS)}, {stack_args}) AS (column_bit, value)",
        )
        .groupBy("emp_id", "column_bit", "value")
        .agg(F.bit_or("side").alias("sides"))
        .groupBy("emp_id")
        .agg(
            F.bit_or("sides").alias("sides"),
            F.expr(f"bit_or(if(sides = {_BOTH}, 0, column_bit)) AS differing"),
        )
    )


def _aggregate_presence(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by id and state, flagging which extracts have the id in that state (`here`) or any state (`anywhere`)."""
    presence = df.groupBy("emp_id", "state").agg(
        F.bit_or("side").alias("here"), *aggregates
    )
    # Each id's window partition has only one row per state.
    return presence.withColumn(
        "anywhere", F.bit_or("here").over(Window.partitionBy("emp_id"))
    )


def build_headcount_bridge_by_state(
    previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Reconcile headcount per state: opening + hired + moved_in - moved_out - departed = closing.

    Counts distinct ids, including those whose rows the fact load rejects.
    """
    presence = _aggregate_presence(
        parse_staged_rows(_union_extracts(previous, current)).filter(
            is_non_empty("state")
        )
    )
    conditions = {
        "opening": f"here != {_LATER}",
        **_MOVEMENT_CONDITIONS,
        "closing": f"here != {_EARLIER}",
    }
    count_aggs = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    return presence.groupBy(F.col("state").alias("estado")).agg(*count_aggs)


def build_payroll_bridge_by_state(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Reconcile payroll per state: opening + hired + moved_in + pay_changes - moved_out - departed = closing.

    Sums the salaries of accepted facts only.
    """
    facts = accepted_facts(
        parse_staged_rows(_union_extracts(previous, current)), "side"
    )
    pay_aggs = [
        total(F.when(F.col("side") == side, F.col("salario")))
        for side in (_EARLIER, _LATER)
    ]
    presence = _aggregate_presence(
        facts, pay_aggs[0].alias("old_pay"), pay_aggs[1].alias("new_pay")
    )
    amounts = {
        name: f"if({condition}, old_pay + new_pay, 0)"
        for name, condition in _MOVEMENT_CONDITIONS.items()
    }
    amounts = {
        "opening": "old_pay",
        **amounts,
        "pay_changes": f"if(here = {_BOTH}, new_pay - old_pay, 0)",
    }
    sum_aggs = [
        total(F.expr(amount)).alias(name)
        for name, amount in (amounts | {"closing": "new_pay"}).items()
    ]
    return presence.groupBy(F.col("state").alias("estado")).agg(*sum_aggs)


def count_band_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count employees by their highest salary band in each extract. A null band means no fact in that extract."""
    facts = accepted_facts(
        parse_staged_rows(_union_extracts(previous, current)), "side"
    )
    side_by_column = {"faixa_anterior": _EARLIER, "faixa_atual": _LATER}
    band_aggs = [
        F.expr(f"max(faixa_salarial_id) FILTER (WHERE side = {side}) AS {name}")
        for name, side in side_by_column.items()
    ]
    transitions = (
        facts.groupBy("emp_id")
        .agg(*band_aggs)
        .groupBy(*side_by_column)
        .agg(F.count("*").alias("qtd_funcionarios"))
    )
    return transitions.withColumns(
        {
            name: label_at(name, [band.label for band in SALARY_BANDS])
            for name in side_by_column
        }
    )


def _read_extracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, PREVIOUS_EXTRACT), read_table(
        spark, folder, EXTRACT
    )


def extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report the employees that differ between the previous and current extracts, and which columns changed."""
    return find_changed_employees(*_read_extracts(spark, folder))


def headcount_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each state's headcount change since the previous extract into hires, departures and transfers."""
    return build_headcount_bridge_by_state(*_read_extracts(spark, folder))


def payroll_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each state's payroll change between extracts into hires, departures, transfers and pay changes."""
    return build_payroll_bridge_by_state(*_read_extracts(spark, folder))


def salary_band_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Report employee counts per salary band transition between the two extracts."""
    return count_band_transitions(*_read_extracts(spark, folder))
