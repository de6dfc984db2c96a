"""Incrementally maintain a salary summary from the change feed by retracting old values and adding new ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.money import total
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.operators.rows import union_all
from staffhouse.sources.keyed_table import KeyedTable
from staffhouse.sources.scratch import materialize
from staffhouse.sources.store import Draft, Release
from staffhouse.warehouse.changes import CHANGE_ORDER, take_newer_changes
from staffhouse.warehouse.dimensions import filter_valid_emp_ids
from staffhouse.warehouse.facts import accepted_facts, validate_rows
from staffhouse.warehouse.staging import parse_staged_rows
from staffhouse.warehouse.star import HOT_EMPLOYEES, hot_employees


@dataclass(frozen=True)
class LiveSummary:
    """Aggregate table `datamart.<name>` with `facts`, `payroll` and optionally `lowest` and `highest` per group.

    An append-only ledger tracks each employee's contribution, with a positive `weight` for inserted facts and a
    negative one for retracted facts. Each batch writes only its delta. Minimum and maximum salaries are
    recomputed from a second ledger that holds only the distinct salaries in each group.
    """

    name: str
    groups: tuple[str, ...]
    with_extremes: bool = False

    @property
    def table(self) -> str:
        return f"datamart.{self.name}"

    @property
    def _ledger(self) -> str:
        return f"dw.{self.name}_ledger"

    @property
    def _salary_ledger(self) -> str:
        return f"dw.{self.name}_salary_ledger"

    def start(self, draft: Draft, typed_df: DataFrame) -> None:
        """Initialize the summary and its ledgers from a full extract."""
        entries_df = accepted_facts(typed_df).selectExpr(
            "emp_id", *self.groups, "salario", "1L AS weight"
        )
        ledger_df = draft.replace(self._ledger, entries_df)
        draft.omit(self._salary_ledger)
        hot_keys, *_ = run_concurrently(
            draft.spark,
            lambda: HotKeys.find(ledger_df, ["emp_id"]),
            lambda: draft.replace(self.table, self._summarize(ledger_df)),
            lambda: self._enter_salaries(draft, ledger_df),
        )
        draft.notes.setdefault(HOT_EMPLOYEES, hot_keys.lanes)

    def project(self, changes: DataFrame) -> DataFrame:
        """Select the columns the summary needs from changes with a valid ID. Also supports streaming DataFrames."""
        return validate_rows(
            filter_valid_emp_ids(parse_staged_rows(changes))
        ).selectExpr(
            "emp_id",
            *self.groups,
            "salario",
            *CHANGE_ORDER,
            "NOT is_delete AND reason IS NULL AS makes_fact",
        )

    def apply(self, draft: Draft, projected_df: DataFrame) -> None:
        """Apply a batch of projected changes, ignoring any that are not newer than those already applied."""
        entry_columns = ["emp_id", *self.groups, "salario"]
        newer_df = take_newer_changes(
            draft, projected_df, KeyedTable(f"dw.{self.name}_changes", ("emp_id",))
        )
        changed_ids_df = newer_df.select("emp_id")
        current_df = net_ledger_entries(
            skew_join(
                draft.read(self._ledger),
                changed_ids_df,
                ["emp_id"],
                "left_semi",
                hot_employees(draft),
            )
        )
        inserts_df = newer_df.filter("makes_fact").selectExpr(
            *entry_columns, "1L AS weight"
        )
        delta_df = draft.append(
            self._ledger,
            inserts_df.unionByName(current_df.withColumn("weight", -F.col("weight"))),
        )

        partial_aggs_df = union_all([draft.read(self.table), self._summarize(delta_df)])
        sum_exprs = [F.sum("facts").alias("facts"), total("payroll").alias("payroll")]
        summary_df = (
            partial_aggs_df.groupBy(*self.groups)
            .agg(*sum_exprs, *self._extremes("lowest", "highest"))
            .filter("facts > 0")
        )
        if self.with_extremes:
            summary_df = self._mend_extremes(draft, summary_df, delta_df)
        draft.replace(self.table, summary_df)

    def _enter_salaries(self, draft: Draft, entries_df: DataFrame) -> None:
        if self.with_extremes:
            draft.append(
                self._salary_ledger, net_ledger_entries(entries_df.drop("emp_id"))
            )

    def _mend_extremes(
        self, draft: Draft, summary_df: DataFrame, delta_df: DataFrame
    ) -> DataFrame:
        """Update the salary ledger and recompute only groups whose minimum or maximum salary was retracted."""
        group_keys = list(self.groups)
        retractions_df = delta_df.filter("weight < 0")
        retracted_range_df = retractions_df.groupBy(*group_keys).agg(
            F.min("salario").alias("least"), F.max("salario").alias("most")
        )
        is_stale = F.expr("least <=> lowest OR most <=> highest")
        flagged_df = summary_df.join(retracted_range_df, group_keys, "left").select(
            *summary_df.columns, is_stale.alias("stale")
        )
        materialized_df, _ = run_concurrently(
            draft.spark,
            lambda: materialize(flagged_df),
            lambda: self._enter_salaries(draft, delta_df),
        )
        affected_df = draft.read(self._salary_ledger).join(
            materialized_df.filter("stale"), group_keys, "left_semi"
        )
        recomputed_df = self._summarize(net_ledger_entries(affected_df))
        return (
            materialized_df.filter("NOT stale").drop("stale").unionByName(recomputed_df)
        )

    def _summarize(self, entries_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum("weight").alias("facts"),
            total(F.expr("salario * weight")).alias("payroll"),
        ]
        return entries_df.groupBy(*self.groups).agg(
            *sum_exprs, *self._extremes("salario", "salario")
        )

    def _extremes(self, min_column: str, max_column: str) -> list:
        return (
            [F.min(min_column).alias("lowest"), F.max(max_column).alias("highest")]
            if self.with_extremes
            else []
        )


def is_ledger(release: Release, table: str) -> bool:
    """Return whether the stored table is a ledger of weighted entries that can cancel out."""
    return table.endswith("_ledger") and "weight" in release.schema(table).names


def net_ledger_entries(entries_df: DataFrame) -> DataFrame:
    """Sum the weights of otherwise identical ledger entries and drop those that net to zero."""
    return (
        entries_df.groupBy(entries_df.drop("weight").columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
