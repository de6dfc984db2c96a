"""Table schemas and validation of the constraints that Parquet does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.functions.bands import label_at
from staffhouse.operators.rows import union_all


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. The first column is its primary key, a bigint."""

    name: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from `df` in order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            ]
        )


class _ConstraintCheck(NamedTuple):
    """A check on `subject` for the rows where `applies` is true.

    `kind` is `holds` for a primary or unique key value, `needs` for a foreign key reference, or `lacks` for a null in
    a required column.
    """

    kind: str
    subject: str
    applies: str
    number: str = "NULL"
    text: str = "NULL"


def find_constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per violated constraint: `rule`, `subject` and the offending row count, `violations`.

    The rules are `not_null`, `unique` and `foreign_key`; a foreign key's subject is the referenced parent key.
    Each row is unpivoted into one entry per check, so that all constraints share one scan per table and one
    aggregation. Partial aggregation combines the entries of a hot key before the shuffle.
    """
    subjects = sorted(
        {check.subject for table in tables for check in _build_constraint_checks(table)}
    )

    def unpivot_checks(table: Table) -> DataFrame:
        entries = [
            f"{applies}, '{kind}', {subjects.index(subject) + 1}, bigint({number}), string({text})"
            for kind, subject, applies, number, text in _build_constraint_checks(table)
        ]
        columns = "applies, kind, subject, number, text"
        return (
            tables[table]
            .selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})")
            .filter("applies")
        )

    counts = [
        F.expr(f"count_if(kind = '{kind}') AS {kind}")
        for kind in ("holds", "needs", "lacks")
    ]
    violations_sql = """
        stack(3, 'not_null', lacks, 'unique', if(holds > 1, holds, 0), 'foreign_key', if(holds = 0, needs, 0))
        AS (rule, violations)
    """
    return (
        union_all(map(unpivot_checks, tables))
        .groupBy("subject", "number", "text")
        .agg(*counts)
        .selectExpr("subject", violations_sql)
        .filter("violations > 0")
        .groupBy("rule", label_at("subject", subjects).alias("subject"))
        .agg(F.sum("violations").alias("violations"))
    )


def _build_constraint_checks(table: Table) -> list[_ConstraintCheck]:
    def format_subject(owner: Table, *columns: str) -> str:
        return f"{owner.name}({', '.join(columns)})"

    checks = []
    for key in filter(None, [(table.key,), table.unique]):
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
        if [table.columns[column] for column in key] == ["bigint"]:
            checks.append(
                _ConstraintCheck(
                    "holds", format_subject(table, *key), key_not_null, number=key[0]
                )
            )
        else:
            encoded_key = " || ".join(
                f"octet_length(string({column})) || ':' || string({column})"
                for column in key
            )
            checks.append(
                _ConstraintCheck(
                    "holds", format_subject(table, *key), key_not_null, text=encoded_key
                )
            )
    for column, parent in table.parents.items():
        checks.append(
            _ConstraintCheck(
                "needs",
                format_subject(parent, parent.key),
                f"{column} IS NOT NULL",
                number=column,
            )
        )
    for column in table.columns:
        if column not in table.optional:
            checks.append(
                _ConstraintCheck(
                    "lacks", format_subject(table, column), f"{column} IS NULL"
                )
            )
    return checks
