"""Filtering and reshaping rows without a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(
    df: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Filter on expensive columns, such as parsed text, while blocking predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the column's expression at every reference, so a band
    check would parse its value a dozen times. A generator that emits zero or one rows is not pushed down.
    The given `columns` pass through the generator, which also blocks pushdown of later filters on them.
    """
    fields = F.struct(F.lit(True).alias("_kept"), *columns)
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *other_columns, F.inline(F.when(condition, F.array(fields)))
    ).selectExpr(*df.columns)


def explode_named_rows(
    name_column: str, values_by_name: Mapping[str, Iterable[Column]]
) -> Column:
    """Return a generator that expands each input row into one row per mapping entry, labelled with the entry's name."""
    structs = [
        F.struct(F.lit(name).alias(name_column), *values)
        for name, values in values_by_name.items()
    ]
    return F.inline(F.array(*structs))


def explode_matching_labels(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, prepending that condition's label as `label_column`."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return df.select(F.explode(labels).alias(label_column), "*").filter(
        F.isnotnull(label_column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
