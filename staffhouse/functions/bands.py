"""Bucketing of values into a few fixed bands, using expressions rather than range joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    """A labelled interval with inclusive bounds."""

    label: str
    low: int
    high: int


def band_number(value: str, bands: Sequence[Band]) -> Column:
    """Return the 1-based index of the value's band, or null if none matches. Bands must be ascending and disjoint."""
    when_clauses = " ".join(
        f"WHEN {value} <= {band.high} THEN if({value} >= {band.low}, {index}L, NULL)"
        for index, band in enumerate(bands, 1)
    )
    return F.expr(f"CASE {when_clauses} END")


def count_bands_below(value: str, bands: Sequence[Band]) -> Column:
    """Count the bands whose upper bound is below the value."""
    return F.expr(" + ".join(f"CAST({value} > {band.high} AS int)" for band in bands))


def label_at(index_col: str, labels: Sequence[str]) -> Column:
    """Return the label at the 1-based index in `index_col`."""
    return F.elt(F.col(index_col).cast("int"), *map(F.lit, labels))
