"""Exact sums and means of monetary amounts with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no rows."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def mean_sql(amount_sum: str, count: str, data_type: str = AMOUNT_TYPE) -> str:
    """Build the SQL for a mean that is rounded once, half away from zero.

    `avg` would round to six decimal places first and can be off by a cent. The sum is cast to a lower precision
    before the division so that the quotient keeps 18 decimal places.
    """
    return (
        f"CAST(try_divide(CAST({amount_sum} AS {TOTAL_TYPE}), {count}) AS {data_type})"
    )


def exact_mean(amount: str, data_type: str = AMOUNT_TYPE) -> Column:
    """Return the mean of a column's non-null values, rounded once."""
    return F.expr(mean_sql(f"sum({amount})", f"count({amount})", data_type))


def to_cents(amount: str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return F.expr(f"CAST({amount} * 100 AS bigint)")
