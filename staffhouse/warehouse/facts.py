"""Validate typed rows and split them into accepted facts and rejected rows with a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.bands import band_number, label_at
from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.warehouse.model import (
    AGE_BANDS,
    GENDER_IDS,
    GENDERS,
    MEASURES,
    SALARY_BANDS,
)
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows

# Rejection reasons and their conditions, in order of precedence.
REJECTION_RULES = {
    "missing_required": "emp_id IS NULL OR salary IS NULL OR date_of_joining IS NULL OR date_of_birth IS NULL",
    "no_state": "state IS NULL OR state = ''",
    "no_location": "city IS NULL OR city = ''",
    "no_gender": "genero_id IS NULL",
    "no_age_band": "faixa_etaria_id IS NULL",
    "no_salary_band": "faixa_salarial_id IS NULL",
}
VALIDATION_COLUMNS = (
    "emp_id",
    "gender",
    "date_of_birth",
    "age_in_yrs",
    "date_of_joining",
    "salary",
    "city",
    "state",
)

FIXED_KEYS = ("genero_id", "faixa_etaria_id", "faixa_salarial_id")
FACT_COLUMNS = (
    "emp_id",
    "city",
    "state",
    *FIXED_KEYS,
    "data_admissao",
    "data_nascimento",
    *MEASURES,
)

# Sort order for assigning fact surrogate keys. It covers every column, so tied rows are interchangeable.
_LEADING_SORT_COLUMNS = ("emp_id", "data_admissao", "salario")
FACT_ORDER = (
    *_LEADING_SORT_COLUMNS,
    *(column for column in FACT_COLUMNS if column not in _LEADING_SORT_COLUMNS),
)


def with_fixed_keys(typed_df: DataFrame) -> DataFrame:
    """Add the gender, age band and salary band keys. A key is null if no member matches the unrounded value."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {gender_id}L" for code, gender_id in GENDER_IDS.items()
    )
    return typed_df.withColumns(
        {
            "genero_id": F.expr(f"CASE gender {when_clauses} END"),
            "faixa_etaria_id": band_number("age_in_yrs", AGE_BANDS),
            "faixa_salarial_id": band_number("salary", SALARY_BANDS),
        }
    )


def validate_rows(typed_df: DataFrame) -> DataFrame:
    """Add all `FACT_COLUMNS` and the first matching rejection `reason`, which is null for valid rows."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return with_fixed_keys(typed_df).selectExpr(
        "*",
        "date_of_joining AS data_admissao",
        "date_of_birth AS data_nascimento",
        *[
            f"CAST({source} AS {data_type}) AS {measure}"
            for measure, (source, data_type) in MEASURES.items()
        ],
        f"CASE {when_clauses} END AS reason",
    )


def accepted_facts(typed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one fact per valid row, including duplicates, with `passthrough_columns` followed by `FACT_COLUMNS`.

    Dimensions contain every value in staging, so validation depends only on the row and needs no join.
    """
    validated_df = validate_rows(typed_df).selectExpr(
        *passthrough_columns, *FACT_COLUMNS, "reason"
    )
    rule_columns = (
        "emp_id",
        "city",
        "state",
        *FIXED_KEYS,
        "data_admissao",
        "data_nascimento",
        "salario",
    )
    return filter_without_pushdown(
        validated_df, F.isnull("reason"), *rule_columns
    ).drop("reason")


def rejected_rows(
    staged_df: DataFrame, shown: Sequence[str] = VALIDATION_COLUMNS
) -> DataFrame:
    """Return staged rows that fail validation, with `reason` followed by the raw values of the `shown` columns."""
    typed_df = parse_staged_rows(staged_df.withColumn("as_staged", F.struct(*shown)))
    validated_df = validate_rows(typed_df).select("reason", "as_staged")
    return filter_without_pushdown(
        validated_df, F.isnotnull("reason"), "reason"
    ).select("reason", "as_staged.*")


def with_labels(df: DataFrame) -> DataFrame:
    """Replace any gender, age band or salary band key with its label, e.g. `genero_id` becomes `genero`."""
    labels = {
        "genero_id": list(GENDERS.values()),
        "faixa_etaria_id": [band.label for band in AGE_BANDS],
        "faixa_salarial_id": [band.label for band in SALARY_BANDS],
    }

    def resolve_label(column: str) -> Column | str:
        return (
            label_at(column, labels[column]).alias(column.removesuffix("_id"))
            if column in labels
            else column
        )

    return df.select(*map(resolve_label, df.columns))


def extract_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build facts from the current extract in a single scan, for reports that do not need surrogate keys."""
    return accepted_facts(staging_typed(spark, input_dir))
