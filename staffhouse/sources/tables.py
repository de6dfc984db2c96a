"""Input tables and their explicit schemas. Schema inference is never used."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffhouse.sources.filesystem import Location

# The 37 fields of a staff record, in source file order.
STAGING_COLUMNS = tuple("""
    emp_id name_prefix first_name middle_initial last_name gender email fathers_name mothers_name
    mothers_maiden_name date_of_birth time_of_birth age_in_yrs weight_in_kgs date_of_joining quarter_of_joining
    half_of_joining year_of_joining month_of_joining month_name_of_joining short_month day_of_joining
    dow_of_joining short_dow age_in_company salary last_hike_percent ssn phone place_name county city state zip
    region user_name password
    """.split())
STAGING_SCHEMA = ", ".join(f"{column} string" for column in STAGING_COLUMNS)

EXTRACT = "rh_raw"
PREVIOUS_EXTRACT = "rh_prev"
CSV_RECORDS = "rh_csv"
CHANGES = "rh_changes"
ACCESS_REQUESTS = "access_requests"
ERASURE_REQUESTS = "erasure_requests"
BAND_RULES = "band_rules"

SCHEMAS = {
    EXTRACT: STAGING_SCHEMA,
    PREVIOUS_EXTRACT: STAGING_SCHEMA,
    CSV_RECORDS: "record_id bigint, file_name string, record_no bigint, record_text string",
    CHANGES: (
        f"change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, is_delete boolean, {STAGING_SCHEMA}"
    ),
    ACCESS_REQUESTS: (
        "request_id bigint, requested_at timestamp_ntz, emp_id string, role_name string, object_name string"
    ),
    ERASURE_REQUESTS: "erasure_id bigint, requested_at timestamp_ntz, emp_id string",
    BAND_RULES: (
        "band_id bigint, scheme_name string, measure_name string, faixa string, "
        "valor_min decimal(12,2), valor_max decimal(12,2)"
    ),
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema.

    Each row group is read by one task, and some exporters write a whole file as a single row group. Large files of
    that kind are repartitioned across all cores, since parsing their text costs more than the shuffle. No other
    input is repartitioned.
    """
    df = spark.read.schema(schema).parquet(path)
    if Location(spark, path).unsplittable_rows() < 100_000:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the input table at `<folder>/<table>.parquet`."""
    return read_parquet(spark, f"{folder}/{table}.parquet", SCHEMAS[table])


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 2000
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a single-partition DataFrame from a few literal rows, without using a Python worker."""
    columns = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
