"""Builders for input rows. All people, numbers and passwords are synthetic test data."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffhouse.sources.tables import CHANGES, EXTRACT, SCHEMAS, STAGING_COLUMNS
from staffhouse.warehouse.facts import accepted_facts
from staffhouse.warehouse.staging import parse_staged_rows

FEED_START = datetime(2024, 7, 1)

_VALID_STAFF_DEFAULTS = {
    "name_prefix": "Ms.",
    "first_name": "Ana",
    "last_name": "Silva",
    "gender": "F",
    "email": "ana@example.com",
    "date_of_birth": "1/15/1990",
    "age_in_yrs": "30.00",
    "weight_in_kgs": "60",
    "date_of_joining": "3/7/2015",
    "age_in_company": "2.50",
    "salary": "50000",
    "last_hike_percent": "10%",
    "ssn": "900-00-0001",
    "city": "Springfield",
    "state": "IL",
    "region": "Midwest",
    "password": "made-up-password",
}


def make_staff(emp_id: object = 1, **overrides: object) -> dict:
    """Build a staff record that passes fact validation unless `overrides` make it invalid."""
    values = (
        dict.fromkeys(STAGING_COLUMNS)
        | _VALID_STAFF_DEFAULTS
        | overrides
        | {"emp_id": emp_id}
    )
    return {
        column: None if value is None else str(value)
        for column, value in values.items()
    }


def make_upsert(
    change_id: int,
    day: float,
    emp_id: object,
    late_days: float = 0,
    **overrides: object,
) -> dict:
    changed_at = FEED_START + timedelta(days=day)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=late_days),
    }
    return {
        "change_id": change_id,
        **timestamps,
        "is_delete": False,
        **make_staff(emp_id, **overrides),
    }


def delete(change_id: int, day: float, emp_id: object, late_days: float = 0) -> dict:
    return make_upsert(
        change_id, day, emp_id, late_days, **dict.fromkeys(_VALID_STAFF_DEFAULTS)
    ) | {"is_delete": True}


def make_request(
    request_id: int,
    minute: float,
    emp_id: object,
    role: str | None = "rh",
    name: str | None = "dw.x",
) -> dict:
    login = None if emp_id is None else str(emp_id)
    requested_at = FEED_START + timedelta(minutes=minute)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "emp_id": login,
        "role_name": role,
        "object_name": name,
    }


def csv_line(record: dict, quote_all: bool = False) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = (
            quote_all
            or value == ""
            or any(character in value for character in '",\r\n')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(record[column]) for column in STAGING_COLUMNS)


def make_csv_records(files: dict[str, list[str]]) -> list[dict]:
    """Build rows for the raw CSV records table: a header followed by the given lines for each file."""
    numbered_lines = [
        (file_name, record_no, text)
        for file_name, lines in files.items()
        for record_no, text in enumerate([",".join(STAGING_COLUMNS), *lines], 1)
    ]
    return [
        {
            "record_id": record_id,
            "file_name": file_name,
            "record_no": record_no,
            "record_text": text,
        }
        for record_id, (file_name, record_no, text) in enumerate(numbered_lines, 1)
    ]


def _to_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row)) for row in rows]), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, EXTRACT, rows)


def make_typed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_staged_rows(make_staged_df(spark, rows))


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return accepted_facts(make_typed_df(spark, rows))


def make_changes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, CHANGES, rows)


def append_input_file(input_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to an input table under `input_dir`."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )
