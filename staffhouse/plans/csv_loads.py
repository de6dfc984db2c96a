"""CSV ingestion for office files: permissive per-record loads, strict per-file loads and end-to-end mart builds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.concurrency import run_concurrently
from staffhouse.operators.rows import union_all
from staffhouse.plans.refresh import (
    RefreshOptions,
    load_with_reports,
    publish_warehouse,
)
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.csv_files import CsvFolder, read_csv_folder
from staffhouse.sources.csv_records import (
    HEADER_NO,
    malformed_records,
    parse_records,
    select_staging_records,
    value_length,
)
from staffhouse.sources.scratch import materialize, new_scratch_folder, temporary_tables
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.sources.tables import CSV_RECORDS, STAGING_COLUMNS, read_table
from staffhouse.warehouse import model, views
from staffhouse.warehouse.dimensions import has_location, has_region_conflict
from staffhouse.warehouse.erased import ERASED, exclude_erased
from staffhouse.warehouse.facts import accepted_facts, validate_rows
from staffhouse.warehouse.staging import (
    parse_staged_rows_with_errors,
    parse_staged_rows,
)

STAGED_RECORDS = "repositorio.staged_records"
FILE_VALIDATION_RESULTS = "repositorio.file_verdicts"
FILE_FACTS = "dw.file_facts"


def stage_records(draft: Draft, records_df: DataFrame) -> list[DataFrame]:
    """Append well-formed records to staging and quarantine the rest; return both sets as written."""
    parsed_df = parse_records(records_df)
    return run_concurrently(
        draft.spark,
        lambda: draft.append(STAGED_RECORDS, select_staging_records(parsed_df)),
        lambda: draft.append(model.MALFORMED_RECORDS, malformed_records(parsed_df)),
    )


def validate_files(records_df: DataFrame) -> DataFrame:
    """Validate each file independently, rejecting it on any malformed record, unparseable value or region conflict."""
    location_stats_df = (
        validate_rows(parse_staged_rows_with_errors(parse_records(records_df)))
        .groupBy("file_name", "city", "state")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("well_formed")).alias("malformed"),
            F.count("unreadable").alias("bad_values"),
            (has_location() & has_region_conflict())
            .cast("bigint")
            .alias("region_conflicts"),
            F.count_if(F.isnull("reason")).alias("accepted"),
        )
    )
    count_columns = ["records", "malformed", "bad_values", "region_conflicts"]
    # Header-only files have no parsed records but still need a validation result.
    file_stats_df = (
        union_all([location_stats_df, records_df.select("file_name")])
        .groupBy("file_name")
        .agg(
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in [*count_columns, "accepted"]
            ]
        )
        .withColumn("loaded", F.expr("malformed + bad_values + region_conflicts = 0"))
    )
    return file_stats_df.selectExpr(
        "file_name", *count_columns, "loaded", "if(loaded, accepted, 0) AS facts"
    )


def load_valid_files(records_df: DataFrame, store: Store) -> DataFrame:
    """Append the facts from valid files and return the validation results.

    Previously loaded files are skipped; a rejected file may be resubmitted under the same name.
    """
    draft = store.draft()
    if FILE_VALIDATION_RESULTS in draft:
        records_df = records_df.join(
            draft.read(FILE_VALIDATION_RESULTS).filter("loaded"),
            "file_name",
            "left_anti",
        )
    validation_df = draft.append(FILE_VALIDATION_RESULTS, validate_files(records_df))
    valid_df = parse_records(
        records_df.join(validation_df.filter("loaded"), "file_name", "left_semi")
    )
    draft.append(
        FILE_FACTS,
        accepted_facts(parse_staged_rows(valid_df), "file_name", "record_no"),
    )
    draft.publish()
    return validation_df


@dataclass(frozen=True)
class CsvLoadResult:
    """Result of loading a CSV folder: whether any file was `accepted`, and the current `release` after the load.

    `files` has one row per file: `file_name`, `line_ending`, `accepted`, the `staged` row count, the total
    `characters` in staged values, the `malformed` record count and the first malformed record (`first_record_no`).
    """

    files: DataFrame
    accepted: bool
    release: Release


def refresh_from_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    options: RefreshOptions = RefreshOptions(),
) -> CsvLoadResult:
    """Replace the warehouse at `destination` with one built from the CSV files under `source`.

    A file with a malformed record or no header is rejected entirely and listed in `repositorio.refused_files`.
    If no file is accepted, an existing warehouse is left unchanged. Records of erased employees are counted in
    the file report but are not stored.
    """
    store = Store(spark, destination)
    report_folder = new_scratch_folder(spark, "delivery")
    with temporary_tables(spark):
        folder = read_csv_folder(spark, source)
        report_df = materialize(_build_file_report(folder), folder=report_folder)
        any_accepted = not report_df.filter("accepted").isEmpty()
        if not any_accepted and model.FACT.name in store.current():
            return CsvLoadResult(report_df, False, store.current())

        draft = store.draft(from_scratch=True, keeping=[ERASED])
        rejected_files_df = report_df.filter("NOT accepted")
        valid_df = parse_records(
            folder.records.join(rejected_files_df, "file_name", "left_anti")
        )
        malformed_df = malformed_records(
            parse_records(folder.records.filter("NOT well_formed"))
        )
        staged_df, *_ = run_concurrently(
            spark,
            lambda: draft.replace(
                model.STAGING,
                exclude_erased(draft, valid_df.selectExpr(*STAGING_COLUMNS)),
            ),
            lambda: draft.replace(
                model.MALFORMED_RECORDS, exclude_erased(draft, malformed_df)
            ),
            lambda: draft.replace(
                model.REFUSED_FILES,
                rejected_files_df.select("file_name", "malformed", "first_record_no"),
            ),
        )
    load_with_reports(draft, staged_df, options)
    return CsvLoadResult(report_df, any_accepted, publish_warehouse(draft, options))


def _build_file_report(folder: CsvFolder) -> DataFrame:
    file_stats_df = (
        folder.records.filter(F.col("record_no") != HEADER_NO)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.sum(value_length(F.col("record_text"))).alias("characters"),
            F.expr("count_if(NOT well_formed) AS malformed"),
            F.expr("min(record_no) FILTER (WHERE NOT well_formed) AS first_record_no"),
        )
    )
    report_df = folder.files.join(file_stats_df, "file_name", "left").fillna(
        0, ["records", "characters", "malformed"]
    )
    return report_df.withColumn(
        "accepted", F.expr("line_ending IS NOT NULL AND malformed = 0")
    ).selectExpr(
        "file_name",
        "line_ending",
        "accepted",
        "if(accepted, records, 0) AS staged",
        "if(accepted, characters, 0) AS characters",
        "malformed",
        "first_record_no",
    )


def union_summary_marts(catalog: Catalog) -> DataFrame:
    """Union the three summary marts under a common schema: mart name, two group labels, count and mean salary."""

    def normalize_mart(mart: views.View) -> DataFrame:
        mart_df = catalog.table(mart.name)
        first_group, second_group, count_column, mean_column = mart_df.columns[:4]
        return mart_df.selectExpr(
            f"'{mart.name.partition('.')[2]}' AS mart",
            f"string({first_group}) AS grupo_1",
            f"string({second_group}) AS grupo_2",
            f"{count_column} AS qtd",
            f"{mean_column} AS salario_medio",
        )

    return union_all(map(normalize_mart, views.SUMMARY_MARTS))


def build_marts_from_csv(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Run the pipeline end to end, from a folder of CSV files to the three summary marts used by dashboards."""
    return union_summary_marts(
        Catalog.for_store(refresh_from_csv(spark, source, destination).release.store)
    )


def csv_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw CSV records, mapping fields by position and quarantining malformed records."""
    draft = Store.scratch(spark).draft()
    stage_records(draft, read_table(spark, folder, CSV_RECORDS))
    return draft.publish().read(STAGED_RECORDS)


def csv_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load or reject each CSV file as a whole, and return the validation result for every file."""
    return load_valid_files(
        read_table(spark, folder, CSV_RECORDS), Store.scratch(spark)
    )
