"""Streaming ingestion of the offices' CSV records into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffhouse.functions.money import total
from staffhouse.operators.rows import union_all
from staffhouse.plans.csv_loads import stage_records
from staffhouse.sources.csv_records import HEADER_NO
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.sources.tables import CSV_RECORDS, stream_table
from staffhouse.streaming.sink import write_to_store
from staffhouse.warehouse.facts import validate_rows
from staffhouse.warehouse.staging import parse_staged_rows

LOAD_LEDGER = "repositorio.load_ledger"


def ingest_records(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each record to staging or quarantine, and each batch's per-file counts to the load ledger."""

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        staged, malformed = stage_records(draft, batch)
        accepted_exprs = [
            "int(reason IS NULL) AS accepted",
            "if(reason IS NULL, salario, 0) AS folha_total",
        ]
        entries = [
            validate_rows(parse_staged_rows(staged)).selectExpr(
                "file_name", "1 AS staged", *accepted_exprs
            ),
            malformed.selectExpr("file_name", "1 AS malformed"),
            batch.filter(F.col("record_no") == HEADER_NO).select("file_name"),
        ]
        draft.append(LOAD_LEDGER, _aggregate_per_file(union_all(entries)))

    return write_to_store(records, store, "csv_ingest", write_batch, every)


def load_ledger(release: Release) -> DataFrame:
    """Return each file's staged, malformed and accepted counts and accepted payroll, summed over all batches."""
    return _aggregate_per_file(release.read(LOAD_LEDGER))


def _aggregate_per_file(entries: DataFrame) -> DataFrame:
    counts = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ("staged", "malformed", "accepted")
    ]
    return entries.groupBy("file_name").agg(
        *counts, total("folha_total").alias("folha_total")
    )


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV records into staging and return the load ledger."""
    store = Store.scratch(spark)
    ingest_records(stream_table(spark, folder, CSV_RECORDS), store).awaitTermination()
    return load_ledger(store.current())
