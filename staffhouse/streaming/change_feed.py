"""Tables maintained incrementally from the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffhouse.concurrency import run_concurrently
from staffhouse.functions.money import AMOUNT_TYPE, mean_sql
from staffhouse.functions.text import FULL_NAME, MASKED_SSN
from staffhouse.operators.survivorship import latest_per_key
from staffhouse.sources.keyed_table import DELETED, KeyedTable
from staffhouse.sources.scratch import materialize
from staffhouse.sources.store import Draft, Release, Store
from staffhouse.sources.tables import CHANGES, stream_table
from staffhouse.streaming.redeliveries import deduplicate_stream
from staffhouse.streaming.sink import write_to_store
from staffhouse.warehouse.changes import CHANGE_ORDER
from staffhouse.warehouse.dimensions import filter_valid_emp_ids, places
from staffhouse.warehouse.facts import (
    VALIDATION_COLUMNS,
    FACT_COLUMNS,
    validate_rows,
    with_labels,
)
from staffhouse.warehouse.live_summary import LiveSummary
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows

FACT_LOG = "dw.fact_log"
REJECTED_UPSERTS = "repositorio.rejected_upserts"
HR_RECORDS = KeyedTable("security.hr_records", ("emp_id",))
DAILY_QUALITY = KeyedTable("repositorio.daily_quality", ("change_day", "outcome"))
BAND_BY_GENDER = LiveSummary("faixa_genero", ("faixa_salarial_id", "genero_id"))


def log_facts(
    changes: DataFrame, locations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each valid upsert to the fact log exactly once, enriched with its region from the stored `locations`.

    Rejected upserts are quarantined with their rejection reason and raw values.
    """
    region_lookup = locations.selectExpr(
        "city", "state", "true AS known_location", "region AS regiao"
    )
    log_cols = ["change_id", "changed_at", *FACT_COLUMNS]
    upserts = parse_staged_rows(
        changes.filter("NOT is_delete").withColumn(
            "as_staged", F.struct(*VALIDATION_COLUMNS)
        )
    )
    validated = validate_rows(upserts).selectExpr(
        *log_cols, "reason", "nvl2(reason, as_staged, NULL) AS as_staged"
    )

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        materialized = materialize(batch, store.spark)
        facts = materialized.filter("reason IS NULL").join(
            region_lookup, ["city", "state"], "left"
        )
        facts = facts.selectExpr(
            *log_cols, "known_location IS TRUE AS known_location", "regiao"
        )
        rejected = materialized.filter("reason IS NOT NULL").select(
            "reason", "change_id", "changed_at", "as_staged.*"
        )
        run_concurrently(
            store.spark,
            lambda: draft.append(FACT_LOG, facts),
            lambda: draft.append(REJECTED_UPSERTS, rejected),
        )

    return write_to_store(
        deduplicate_stream(validated, "change_id"),
        store,
        "fact_log",
        write_batch,
        every,
    )


def sync_hr_records(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest record of each changed employee in `HR_RECORDS`.

    The SSN is masked before the aggregation, so the full value never reaches the table or the state store. Deletes
    stay in state as tombstones, which prevents an older, late-arriving change from restoring a deleted employee.
    """
    masked = filter_valid_emp_ids(parse_staged_rows(changes)).selectExpr(
        "emp_id",
        "change_id",
        "changed_at",
        f"{FULL_NAME} AS nome_completo",
        "email",
        f"CAST(salary AS {AMOUNT_TYPE}) AS salario",
        "city AS cidade",
        "state AS estado",
        f"{MASKED_SSN} AS ssn_mascarado",
        f"is_delete AS {DELETED}",
    )
    latest = latest_per_key(masked, ["emp_id"], CHANGE_ORDER)
    return write_to_store(
        latest, store, "hr_records", HR_RECORDS.merge, every, mode="update"
    )


def follow_band_mart(
    changes: DataFrame, extract: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the salary band and gender mart, bootstrapping from the typed extract on the first start."""
    draft = store.draft()
    if BAND_BY_GENDER.table not in draft:
        BAND_BY_GENDER.start(draft, extract)
        draft.publish()
    return write_to_store(
        BAND_BY_GENDER.project(changes), store, "band_mart", BAND_BY_GENDER.apply, every
    )


def band_mart(release: Release) -> DataFrame:
    """Read the stored mart with its dimension labels and output column names."""
    measures = [
        "facts AS qtd_funcionarios",
        f"{mean_sql('payroll', 'facts')} AS salario_medio",
    ]
    return with_labels(
        release.read(BAND_BY_GENDER.table).selectExpr(*BAND_BY_GENDER.groups, *measures)
    )


def monitor_quality(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain total and late (over 24 hours) change counts per day and outcome in `DAILY_QUALITY`."""
    outcomes = validate_rows(parse_staged_rows(changes)).selectExpr(
        "change_id",
        "changed_at",
        "received_at",
        "if(is_delete, 'delete', coalesce(reason, 'accepted')) AS outcome",
    )
    daily_counts = (
        deduplicate_stream(outcomes, "change_id")
        .groupBy(F.to_date("changed_at").alias("change_day"), "outcome")
        .agg(
            F.count("*").alias("changes"),
            F.expr(
                "count_if(received_at > changed_at + INTERVAL 24 HOURS) AS late_changes"
            ),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return write_to_store(
        daily_counts, store, "daily_quality", DAILY_QUALITY.merge, every, mode="update"
    )


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed through parsing, validation and banding, and return the fact log."""
    store = Store.scratch(spark)
    locations = materialize(places(staging_typed(spark, folder)))
    log_facts(stream_table(spark, folder, CHANGES), locations, store).awaitTermination()
    return store.current().read(FACT_LOG)


def stream_hr_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into a masked HR table and return that table."""
    store = Store.scratch(spark)
    sync_hr_records(stream_table(spark, folder, CHANGES), store).awaitTermination()
    return HR_RECORDS.read(store.current())


def stream_band_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the band and gender mart from the extract, stream the change feed into it, and return it."""
    store = Store.scratch(spark)
    follow_band_mart(
        stream_table(spark, folder, CHANGES), staging_typed(spark, folder), store
    ).awaitTermination()
    return band_mart(store.current())


def stream_daily_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed through the data quality monitor and return its counts per day and outcome."""
    store = Store.scratch(spark)
    monitor_quality(stream_table(spark, folder, CHANGES), store).awaitTermination()
    return DAILY_QUALITY.read(store.current())
