"""Test that streams match a single batch run despite out-of-order input and crashes before or after a publish."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staffhouse.expected import load_expected_queries, load_reference_query
from staffhouse.plans.csv_loads import STAGED_RECORDS
from staffhouse.plans.incremental import compact_store
from staffhouse.sources.store import Draft, Store
from staffhouse.sources.tables import (
    ACCESS_REQUESTS,
    CHANGES,
    CSV_RECORDS,
    stream_table,
)
from staffhouse.streaming import access_log, change_feed, deliveries
from staffhouse.streaming.redeliveries import drop_nearby_duplicates
from staffhouse.warehouse.dimensions import places
from staffhouse.warehouse.model import MALFORMED_RECORDS
from staffhouse.warehouse.staging import staging_typed
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.records import (
    FEED_START,
    delete,
    append_input_file,
    make_request,
    make_upsert,
)

# Per job: its source tables, a function that starts the query from those streams, the typed extract and a store,
# and a function that reads its result from a release.
STREAMS = {
    "stream_csv_ingest": (
        [CSV_RECORDS],
        lambda records, typed_df, store: deliveries.ingest_records(records, store),
        deliveries.load_ledger,
    ),
    "stream_fact_append": (
        [CHANGES],
        lambda changes, typed_df, store: change_feed.log_facts(
            changes, places(typed_df), store
        ),
        lambda release: release.read(change_feed.FACT_LOG),
    ),
    "stream_hr_view": (
        [CHANGES],
        lambda changes, typed_df, store: change_feed.sync_hr_records(changes, store),
        change_feed.HR_RECORDS.read,
    ),
    "stream_band_by_gender": (
        [CHANGES],
        change_feed.follow_band_mart,
        change_feed.band_mart,
    ),
    "stream_daily_load_quality": (
        [CHANGES],
        lambda changes, typed_df, store: change_feed.monitor_quality(changes, store),
        change_feed.DAILY_QUALITY.read,
    ),
    "stream_denied_access": (
        [ACCESS_REQUESTS],
        lambda requests, typed_df, store: access_log.alert_on_denials(requests, store),
        access_log.ALERTS.read,
    ),
    "stream_access_sessions": (
        [ACCESS_REQUESTS],
        lambda requests, typed_df, store: access_log.sessionize_visits(requests, store),
        access_log.VISITS.read,
    ),
    "stream_access_after_leaving": (
        [CHANGES, ACCESS_REQUESTS],
        lambda changes, requests, typed_df, store: access_log.detect_use_after_leaving(
            changes, requests, store
        ),
        lambda release: release.read(access_log.USE_AFTER_LEAVING),
    ),
}
SIDE_TABLES = {
    STAGED_RECORDS: load_expected_queries()["csv_stage"],
    MALFORMED_RECORDS: load_reference_query("malformed_records"),
    change_feed.REJECTED_UPSERTS: load_reference_query("rejected_upserts"),
}


def crashing_publish(after_writing: bool):
    original_publish = Draft.publish

    def crash(draft):
        if after_writing:
            original_publish(draft)
        raise InterruptedError("made-up crash")

    return crash


@pytest.mark.parametrize("job", STREAMS)
def test_output_is_exactly_once_across_restarts(
    spark, awkward_tables, store, tmp_path, monkeypatch, job
):
    sources, start_query, read_result = STREAMS[job]

    def run_query():
        streams = [stream_table(spark, str(tmp_path), source) for source in sources]
        start_query(
            *streams, staging_typed(spark, awkward_tables), store
        ).awaitTermination()

    for part, crash in enumerate(
        [
            None,
            crashing_publish(after_writing=True),
            crashing_publish(after_writing=False),
        ]
    ):
        for source in sources:
            file = sorted((Path(awkward_tables) / f"{source}.parquet").iterdir())[part]
            append_input_file(tmp_path, source, pq.read_table(file).to_pylist())
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Draft, "publish", crash)
                run_query()
        run_query()

    assert not read_result(store.current()).isEmpty()
    for release in (store.current(), compact_store(store)):
        assert_matches_sql(
            read_result(release), awkward_tables, load_expected_queries()[job]
        )
        for table in SIDE_TABLES.keys() & release.names():
            assert_matches_sql(release.read(table), awkward_tables, SIDE_TABLES[table])


def test_late_request_merges_two_sessions_in_running_stream(spark, store, tmp_path):
    def collect_visits():
        query.processAllAvailable()
        rows = access_log.VISITS.read(store.current()).collect()
        return sorted(
            ((row.started_at - FEED_START).total_seconds() / 60, row.requests)
            for row in rows
        )

    append_input_file(
        tmp_path,
        ACCESS_REQUESTS,
        [make_request(1, 100, 7), make_request(2, 160, 7), make_request(3, 191, 7)],
    )
    query = access_log.sessionize_visits(
        stream_table(spark, str(tmp_path), ACCESS_REQUESTS), store, every="1 second"
    )
    try:
        assert collect_visits() == [(100, 1), (160, 1), (191, 1)]
        append_input_file(
            tmp_path,
            ACCESS_REQUESTS,
            [
                make_request(4, 130, 7),
                make_request(5, 70, "07"),
                make_request(1, 100, 7),
            ],
        )
        assert collect_visits() == [(70, 4), (191, 1)]
    finally:
        query.stop()


def test_hr_records_store_no_secrets_and_ignore_stale_upserts(spark, tmp_path):
    # Spark's state reader cannot open paths containing spaces, and the store fixture's path has one.
    store = Store(spark, str(tmp_path / "store"))
    # The SSN is synthetic test data.
    for changes in (
        [make_upsert(1, 5, 1, ssn="987-65-4321"), delete(2, 5, 2)],
        [make_upsert(3, 4, 1), make_upsert(4, 4, 2)],
    ):
        append_input_file(tmp_path, CHANGES, changes)
        change_feed.sync_hr_records(
            stream_table(spark, str(tmp_path), CHANGES), store
        ).awaitTermination()
    records_df = change_feed.HR_RECORDS.read(store.current())
    assert_same_rows(
        records_df.select("emp_id", "change_id", "ssn_mascarado"), [(1, 1, "987***")]
    )
    state = str(
        spark.read.format("statestore")
        .load(f"{store.root}/_streams/hr_records")
        .collect()
    )
    assert "987***" in state and "4321" not in state and "password" not in state


def test_stream_fails_when_checkpoint_is_behind_published_batch(spark, store, tmp_path):
    draft = store.draft()
    draft.notes["last_batch_of_alerts"] = 4
    draft.publish()
    append_input_file(tmp_path, ACCESS_REQUESTS, [make_request(1, 0, 7)])
    with pytest.raises(StreamingQueryException, match="is behind"):
        access_log.alert_on_denials(
            stream_table(spark, str(tmp_path), ACCESS_REQUESTS), store
        ).awaitTermination()


def test_deduplicates_within_partitions_before_shuffle(spark):
    events_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 3 = 0, 0, id) AS event_id"
    )
    remaining_ids = [
        row.event_id for row in drop_nearby_duplicates(events_df, "event_id").collect()
    ]
    assert len(set(remaining_ids)) == 20_001 and remaining_ids.count(0) == 3


def test_session_can_override_state_store_provider(spark, awkward_tables, configure):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": hdfs_provider})
    findings_df = access_log.stream_access_after_leaving(spark, awkward_tables)
    assert_matches_sql(
        findings_df,
        awkward_tables,
        load_expected_queries()["stream_access_after_leaving"],
    )


def test_hot_key_salt_bucket_count_stays_at_initial_shuffle_partitions(
    spark, store, tmp_path, configure
):
    append_input_file(tmp_path, CHANGES, [delete(1, 0, 0)])
    salt_bucket_counts = []
    for start, partitions in ((1, 32), (3001, 4)):
        configure({"spark.sql.shuffle.partitions": partitions})
        append_input_file(
            tmp_path,
            ACCESS_REQUESTS,
            [make_request(i, i, 0) for i in range(start, start + 3000)],
        )
        streams = [
            stream_table(spark, str(tmp_path), table)
            for table in (CHANGES, ACCESS_REQUESTS)
        ]
        access_log.detect_use_after_leaving(*streams, store).awaitTermination()
        salt_bucket_counts.append(store.current().notes["lanes_of_leavers"])
    assert (
        salt_bucket_counts == [32, 32]
        and store.current().read(access_log.USE_AFTER_LEAVING).count() == 6000
    )


def test_shared_login_state_scales_with_events_not_joined_pairs(spark, store, tmp_path):
    for part in range(2):
        append_input_file(
            tmp_path, CHANGES, [delete(i, 0, 0) for i in range(10 * (part + 1))]
        )
        append_input_file(
            tmp_path,
            ACCESS_REQUESTS,
            [make_request(i, i + 1, 0) for i in range(300 * (part + 1))],
        )
        streams = [
            stream_table(spark, str(tmp_path), table)
            for table in (CHANGES, ACCESS_REQUESTS)
        ]
        query = access_log.detect_use_after_leaving(*streams, store)
        query.awaitTermination()
        assert (
            sum(
                state.numRowsUpdated
                for batch in query.recentProgress
                for state in batch.stateOperators
            )
            == 310
        )
    findings_df = (
        store.current()
        .read(access_log.USE_AFTER_LEAVING)
        .select("change_id", "request_id")
    )
    assert_same_rows(
        findings_df,
        [
            (change_id, request_id)
            for change_id in range(20)
            for request_id in range(600)
        ],
    )
