"""Test that merges and incremental loads produce the same tables regardless of batching, replays or interruptions."""

from collections import Counter
from functools import partial

import pytest

from staffhouse.analytics.movement import find_changed_employees
from staffhouse.expected import load_expected_queries
from staffhouse.plans import incremental, merges
from staffhouse.plans.loads import (
    add_members,
    load_geography,
    load_star,
    load_scratch_star,
)
from staffhouse.plans.refresh import broken_constraints
from staffhouse.sources.tables import CHANGES, EXTRACT, PREVIOUS_EXTRACT, read_table
from staffhouse.warehouse import model, star, views
from staffhouse.warehouse.dimensions import build_employees
from staffhouse.warehouse.facts import accepted_facts
from staffhouse.warehouse.staging import staging_typed, parse_staged_rows
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.records import (
    delete,
    make_changes_df,
    make_staff,
    make_staged_df,
    make_typed_df,
    make_upsert,
)

INITIAL_RECORDS = [
    make_staff(1),
    make_staff("01", salary=90000),
    make_staff(2),
    make_staff(3),
    make_staff(3),
    make_staff(4),
    make_staff("E5"),
]
FEED = [
    make_upsert(10, 5, 1, salary=61000),
    delete(11, 5, 2),
    make_upsert(12, 6, 6, city="Austin", state="TX", date_of_joining="7/7/2024"),
    make_upsert(13, 7, "nobody"),
    make_upsert(14, 20, 4, gender="X"),
    make_upsert(15, 21, 6, salary=62000, city="Austin", state="TX"),
    make_upsert(16, 1, 1, late_days=29, salary=11111),
    make_upsert(17, 1, 2, late_days=29),
]
FINAL_FACTS = [(10, 1, 61000), (None, 3, 50000), (None, 3, 50000), (15, 6, 62000)]


@pytest.fixture
def standing_warehouse(spark, store):
    draft = store.draft()
    load_star(draft, make_typed_df(spark, INITIAL_RECORDS))
    return draft.publish()


def test_batched_fact_merge_matches_full_load_of_merged_extract(spark, awkward_tables):
    store = load_scratch_star(spark, awkward_tables).store
    changes = read_table(spark, awkward_tables, CHANGES)
    facts = incremental.read_facts_with_lineage(
        incremental.update_warehouse(store, changes, batches=4)
    )
    merged_df = parse_staged_rows(merges.staging_merge_changes(spark, awkward_tables))
    assert_same_rows(facts.drop("fato_id"), accepted_facts(merged_df, "change_id"))
    assert facts.select("fato_id").distinct().count() == facts.count()


def test_batch_writes_only_changed_rows(spark, store, standing_warehouse):
    draft = store.draft()
    incremental.merge_into_fact(
        draft,
        make_changes_df(
            spark,
            [make_upsert(1, 1, 2, salary=61000), make_upsert(2, 1, 9, city="Salem")],
        ),
    )
    appended_counts = {}
    for table in model.TABLES:
        existing_dir, *new_dirs = draft.folders(table.name)
        assert [existing_dir] == standing_warehouse.folders(table.name)
        appended_counts[table.short_name] = sum(
            spark.read.parquet(path).count() for path in new_dirs
        )
    assert +Counter(appended_counts) == {
        "fato_rh": 2,
        "dim_funcionario": 1,
        "dim_localizacao": 1,
    }


def test_batch_without_member_changes_skips_dimension_writes(
    spark, store, standing_warehouse
):
    draft = store.draft()
    incremental.merge_into_fact(
        draft,
        make_changes_df(spark, [make_upsert(1, 1, 2, salary=61000), delete(2, 1, 3)]),
    )
    written_tables = {
        table
        for table in draft.names()
        if table not in standing_warehouse or len(draft.folders(table)) > 1
    }
    assert {table for table in written_tables if table.startswith("dw.")} == {
        model.FACT.name,
        model.RETIRED_FACTS,
    }


def test_late_arriving_changes_are_applied_regardless_of_received_at(
    spark, store, standing_warehouse
):
    draft = store.draft()
    incremental.SALARY_BY_STATE.start(draft, make_typed_df(spark, INITIAL_RECORDS))
    draft.publish()
    same_timestamp_change = delete(2, 9, 2)
    late_change = make_upsert(3, 1, 3, salary=70000)
    for rows in (
        [make_upsert(1, 9, 1, salary=61000)],
        [make_upsert(1, 9, 1, salary=61000), same_timestamp_change, late_change],
    ):
        incremental.apply_pending_changes(
            store,
            make_changes_df(spark, rows),
            "summary",
            incremental.merge_into_summary,
            batches=1,
        )
        release = incremental.update_warehouse(
            store, make_changes_df(spark, rows), batches=1
        )
    assert_same_rows(
        spark.table(views.DIRECTOR.name).select("emp_id", "salario"),
        [(1, 61000), (3, 70000), (4, 50000)],
    )
    assert_same_rows(
        incremental.read_salary_summary(release).drop("salario_medio"),
        [("IL", 3, 50000, 70000, 181000)],
    )


def test_dimension_updates_preserve_surrogate_keys_and_reported_region_conflicts(
    spark, store
):
    draft = store.draft()
    load_star(
        draft,
        make_typed_df(
            spark,
            [make_staff(1), make_staff(2, region="South"), make_staff(3, city="Salem")],
        ),
    )
    keys = draft.publish().read(model.EMPLOYEE.name).select("funcionario_id", "emp_id")
    rows = [
        make_upsert(1, 1, 1, first_name="Bia"),
        make_upsert(2, 9, 1, first_name="Zoe", email=None, ssn=""),
    ]
    rows += [make_upsert(3, 9, 3, city="Salem", region="West")]
    for step in (
        partial(incremental.update_warehouse, changes=make_changes_df(spark, rows)),
        incremental.compact_store,
    ):
        release = step(store)
        view_df = (
            spark.table(views.DIRECTOR.name)
            .filter("emp_id = 1")
            .select("nome_completo", "email", "ssn_completo")
        )
        assert_same_rows(view_df, [("Zoe Silva", None, "")])
        assert_same_rows(spark.table(model.EMPLOYEE.name).select(keys.columns), keys)
        assert_same_rows(
            release.read(model.DISPUTED_REGIONS).select("city"),
            [("Springfield",), ("Salem",)],
        )
    assert model.EMPLOYEE_UPDATES not in release and model.RETIRED_FACTS not in release


def test_compaction_preserves_facts_and_keys(spark, awkward_tables):
    result = incremental.warehouse_compaction(spark, awkward_tables)
    before_df, after_df = (
        result.filter(f"moment = '{phase}'").drop("moment")
        for phase in ("before", "after")
    )
    assert_same_rows(before_df, after_df)
    foreign_keys = [
        "funcionario_id",
        "localizacao_id",
        "tempo_id_admissao",
        "tempo_id_nascimento",
    ]
    assert_matches_sql(
        after_df.drop(*foreign_keys),
        awkward_tables,
        load_expected_queries()["fact_incremental_load"],
    )


def test_incremental_fact_resumes_ignores_replays_and_compacts(
    spark, store, standing_warehouse
):
    changes = make_changes_df(spark, FEED + FEED[:4])
    batch_sizes = []

    def fail_on_second_batch(draft, batch):
        batch_sizes.append(batch.count())
        incremental.merge_into_fact(draft, batch)
        if len(batch_sizes) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        incremental.apply_pending_changes(store, changes, "fact", fail_on_second_batch)
    final_release = incremental.apply_pending_changes(
        store, changes, "fact", fail_on_second_batch, batches=1
    )
    assert batch_sizes == [8, 4, 4]
    facts = incremental.read_facts_with_lineage(final_release)
    assert_same_rows(facts.select("change_id", "emp_id", "salario"), FINAL_FACTS)
    assert incremental.update_warehouse(store, changes).number == final_release.number

    replay_draft = store.draft()
    incremental.merge_into_fact(replay_draft, changes)
    for release in (replay_draft.publish(), incremental.compact_store(store)):
        assert_same_rows(incremental.read_facts_with_lineage(release), facts)
        rejected_df = release.read(model.REJECTED_CHANGES).select("change_id", "reason")
        assert_same_rows(rejected_df, [(13, "missing_required"), (14, "no_gender")])
        assert broken_constraints(release).isEmpty()
        star.register_in_catalog(release, [views.SALARY_BY_STATE])
        payroll = spark.table(views.SALARY_BY_STATE.name).select(
            "estado", "folha_total"
        )
        assert_same_rows(payroll, [("IL", 161000), ("TX", 62000)])
    assert store.current().read(model.FACT.name).count() == len(FINAL_FACTS)


@pytest.mark.parametrize("batches", [1, 5])
def test_summary_does_not_depend_on_batching_or_replay(
    spark, store, awkward_tables, batches
):
    draft = store.draft()
    changes = read_table(spark, awkward_tables, CHANGES)
    incremental.SALARY_BY_STATE.start(draft, staging_typed(spark, awkward_tables))
    draft.publish()
    incremental.apply_pending_changes(
        store, changes, "summary", incremental.merge_into_summary, batches
    )
    replay_draft = store.draft()
    incremental.merge_into_summary(replay_draft, changes)
    expected_sql = load_expected_queries()["mart_incremental_refresh"]
    assert_matches_sql(
        incremental.read_salary_summary(replay_draft), awkward_tables, expected_sql
    )


def test_summary_recomputes_min_max_and_drops_empty_states(spark, store):
    draft = store.draft()
    rows = [
        make_staff(1, salary=10),
        make_staff(2, salary=20),
        make_staff(3, salary=30),
        make_staff(4, salary=30),
        make_staff(5, state="MA"),
    ]
    incremental.SALARY_BY_STATE.start(draft, make_typed_df(spark, rows))
    incremental.merge_into_summary(
        draft,
        make_changes_df(spark, [delete(1, 1, 1), delete(2, 1, 3), delete(3, 1, 5)]),
    )
    assert_same_rows(
        incremental.read_salary_summary(draft), [("IL", 2, 25, 20, 30, 50)]
    )
    incremental.merge_into_summary(
        draft, make_changes_df(spark, [make_upsert(4, 2, 4, salary=2)])
    )
    assert_same_rows(incremental.read_salary_summary(draft), [("IL", 2, 11, 2, 20, 22)])
    compacted = incremental.compact_store(draft.publish().store)
    assert [
        compacted.read(table).count()
        for table in compacted.names()
        if table.endswith("_ledger")
    ] == [2, 2]


def test_batched_staging_merge_is_idempotent(spark, store):
    draft = store.draft()
    draft.replace(model.STAGING, make_staged_df(spark, INITIAL_RECORDS))
    for changes in (FEED[:6], FEED[6:], FEED):
        draft = draft.publish().store.draft()
        merges.merge_into_staging(draft, make_changes_df(spark, changes))
        expected = [
            (10, "1"),
            (None, "3"),
            (None, "3"),
            (14, "4"),
            (None, "E5"),
            (15, "6"),
        ]
        assert_same_rows(
            draft.read(model.STAGING).select("change_id", "emp_id"), expected
        )
        assert_same_rows(
            draft.read(model.REJECTED_CHANGES).select("change_id", "emp_id"),
            [(13, "nobody")],
        )


def test_employee_merge_is_idempotent(spark, store):
    draft = store.draft()
    incoming_df = make_typed_df(
        spark, [make_staff(1), make_staff(5, ssn=None), make_staff(7)]
    )
    add_members(
        draft,
        model.EMPLOYEE,
        build_employees(
            make_typed_df(spark, [make_staff(5), make_staff(7), make_staff(9)])
        ),
    )
    first_merge_df = merges.merge_employees(draft, incoming_df).select(
        "funcionario_id", "emp_id", "action"
    )
    assert_same_rows(
        first_merge_df,
        [(1, 5, "updated"), (2, 7, "unchanged"), (3, 9, "absent"), (4, 1, "inserted")],
    )
    stored_df = draft.read(model.EMPLOYEE.name)
    assert {
        row.action for row in merges.merge_employees(draft, incoming_df).collect()
    } == {"unchanged", "absent"}
    assert_same_rows(draft.read(model.EMPLOYEE.name), stored_df)


def test_extend_geography_is_idempotent(spark, store):
    draft = store.draft()
    load_geography(draft, make_typed_df(spark, [make_staff(1, region=None)]))
    locations = [(1, "Springfield", None, 1, "IL"), (2, "Austin", "Midwest", 2, "TX")]
    for is_new in (True, False):
        expected = [(*locations[0], False, False), (*locations[1], is_new, is_new)]
        assert_same_rows(
            merges.extend_geography(draft, make_changes_df(spark, FEED)), expected
        )


@pytest.mark.parametrize("max_gathered", [0, 3])
def test_extract_diff_matches_sql_for_skewed_ids(spark, awkward_tables, max_gathered):
    extracts = [
        read_table(spark, awkward_tables, table)
        for table in (PREVIOUS_EXTRACT, EXTRACT)
    ]
    assert_matches_sql(
        find_changed_employees(*extracts, max_gathered),
        awkward_tables,
        load_expected_queries()["extract_diff"],
    )
