"""Test that old loads and erased employees are removed from storage. All employees and requests are synthetic."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from staffhouse.plans.csv_loads import refresh_from_csv
from staffhouse.plans.incremental import update_warehouse
from staffhouse.plans.publishing import publish_views
from staffhouse.plans.refresh import (
    RefreshOptions,
    broken_constraints,
    purge_old_loads,
    refresh_warehouse,
)
from staffhouse.plans.retention import erase_employees, readmit_employees
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.tables import ERASURE_REQUESTS
from staffhouse.warehouse import model, star, views
from tests.comparison import assert_same_rows
from tests.records import (
    csv_line,
    make_changes_df,
    make_staff,
    make_staged_df,
    table,
    make_upsert,
)


def read_parquet_as_text(directory: Path) -> str:
    return "".join(
        str(pq.ParquetFile(file).read().to_pylist())
        for file in directory.rglob("*.parquet")
    )


def test_purge_removes_old_loads_and_preserves_unmanaged_directories(spark, tmp_path):
    first_release = refresh_warehouse(
        make_staged_df(spark, [make_staff(1, ssn="old-number")]), str(tmp_path)
    )
    unmanaged_dir = tmp_path / "dw/dim_pais" / f"r1_{'0' * 32}"
    shutil.copytree(
        first_release.folders(model.COUNTRY.name)[0].removeprefix("file:"),
        unmanaged_dir,
    )
    refresh_warehouse(
        make_staged_df(spark, [make_staff(2)]),
        str(tmp_path),
        RefreshOptions(keep_old_loads=True),
    )
    assert "old-number" in read_parquet_as_text(tmp_path)
    assert purge_old_loads(first_release.store) == [f"file:{unmanaged_dir}"]
    assert "old-number" not in read_parquet_as_text(tmp_path) and unmanaged_dir.exists()
    assert [spark.table(view.name).count() for view in views.VIEWS] == [1] * 7


def test_erasure_removes_employee_from_all_files_and_preserves_other_keys(
    spark, tmp_path
):
    erased_id = 987654321
    (csv_dir := tmp_path / "delivery").mkdir()
    rows = [
        make_staff(1),
        make_staff(erased_id),
        make_staff(f"0{erased_id}", gender="X"),
        make_staff(erased_id + 1),
        make_staff("E1"),
    ]
    (csv_dir / "good.csv").write_text("\n".join(["header", *map(csv_line, rows)]))
    (csv_dir / "bad.csv").write_text(f"header\n{erased_id},cut off\n")
    store = refresh_from_csv(spark, str(csv_dir), str(tmp_path / "dw")).release.store
    roles_dir = str(tmp_path / "roles")
    changes_df = make_changes_df(
        spark,
        [
            make_upsert(1, 1, erased_id, gender="X"),
            make_upsert(2, 2, erased_id, first_name="Zoe"),
            make_upsert(3, 2, 5),
        ],
    )
    update_warehouse(store, changes_df, batches=1)
    publish_views(Catalog(spark), roles_dir)
    retained_rows = (
        spark.table(views.DIRECTOR.name).filter(f"emp_id != {erased_id}").collect()
    )

    requested_ids = [f" +{erased_id}", str(erased_id), "E1", "404", None]
    requests_df = table(
        spark,
        ERASURE_REQUESTS,
        [
            {"requested_at": datetime(2024, 7, 1), "emp_id": emp_id}
            for emp_id in requested_ids
        ],
    )
    release = erase_employees(store, roles_dir, requests_df)
    assert (
        str(erased_id) not in (text := read_parquet_as_text(tmp_path))
        and "Zoe" not in text
        and "E1" in text
    )
    assert_same_rows(
        spark.read.parquet(f"{roles_dir}/diretor/security/vw_diretor"), retained_rows
    )
    assert (
        spark.read.parquet(f"{roles_dir}/rh/datamart/vw_salario_por_estado")
        .first()
        .qtd_funcionarios
        == 3
    )
    assert broken_constraints(release).isEmpty()
    assert (
        erase_employees(store, roles_dir, requests_df).number
        == update_warehouse(store, changes_df).number
        == release.number
    )


def test_erased_employee_is_excluded_from_all_loads_until_readmitted(spark, tmp_path):
    erased_id = 987654321
    warehouse_dir = tmp_path / "dw"
    store = refresh_warehouse(
        make_staged_df(spark, [make_staff(1), make_staff(erased_id)]),
        str(warehouse_dir),
    ).store
    requests_df = table(
        spark, ERASURE_REQUESTS, [{"emp_id": str(erased_id)}, {"emp_id": None}]
    )
    erase_employees(store, str(tmp_path / "roles"), requests_df)

    def get_active_emp_ids() -> set[int]:
        return {row.emp_id for row in star.live_facts(store.current()).collect()}

    changes = [
        make_upsert(1, 1, f"0{erased_id}"),
        make_upsert(2, 2, erased_id, gender="X"),
        make_upsert(3, 2, 2),
    ]
    update_warehouse(store, make_changes_df(spark, changes), batches=1)
    assert get_active_emp_ids() == {1, 2} and str(
        erased_id
    ) not in read_parquet_as_text(warehouse_dir)

    release = refresh_warehouse(
        make_staged_df(spark, [make_staff(3), make_staff(erased_id), make_staff(None)]),
        str(warehouse_dir),
    )
    assert get_active_emp_ids() == {3} and str(erased_id) not in read_parquet_as_text(
        warehouse_dir
    )
    assert release.read(model.STAGING).count() == 2

    (csv_dir := tmp_path / "delivery").mkdir()
    (csv_dir / "good.csv").write_text(
        "\n".join(["header", csv_line(make_staff(4)), csv_line(make_staff(erased_id))])
    )
    (csv_dir / "bad.csv").write_text(f"header\n{erased_id},cut off\n")
    refresh_from_csv(spark, str(csv_dir), str(warehouse_dir))
    assert get_active_emp_ids() == {4} and str(erased_id) not in read_parquet_as_text(
        warehouse_dir
    )

    readmit_employees(store, requests_df)
    update_warehouse(
        store, make_changes_df(spark, [make_upsert(4, 3, erased_id)]), batches=1
    )
    assert get_active_emp_ids() == {4, erased_id}
