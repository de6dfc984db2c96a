"""Test a full refresh of a handwritten extract against manually calculated results."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from staffhouse.plans.loads import load_dimensions
from staffhouse.plans.publishing import publish_roles, publish_views
from staffhouse.plans.refresh import (
    IntegrityError,
    RefreshOptions,
    RefreshCancelled,
    layer_counts,
    publish_warehouse,
    refresh_warehouse,
)
from staffhouse.plans.serving import mart_salary_by_state, preview_views, view_hr
from staffhouse.sources.catalog import Catalog
from staffhouse.sources.filesystem import LeftoverFiles
from staffhouse.warehouse import model, star, views
from staffhouse.warehouse.access import AccessDenied, read_as
from tests.comparison import assert_same_rows
from tests.records import make_staff, make_staged_df, make_typed_df

EXTRACT = [
    make_staff(1),
    make_staff(2, state=" il ", gender=" m ", email=" BO@Example.COM "),
    make_staff(3, state="MA", region="Northeast"),
    make_staff(4, gender=None),
    make_staff(5, gender=" "),
    make_staff(6, gender="X"),
    make_staff(7, age_in_yrs="25.00", salary="40000"),
    make_staff(8, age_in_yrs="26", salary="40001"),
    make_staff(9, age_in_yrs="25.50"),
    make_staff(10, age_in_yrs="25.004"),
    make_staff(11, age_in_yrs=None),
    make_staff(12, salary="40000.50"),
    make_staff(13, salary="10000000", region="South"),
    make_staff(14, salary="n/a"),
    make_staff(None),
    make_staff(16, first_name="Zoe", last_name="Alves", last_hike_percent="9%"),
    make_staff(
        "016",
        first_name="Bia",
        last_name="Souza",
        last_hike_percent="21%",
        salary="160000",
    ),
    make_staff(18, last_name=None, ssn=None, weight_in_kgs="", last_hike_percent=""),
    make_staff(19, city=" ", state="TX"),
    make_staff(20, city="springfield", region=None),
    make_staff(21, date_of_joining="07/01/2016", date_of_birth="2/29/1988"),
    make_staff(22, date_of_joining="6/30/2016", date_of_birth=None),
    make_staff(23, state=None),
]
FIXED_COUNTS = {
    "dim_pais": 1,
    "dim_genero": 3,
    "dim_faixa_etaria": 6,
    "dim_faixa_salarial": 5,
}
COUNTS = {
    "staging": 23,
    "fato": 12,
    "dim_funcionario": 21,
    "dim_localizacao": 3,
    "dim_estado": 3,
    "dim_tempo": 5,
}
MARTS = [
    f"datamart.vw_{name}"
    for name in ("fato_rh", "salario_por_estado", "admissoes_por_ano", "faixa_genero")
]
READABLE_VIEWS_BY_ROLE = {
    "funcionario": {"security.vw_funcionario"},
    "rh": {"security.vw_rh", *MARTS},
    "diretor": {"security.vw_diretor", *MARTS},
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return refresh_warehouse(
        make_staged_df(spark, EXTRACT),
        str(tmp_path_factory.mktemp("dw") / "HR's warehouse"),
    )


@pytest.fixture
def release(loaded):
    return star.register_all_in_catalog(loaded)


@pytest.fixture
def written(release, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def test_layer_counts(release):
    assert dict(layer_counts(release).collect()) == COUNTS | FIXED_COUNTS


def test_catalog_tables_match_declared_schemas(spark, release):
    for table in model.TABLES:
        assert spark.table(table.name).dtypes == list(table.columns.items())


def test_reports_rejected_rows_and_data_quality_issues(release):
    reasons = Counter(row.reason for row in release.read(model.REJECTED_ROWS).collect())
    assert reasons == dict(
        missing_required=3,
        no_age_band=3,
        no_salary_band=2,
        no_gender=1,
        no_location=1,
        no_state=1,
    )
    assert_same_rows(release.read(model.UNREADABLE_VALUES), [("salary", 1)])
    region_conflicts_df = release.read(model.DISPUTED_REGIONS).select(
        "city", "state", "regions"
    )
    assert_same_rows(region_conflicts_df, [("Springfield", "IL", 2)])


def test_summary_marts(spark, release):
    assert_same_rows(
        spark.sql("SELECT * FROM datamart.vw_salario_por_estado"),
        [
            ("IL", "Midwest", 10, Decimal("59000.10"), 40000, 160000, 590001),
            ("IL", None, 1, 50000, 50000, 50000, 50000),
            ("MA", "Northeast", 1, 50000, 50000, 50000, 50000),
        ],
    )
    hires_df = spark.table("datamart.vw_admissoes_por_ano")
    assert_same_rows(
        hires_df, [(2015, 1, 11, Decimal("58181.91")), (2016, 3, 1, 50000)]
    )
    assert_same_rows(
        spark.table("datamart.vw_faixa_genero").drop("salario_medio"),
        [
            ("40k a 70k", "Feminino", 7),
            ("40k a 70k", "Masculino", 1),
            ("40k a 70k", "Não informado", 2),
            ("Até 40k", "Feminino", 1),
            ("Acima de 150k", "Feminino", 1),
        ],
    )


def test_duplicate_employee_ids_share_merged_name_but_keep_own_measures(spark, release):
    df = (
        spark.table("security.vw_diretor")
        .filter("emp_id = 16")
        .select("nome_completo", "percentual_ultimo_aumento")
    )
    assert_same_rows(df, [("Bia Alves", 9), ("Bia Alves", 21)])


@pytest.mark.parametrize("role", [*READABLE_VIEWS_BY_ROLE, "admin"])
def test_role_can_read_only_granted_views(spark, release, role):
    for name in [*(view.name for view in views.VIEWS), *release.names()]:
        if name in READABLE_VIEWS_BY_ROLE.get(role, ()):
            assert read_as(spark, role, name).columns
        else:
            with pytest.raises(AccessDenied):
                read_as(spark, role, name)


def test_previews_contain_distinct_source_rows(spark, release):
    previews_df = preview_views(Catalog(spark))
    source_rows = set(
        spark.table(views.FLAT.name).select(*previews_df.columns[2:]).collect()
    )
    rows = previews_df.collect()
    for view, size in [
        (views.FLAT, 10),
        (views.DIRECTORY, 5),
        (views.HR, 5),
        (views.DIRECTOR, 5),
    ]:
        view_rows = [row for row in rows if row.view_name == view.name]
        assert sorted(row.line_no for row in view_rows) == list(range(1, size + 1))
        assert len({row[2:] for row in view_rows} & source_rows) == size


def test_role_folders_contain_only_granted_views_with_consistent_keys(
    spark, release, tmp_path
):
    publish_roles(Catalog(spark), str(tmp_path))
    directory_df = spark.table(views.DIRECTORY.name).drop("data_admissao")
    for role, names in READABLE_VIEWS_BY_ROLE.items():
        folder = tmp_path / role
        assert {
            ".".join(file.relative_to(folder).parts[:2])
            for file in folder.rglob("*.parquet")
        } == names
        role_view_df = spark.read.parquet(f"{folder}/security/vw_{role}")
        assert_same_rows(role_view_df.select(*directory_df.columns), directory_df)
        assert ("900-00-0001" in str(role_view_df.collect())) == (role == "diretor")


def test_publish_joins_employee_dimension_twice_and_outputs_match_views(
    spark, written, tmp_path
):
    publish_views(Catalog(spark), str(tmp_path))
    assert sum(model.EMPLOYEE.short_name in str(df.inputFiles()) for df in written) == 2
    for role, names in READABLE_VIEWS_BY_ROLE.items():
        for name in names:
            published_df = spark.read.parquet(
                f"{tmp_path}/{role}/{name.replace('.', '/')}"
            )
            assert published_df.dtypes == spark.table(name).dtypes
            assert_same_rows(published_df, spark.table(name))


def test_assigns_employee_surrogate_keys_without_writing_attributes_twice(
    spark, release, written, store
):
    load_dimensions(draft := store.draft(), make_typed_df(spark, EXTRACT))
    assert sum("email" in df.columns for df in written) == 1
    employees_df = draft.read(model.EMPLOYEE.name)
    assert [
        row.funcionario_id for row in employees_df.orderBy("emp_id").collect()
    ] == list(range(1, 22))
    assert_same_rows(employees_df, release.read(model.EMPLOYEE.name))


def test_republish_overwrites_and_denied_publish_writes_nothing(
    spark, release, tmp_path
):
    for role, names in [
        ("admin", MARTS),
        ("admin", []),
        ("rh", ["security.vw_rh", "security.vw_diretor"]),
    ]:
        with pytest.raises(AccessDenied):
            publish_views(Catalog(spark), str(tmp_path), {role: names})
    assert not list(tmp_path.iterdir())
    publish_views(
        Catalog(spark), str(tmp_path), {"rh": sorted(READABLE_VIEWS_BY_ROLE["rh"])}
    )
    publish_views(Catalog(spark), str(tmp_path), {"rh": ["security.vw_rh"]})
    assert {file.parent for file in tmp_path.rglob("*") if file.is_file()} == {
        tmp_path / "rh/security/vw_rh"
    }
    assert spark.read.parquet(f"{tmp_path}/rh/security/vw_rh").count() == 12


def test_publish_refuses_to_overwrite_unmanaged_files(spark, release, tmp_path):
    (tmp_path / "rh/security/vw_rh").mkdir(parents=True)
    (unmanaged_file := tmp_path / "rh/security/vw_rh/notes.txt").touch()
    with pytest.raises(LeftoverFiles, match="vw_rh"):
        publish_views(Catalog(spark), str(tmp_path))
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [unmanaged_file]


def test_scratch_jobs_do_not_replace_existing_catalog_views(
    spark, release, sample_tables
):
    assert (
        mart_salary_by_state(spark, sample_tables).count() > 3
        and view_hr(spark, sample_tables).count() > 12
    )
    assert [
        spark.table(name).count()
        for name in (views.SALARY_BY_STATE.name, views.HR.name)
    ] == [3, 12]


def test_catalog_switches_releases_atomically(spark, loaded, store, monkeypatch):
    new_release = refresh_warehouse(make_staged_df(spark, [make_staff(99)]), store.root)
    star.register_all_in_catalog(loaded)
    names = [views.HR.name, views.DIRECTOR.name, model.FACT.name, model.EMPLOYEE.name]
    seen = set()
    execute = spark.sql

    def record_counts_and_execute(statement, **kwargs):
        if "VIEW" in statement:
            seen.add(tuple(spark.table(name).count() for name in names))
        return execute(statement, **kwargs)

    monkeypatch.setattr(spark, "sql", record_counts_and_execute)
    star.register_all_in_catalog(new_release)
    assert (
        seen == {(12, 12, 12, 21)}
        and [spark.table(name).count() for name in names] == [1] * 4
    )


def test_catalog_query_scans_one_table_with_column_pruning_and_predicate_pushdown(
    spark, release, capsys
):
    spark.sql("SELECT salario FROM dw.fato_rh WHERE emp_id = 7").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("ReadSchema") == 1
        and "struct<emp_id:bigint,salario:decimal(12,2)>" in plan
    )
    assert "EqualTo(emp_id,7)" in plan


def test_refresh_reads_source_twice(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = make_staged_df(spark, EXTRACT)
    refresh_warehouse(source_df.mapInArrow(count_rows, source_df.schema), store.root)
    assert rows_read.value == 2 * len(EXTRACT)


@pytest.mark.parametrize(
    "table, damage, rule",
    [
        (
            model.FACT,
            lambda df: df.withColumn("salario", F.expr("nullif(salario, 160000)")),
            "not_null",
        ),
        (model.LOCATION, lambda df: df.filter("localizacao_id > 1"), "foreign_key"),
        (
            model.EMPLOYEE,
            lambda df: df.withColumn("emp_id", F.expr("greatest(emp_id, 2)")),
            "unique",
        ),
    ],
)
def test_constraint_violations_block_publish(loaded, table, damage, rule):
    draft = loaded.store.draft()
    draft.replace(table.name, damage(draft.read(table.name)))
    with pytest.raises(IntegrityError, match=rule):
        publish_warehouse(draft)
    assert loaded.store.current().number == loaded.number


def test_strict_refresh_fails_on_data_quality_issues(loaded):
    with pytest.raises(IntegrityError, match="unreadable_values.*disputed_regions"):
        publish_warehouse(loaded.store.draft(), RefreshOptions(strict=True))
    assert loaded.store.current().number == loaded.number


def test_cancelled_refresh_publishes_nothing_and_rerun_assigns_same_keys(
    spark, loaded, store, as_on_a_cluster
):
    refresh_warehouse(
        make_staged_df(spark, [make_staff(99)]),
        store.root,
        RefreshOptions(language="pt", strict=True),
    )
    shuffled_df = make_staged_df(spark, reversed(EXTRACT)).repartition(5)

    def cancel_before_publish(step):
        if step == "publish":
            raise RefreshCancelled

    with pytest.raises(RefreshCancelled):
        refresh_warehouse(
            shuffled_df, store.root, RefreshOptions(before_step=cancel_before_publish)
        )
    assert_same_rows(
        spark.table(views.FLAT.name).select("cod_funcionario", "mes_admissao"),
        [(99, "Março")],
    )

    rerun_release = refresh_warehouse(shuffled_df, store.root)
    assert spark.table(model.STAGING).count() == len(EXTRACT)
    for table in model.TABLES:
        assert_same_rows(rerun_release.read(table.name), loaded.read(table.name))
