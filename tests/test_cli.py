"""Test the CLI commands in typical workflow order."""

import pytest

from staffhouse.cli import main
from staffhouse.jobs import JOBS
from staffhouse.sources.tables import CHANGES
from tests.comparison import assert_same_rows
from tests.records import csv_line, delete, append_input_file, make_staff, make_upsert


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_prints_job_result(spark, sample_tables, capsys):
    main(["run", "top_payroll", sample_tables])
    assert "folha_total" in capsys.readouterr().out


def test_refresh_apply_changes_compact_publish_and_read(spark, tmp_path):
    source, warehouse, output = (
        str(tmp_path / name) for name in ("staff.csv", "warehouse", "output")
    )
    (tmp_path / "staff.csv").write_bytes(
        f"header\r\n{csv_line(make_staff(1))}\r\n{csv_line(make_staff(2))}".encode()
    )
    append_input_file(
        tmp_path,
        CHANGES,
        [delete(0, -1, 2), delete(1, 1, 1), make_upsert(2, 1, 3, salary=70000)],
    )
    main(["refresh", source, warehouse])
    main(
        [
            "apply-changes",
            str(tmp_path / f"{CHANGES}.parquet"),
            warehouse,
            "--since",
            "2024-07-01",
        ]
    )
    main(
        ["sql", warehouse, "SELECT emp_id FROM dw.fato_rh", "--output", f"{output}-ids"]
    )
    assert_same_rows(spark.read.parquet(f"{output}-ids"), [(2,), (3,)])
    main(["compact", warehouse])
    main(["check", warehouse, "--output", f"{output}-problems"])
    assert spark.read.parquet(f"{output}-problems").isEmpty()
    main(["superseded", warehouse, "--output", f"{output}-old"])
    assert (
        spark.read.parquet(f"{output}-old").filter("folder LIKE '%/fato_rh/%'").count()
        == 2
    )
    main(["publish", warehouse, str(tmp_path / "roles")])
    main(
        [
            "read",
            warehouse,
            "security.vw_diretor",
            "--role",
            "diretor",
            "--output",
            output,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output).select("emp_id", "salario"), [(2, 50000), (3, 70000)]
    )
    assert {role_dir.name for role_dir in (tmp_path / "roles").iterdir()} == {
        "funcionario",
        "rh",
        "diretor",
    }
    with pytest.raises(SystemExit, match="may not read"):
        main(["read", warehouse, "security.vw_diretor", "--role", "rh"])
