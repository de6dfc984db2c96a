"""Test CSV record parsing and file ingestion. All data, including the malformed records, is synthetic."""

from itertools import product
from pathlib import Path
from random import Random

import pytest

from staffhouse.plans.csv_loads import (
    FILE_FACTS,
    load_valid_files,
    build_marts_from_csv,
    refresh_from_csv,
)
from staffhouse.sources.csv_files import read_csv_folder
from staffhouse.sources.csv_records import (
    malformed_records,
    parse_records,
    select_staging_records,
)
from staffhouse.sources.tables import CSV_RECORDS, STAGING_COLUMNS
from staffhouse.warehouse.model import REFUSED_FILES
from tests.comparison import assert_same_rows
from tests.records import csv_line, make_csv_records, make_staff, table

VALID_LINE = csv_line(make_staff(password=None))
TRUNCATED_LINE = VALID_LINE + '"cut off'


def parse_lines(spark, lines):
    return parse_records(table(spark, CSV_RECORDS, make_csv_records({"a.csv": lines})))


def write_files(
    directory: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(directory)


def file_names(df) -> set[str]:
    return {row.file_name for row in df.collect()}


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    raw_to_parsed = {
        "": None,
        '""': "",
        '""""': '"',
        '"x ""y"" z"': 'x "y" z',
        '"a,\r\nb"': "a,\r\nb",
        " a\\ ": " a\\ ",
    }
    staged_df = select_staging_records(
        parse_lines(spark, [VALID_LINE + field for field in raw_to_parsed])
    )
    assert_same_rows(
        staged_df.select("record_no", "password"),
        list(enumerate(raw_to_parsed.values(), 2)),
    )


def test_invalid_quoting_or_field_count_is_malformed(spark):
    suffixes = [",", '"', 'a"b', '"a"b', ' "a"', '"a" ', "a\r", "a\n", '"a"\n']
    lines = ["", VALID_LINE[:-1], *(VALID_LINE + suffix for suffix in suffixes)]
    assert_same_rows(
        malformed_records(parse_lines(spark, lines)).drop("file_name"),
        list(enumerate(lines, 2)),
    )


def test_short_suffixes_parse_only_when_validly_encoded(spark):
    """Check that the last two fields parse if and only if they are a valid CSV encoding of a pair of values."""

    def generate_strings(max_length: int) -> list[str]:
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in product('a,"\n', repeat=length)
        ]

    raw_to_parsed = {"a" * length: "a" * length or None for length in range(7)}
    raw_to_parsed |= {
        '"' + value.replace('"', '""') + '"': value for value in generate_strings(4)
    }
    valid_pairs = {
        f"{left},{right}": (raw_to_parsed[left], raw_to_parsed[right])
        for left, right in product(raw_to_parsed, repeat=2)
    }
    suffixes = generate_strings(7)
    staged_df = select_staging_records(
        parse_lines(spark, [VALID_LINE[:-1] + suffix for suffix in suffixes])
    )
    expected = [
        (record_no, *valid_pairs[suffix])
        for record_no, suffix in enumerate(suffixes, 2)
        if suffix in valid_pairs
    ]
    assert_same_rows(staged_df.select("record_no", "user_name", "password"), expected)


def test_long_field_is_not_truncated(spark):
    text = 'x,"\n' * 200_000
    assert (
        select_staging_records(
            parse_lines(spark, [csv_line(make_staff(password=text))])
        )
        .first()
        .password
        == text
    )


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_files_round_trip_when_splits_end_inside_quotes(
    spark, tmp_path, configure, line_ending
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    rng = Random(5)
    fragments = ["\n", "\n\n", "\r\n", '"', ",", "é", f"\n{VALID_LINE}\n", "x" * 900]
    rows_by_file = {
        f"office {file_index}.csv": [
            make_staff(
                emp_id,
                phone="".join(rng.choices(fragments, k=emp_id % 4)),
                password=rng.choice([None, *fragments]),
            )
            for emp_id in range(row_count)
        ]
        for file_index, row_count in enumerate([40, 1, 0, 7])
    }
    lines_by_file = {
        name: ["any header", *map(csv_line, rows)]
        for name, rows in rows_by_file.items()
    }
    records = parse_records(
        read_csv_folder(
            spark, write_files(tmp_path, lines_by_file, line_ending)
        ).records
    )
    actual = (
        records.orderBy("file_name", "record_no").select(*STAGING_COLUMNS).collect()
    )
    assert [row.asDict() for row in actual] == [
        row for rows in rows_by_file.values() for row in rows
    ]


def test_unbalanced_quotes_flag_file_and_header_content_is_ignored(spark, tmp_path):
    files = {
        "cut once": ["header", VALID_LINE, TRUNCATED_LINE, VALID_LINE],
        "cut twice": ["header", TRUNCATED_LINE, VALID_LINE, TRUNCATED_LINE, VALID_LINE],
        "cut header and record": ['"header', VALID_LINE, TRUNCATED_LINE],
        "blank line": ["header", VALID_LINE, ""],
        "cut header": ['"header', VALID_LINE, VALID_LINE + '"two\nlines"'],
        "header of two lines": ['"emp\nid"' + ",name" * 36, VALID_LINE],
        "header that would swallow records": [
            '"emp_id,name',
            VALID_LINE,
            VALID_LINE,
            VALID_LINE,
            VALID_LINE + '"',
            VALID_LINE,
            VALID_LINE,
        ],
        "header that would swallow one and be whole": [
            '"emp',
            VALID_LINE,
            'id"' + ",name" * 36,
        ],
        "empty": [],
    }
    records = parse_records(
        read_csv_folder(spark, write_files(tmp_path, files)).records
    )
    assert file_names(malformed_records(records)) == files.keys() - {
        "cut header",
        "header of two lines",
        "empty",
    }
    assert select_staging_records(records).count() == 15


def test_refresh_reports_every_file_and_rejected_load_leaves_warehouse_unchanged(
    spark, tmp_path, store
):
    edge_case_record = make_staff(2, phone='"a""\r\n😀,', password="")
    write_files(
        tmp_path / "first",
        {"_b.csv": ["header", VALID_LINE], "a+b 100%.csv": ["header"], "_SUCCESS": []},
    )
    crlf_files = {
        ".c.csv": ["header", csv_line(edge_case_record)],
        "mixed.csv": ["header", f"{VALID_LINE}\n{VALID_LINE}"],
    }
    write_files(tmp_path / "first" / "below", crlf_files, "\r\n")
    first_result = refresh_from_csv(spark, str(tmp_path / "first"), store.root)
    char_counts = [
        sum(len(value or "") for value in row.values())
        for row in (make_staff(password=None), edge_case_record)
    ]
    assert_same_rows(
        first_result.files.select(
            "file_name", "line_ending", "accepted", "staged", "characters"
        ),
        [
            ("_b.csv", "LF", True, 1, char_counts[0]),
            ("a+b 100%.csv", "LF", True, 0, 0),
            ("_SUCCESS", None, False, 0, 0),
            ("below/.c.csv", "CRLF", True, 1, char_counts[1]),
            ("below/mixed.csv", "CRLF", False, 0, 0),
        ],
    )
    invalid_source = write_files(
        tmp_path / "second", {"bad.csv": ["header", TRUNCATED_LINE], "_SUCCESS": []}
    )
    second_result = refresh_from_csv(spark, invalid_source, store.root)
    assert (
        not second_result.accepted
        and store.current().number == first_result.release.number
    )
    assert_same_rows(spark.table("dw.fato_rh").select("emp_id"), [(1,), (2,)])


def test_build_marts_from_csv_rejects_malformed_files_and_is_idempotent(
    spark, tmp_path, store
):
    files = {
        "good.csv": ["header", VALID_LINE, csv_line(make_staff(2, salary=60001))],
        "bad.csv": ["header", VALID_LINE, TRUNCATED_LINE],
    }
    source = write_files(tmp_path / "delivery", files)
    for _ in range(2):
        marts = build_marts_from_csv(spark, source, store.root)
    assert_same_rows(
        marts,
        [
            ("vw_salario_por_estado", "IL", "Midwest", 2, 55000.5),
            ("vw_admissoes_por_ano", "2015", "1", 2, 55000.5),
            ("vw_faixa_genero", "40k a 70k", "Feminino", 2, 55000.5),
        ],
    )
    assert file_names(store.current().read(REFUSED_FILES)) == {"bad.csv"}


def test_file_is_loaded_once_and_only_after_passing_validation(spark, store):
    def load_and_get_emp_ids(files):
        load_valid_files(table(spark, CSV_RECORDS, make_csv_records(files)), store)
        return sorted(row.emp_id for row in store.current().read(FILE_FACTS).collect())

    second_line = csv_line(make_staff(2))
    assert load_and_get_emp_ids(
        {
            "a.csv": [VALID_LINE],
            "b.csv": [second_line, csv_line(make_staff(3, weight_in_kgs="heavy"))],
        }
    ) == [1]
    assert load_and_get_emp_ids(
        {
            "a.csv": [VALID_LINE],
            "b.csv": [second_line, csv_line(make_staff(3, region="South"))],
        }
    ) == [1]
    assert load_and_get_emp_ids(
        {
            "a.csv": [VALID_LINE],
            "b.csv": [second_line, csv_line(make_staff(3, gender="X"))],
        }
    ) == [1, 2]
