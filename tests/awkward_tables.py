"""Small input tables with many edge cases. All data, including the corrupted text, is synthetic."""

from decimal import Decimal
from pathlib import Path
from random import Random

from staffhouse.sources import tables
from tests.records import (
    FEED_START,
    csv_line,
    make_csv_records,
    delete,
    append_input_file,
    make_request,
    make_staff,
    make_upsert,
)

_TYPICAL_VALUES = {
    "name_prefix": ["Mr.", "Ms.", "Dr."],
    "first_name": [
        "Ana",
        "Anna",
        "ana",
        "Ann",
        "Bia",
        "Zoë",
        "Zoë",
        "Zoe",
        "Аня",
        "A😀a",
        "Aa",
    ],
    "last_name": ["Silva", "Silvá", "Sliva", "Silv", "da Silva"],
    "gender": ["M", "F", "M", "F", " f ", "U"],
    "date_of_birth": ["1/1/1900", "01/01/1900", "2/29/1988", "6/30/1994"],
    "date_of_joining": [
        "3/7/2015",
        " 03/07/2015 ",
        "12/31/2016",
        "1/1/2018",
        "8/5/2019",
        "7/1/2024",
        "6/30/2020",
    ],
    "age_in_yrs": [
        "25",
        "26",
        "29",
        "31",
        "31.01",
        "35.00",
        "44.995",
        "56",
        "200",
        "0",
    ],
    "age_in_company": ["0", "2.5", "3", "5.00", "5.01", "9.999", "10", "-0.5"],
    "weight_in_kgs": ["60", "70.005"],
    "last_hike_percent": ["9%", "21%", "0", "-2.345%", " 7 % ", "%1%2"],
    "city": ["Springfield"] * 4
    + [
        "springfield",
        "Springfeld",
        "Springfiéld",
        " Salem ",
        "Salem\t",
        "S",
        "😀",
        "￮",
    ],
    "state": ["IL"] * 3 + [" il ", "MA", "ór"],
    "region": ["Midwest"] * 4 + [" Midwest ", "midwest"],
    "quarter_of_joining": ["Q3", "q1 ", ""],
    "month_of_joining": ["08", "3", "0", " "],
    "short_dow": ["Mon", "SAT", None],
    "fathers_name": ["Rui Silva", 'Rui "Sr" Silva', "Ivo, Jr."],
    "mothers_name": ["Eva Silva", "Lia\nSilva"],
    "mothers_maiden_name": ["Costa", "back\\slash\\", 'a\n\n"b",\r\nc'],
}
_NUMBERS = [
    "NaN",
    "1e2",
    "1,5",
    ".",
    "+",
    "30.",
    ".5",
    "-0",
    "+030",
    "30\t",
    "30\n",
    "٣٠",
    "999.994",
    "999.995",
    "-1",
]
_DATES = [
    "2/29/1991",
    "13/1/2000",
    "0/1/2000",
    "1/1/0000",
    "3/7/15",
    "2015-03-07",
    "3/7/2015\n",
    "3/ 7/2015",
]
_EDGE_CASE_VALUES = {
    "gender": ["X", "Male", "\t"],
    "date_of_birth": [*_DATES, "1/1/0001", "10/10/1582", "12/31/9999"],
    "date_of_joining": [*_DATES, "1/1/1985"],
    "age_in_yrs": [
        *_NUMBERS,
        "25.004",
        "25.5",
        "200.01",
        "25." + "0" * 17 + "1",
        "30." + "0" * 19,
    ],
    "age_in_company": _NUMBERS,
    "weight_in_kgs": [*_NUMBERS, "-999.995", "0" * 50 + "1"],
    "last_hike_percent": [*_NUMBERS, "%", " %", "1000%"],
    "salary": [
        *_NUMBERS,
        "40000.50",
        "9999999",
        "10000000",
        "9999999999.994",
        "9999999999.995",
        "0",
        "2500000",
    ],
}
_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "E7",
    "7.0",
    "007",
    "+7",
    " 7 ",
    "7\t",
    "-7",
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
]
_BANDS = [
    ("pay", "salario", None, "40000"),
    ("pay", "salario", "40000", "50000.01"),
    ("pay", "salario", "40000", "50000.01"),
    ("pay", "salario", "90000", "60000"),
    ("pay", "salario", "150001", None),
    ("pay", "idade_anos", "25", "25"),
    ("Pay", "salario", None, None),
    ("service", "tempo_empresa_anos", "-1", "2.5"),
    ("service", "tempo_empresa_anos", None, None),
    ("reversed", "idade_anos", "50", "20"),
    ("other", "peso_kg", None, None),
    ("other", "Salario", "0", "9999999999.99"),
]


def _random_emp_id(rng: Random) -> object:
    return rng.choices(
        [0, rng.choice(_EDGE_CASE_IDS), rng.randrange(1, 260)], [25, 10, 65]
    )[0]


def _fields(rng: Random) -> dict:
    fields = {column: rng.choice(values) for column, values in _TYPICAL_VALUES.items()}
    fields["salary"] = rng.choice(
        ["40000", "40001", "50000.005", "150001", f"{rng.uniform(2e4, 12e4):.3f}"]
    )
    fields["ssn"] = rng.choice(
        ["000-00-0000", "--", f"9-{rng.randrange(300)}", f" 9{rng.randrange(300)}"]
    )
    fields["email"] = rng.choice(
        ["none@example.com", f" U{rng.randrange(900)}@Example.com", "91"]
    )
    for column in fields:
        if rng.random() < 0.06:
            fields[column] = rng.choice(
                [None, "", " ", *_EDGE_CASE_VALUES.get(column, [])]
            )
    return fields


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_changes(rng: Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(-50, 1000), 300):
        change_args = (
            change_id,
            rng.choice([0, 30.99999, 31, 123, 125.1, rng.uniform(0, 60)]),
            _random_emp_id(rng),
        )
        late_days = rng.choice([0, 0, 1, 1.00001, 29])
        location_update = rng.choice([{}, {}, {}, {"state": "TX"}, {"city": "Austin"}])
        change = make_upsert(*change_args, late_days, **_fields(rng) | location_update)
        changes.append(
            rng.choices(
                [change, delete(*change_args, late_days), change | {"is_delete": True}],
                [8, 2, 1],
            )[0]
        )
    return changes


def _generate_requests(rng: Random) -> list[dict]:
    roles = ["rh", "diretor", "funcionario", " RH ", "rh\t", "admin", None]
    object_names = [
        "security.vw_rh",
        "security.vw_diretor",
        " Datamart.vw_fato_rh",
        "datamart.vw_bonus",
        "dw.fato_rh",
        None,
    ]
    rows = []
    for request_id in range(700):
        day = rng.choice([0, 30, 31, 61, 125])
        minute = day * 1440 + rng.choice(
            [0, 5, 10, 40, 70, 100.001, 360, 365, 390, rng.uniform(0, 600)]
        )
        login = rng.choice([_random_emp_id(rng), rng.randrange(8)])
        rows.append(
            make_request(
                request_id, minute, login, rng.choice(roles), rng.choice(object_names)
            )
        )
    return rows


def _generate_csv_files(rng: Random) -> dict[str, list[str]]:
    def generate_lines(count: int, quote_all: bool = False) -> list[str]:
        return [
            csv_line(make_staff(_random_emp_id(rng), **_fields(rng)), quote_all)
            for _ in range(count)
        ]

    valid_line = csv_line(make_staff())
    truncated_line = valid_line.rpartition(",")[0] + ',"cut off'
    return {
        "untidy.csv": generate_lines(60),
        "quoted, in ü.csv": generate_lines(30, quote_all=True),
        "clean.csv": [
            valid_line,
            valid_line,
            csv_line(make_staff(2, gender="X")),
            csv_line(make_staff(3, password='"\n,' * 5000)),
        ],
        "disputed.csv": [
            valid_line,
            csv_line(make_staff(2, region=None)),
            csv_line(make_staff(3, city="", region="South")),
        ],
        "header_only.csv": [],
        "header_twice.csv": [",".join(tables.STAGING_COLUMNS), valid_line],
        "wrong_width.csv": [
            valid_line,
            "",
            valid_line + ",",
            valid_line.rpartition(",")[0],
        ],
        "stray_quotes.csv": [
            truncated_line,
            valid_line,
            truncated_line,
            valid_line + '"',
            ' "1"' + valid_line[1:],
            '"1"x' + valid_line[1:],
        ],
        "carriage_return.csv": [valid_line + "\r"],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write each input table as three files."""
    rng = Random(seed)
    bands = [
        {
            "band_id": band_id,
            "scheme_name": scheme,
            "measure_name": measure,
            "faixa": f"Nível {band_id}",
            "valor_min": low and Decimal(low),
            "valor_max": high and Decimal(high),
        }
        for band_id, (scheme, measure, low, high) in enumerate(_BANDS)
    ]
    zero_salary_rows = [
        make_staff(emp_id, state="ZZ", salary=0, gender=gender, region=None)
        for emp_id, gender in enumerate("MF", 900)
    ]
    rows_by_table = {
        tables.EXTRACT: _add_duplicates(
            rng,
            [make_staff(_random_emp_id(rng), **_fields(rng)) for _ in range(600)]
            + zero_salary_rows,
        ),
        tables.CSV_RECORDS: make_csv_records(_generate_csv_files(rng)),
        tables.CHANGES: _add_duplicates(rng, _generate_changes(rng)),
        tables.ACCESS_REQUESTS: _add_duplicates(rng, _generate_requests(rng)),
        tables.BAND_RULES: bands,
    }
    previous_only_rows = [
        make_staff(rng.randrange(200, 320), **_fields(rng)) for _ in range(100)
    ]
    rows_by_table[tables.PREVIOUS_EXTRACT] = (
        rows_by_table[tables.EXTRACT][:450] + previous_only_rows
    )
    erasure_requests = [
        {"erasure_id": i, "requested_at": FEED_START, **make_staff(_random_emp_id(rng))}
        for i in range(60)
    ]
    rows_by_table[tables.ERASURE_REQUESTS] = erasure_requests
    for table_name, rows in rows_by_table.items():
        for part in range(3):
            append_input_file(output_dir, table_name, rows[part::3])
