"""Warehouse table definitions and the members of the four static dimensions.

Location is snowflaked into state and country, the calendar is a role-playing dimension (hire and birth dates), and
`emp_id` is a degenerate dimension on the fact table. Names are in Portuguese to match the downstream dashboards.
"""

from staffhouse.functions.bands import Band
from staffhouse.functions.money import AMOUNT_TYPE
from staffhouse.operators.constraints import Table

STAGING = "repositorio.rh_raw"
REJECTED_ROWS = "repositorio.rejected_rows"
REJECTED_CHANGES = "repositorio.rejected_changes"
UNREADABLE_VALUES = "repositorio.unreadable_values"
DISPUTED_REGIONS = "repositorio.disputed_regions"
MALFORMED_RECORDS = "repositorio.malformed_records"
REFUSED_FILES = "repositorio.refused_files"
RETIRED_FACTS = "dw.retired_facts"
EMPLOYEE_UPDATES = "dw.employee_updates"

MEASURE = "decimal(5,2)"

# Static dimension members, in surrogate key order. Band bounds are integers while ages and salaries
# are decimals, so a value such as age 25.5 matches no band.
COUNTRY_NAME = "USA"
GENDERS = {"M": "Masculino", "F": "Feminino", "U": "Não informado"}
AGE_BANDS = (
    Band("Até 25 anos", 0, 25),
    Band("26 a 35 anos", 26, 35),
    Band("36 a 45 anos", 36, 45),
    Band("46 a 55 anos", 46, 55),
    Band("56 a 65 anos", 56, 65),
    Band("Acima de 65", 66, 200),
)
SALARY_BANDS = (
    Band("Até 40k", 0, 40000),
    Band("40k a 70k", 40001, 70000),
    Band("70k a 100k", 70001, 100000),
    Band("100k a 150k", 100001, 150000),
    Band("Acima de 150k", 150001, 9999999),
)
COUNTRY_ID = 1
GENDER_IDS = {code: gender_id for gender_id, code in enumerate(GENDERS, 1)}

COUNTRY = Table(
    "dw.dim_pais", {"pais_id": "bigint", "country": "string"}, unique=("country",)
)
STATE = Table(
    "dw.dim_estado",
    {"estado_id": "bigint", "state": "string", "pais_id": "bigint"},
    unique=("state", "pais_id"),
    parents={"pais_id": COUNTRY},
)
LOCATION = Table(
    "dw.dim_localizacao",
    {
        "localizacao_id": "bigint",
        "city": "string",
        "region": "string",
        "estado_id": "bigint",
    },
    unique=("city", "estado_id"),
    optional=("region",),
    parents={"estado_id": STATE},
)

PERSONAL_COLUMNS = ("name_prefix", "first_name", "last_name", "email", "ssn")
EMPLOYEE_ATTRIBUTES = (*PERSONAL_COLUMNS, "last_hike_percent")
EMPLOYEE = Table(
    "dw.dim_funcionario",
    {
        "funcionario_id": "bigint",
        "emp_id": "bigint",
        **dict.fromkeys(PERSONAL_COLUMNS, "string"),
        "last_hike_percent": MEASURE,
    },
    unique=("emp_id",),
    optional=EMPLOYEE_ATTRIBUTES,
)

GENDER = Table(
    "dw.dim_genero",
    {"genero_id": "bigint", "sigla": "string", "descricao": "string"},
    unique=("sigla",),
)
AGE_BAND = Table(
    "dw.dim_faixa_etaria",
    {
        "faixa_etaria_id": "bigint",
        "faixa": "string",
        "idade_min": "int",
        "idade_max": "int",
    },
    unique=("faixa",),
)
SALARY_BAND = Table(
    "dw.dim_faixa_salarial",
    {
        "faixa_salarial_id": "bigint",
        "faixa": "string",
        "salario_min": AMOUNT_TYPE,
        "salario_max": AMOUNT_TYPE,
    },
    unique=("faixa",),
)
CALENDAR = Table(
    "dw.dim_tempo",
    {
        "tempo_id": "bigint",
        "data_completa": "date",
        "ano": "int",
        "semestre": "int",
        "trimestre": "int",
        "mes": "int",
        "nome_mes": "string",
        "dia": "int",
        "dia_semana_num": "int",
        "nome_dia_semana": "string",
        "eh_fim_semana": "boolean",
    },
    unique=("data_completa",),
)

# The five fact measures, each mapped to its source column in typed staging and the type it is rounded to.
MEASURES = {
    "salario": ("salary", AMOUNT_TYPE),
    "peso_kg": ("weight_in_kgs", MEASURE),
    "idade_anos": ("age_in_yrs", MEASURE),
    "tempo_empresa_anos": ("age_in_company", MEASURE),
    "percentual_ultimo_aumento": ("last_hike_percent", MEASURE),
}
_FACT_PARENTS = {
    "funcionario_id": EMPLOYEE,
    "localizacao_id": LOCATION,
    "genero_id": GENDER,
    "faixa_etaria_id": AGE_BAND,
    "faixa_salarial_id": SALARY_BAND,
    "tempo_id_admissao": CALENDAR,
    "tempo_id_nascimento": CALENDAR,
}
FACT = Table(
    "dw.fato_rh",
    {
        "fato_id": "bigint",
        "emp_id": "bigint",
        **dict.fromkeys(_FACT_PARENTS, "bigint"),
        **{measure: data_type for measure, (_, data_type) in MEASURES.items()},
    },
    optional=tuple(measure for measure in MEASURES if measure != "salario"),
    parents=_FACT_PARENTS,
)

DIMENSIONS = (
    COUNTRY,
    STATE,
    LOCATION,
    EMPLOYEE,
    GENDER,
    AGE_BAND,
    SALARY_BAND,
    CALENDAR,
)
TABLES = (*DIMENSIONS, FACT)
COUNTED_LAYERS = {"staging": STAGING, "fato": FACT.name} | {
    table.short_name: table.name for table in DIMENSIONS
}
