"""SQL definitions of the seven views over the star schema, queried by dashboards and end users.

`{fact}`, `{employee}`, `{location}` and so on are relation placeholders resolved by `warehouse.star`.
"""

from dataclasses import dataclass
from string import Formatter

from staffhouse.functions.money import TOTAL_TYPE, mean_sql
from staffhouse.functions.text import FULL_NAME, MASKED_SSN


@dataclass(frozen=True)
class View:
    """A named query. `count_column` names the column with each row's fact count, or is None for row-level views."""

    name: str
    sql: str
    count_column: str | None = None
    payroll_column: str | None = None

    @property
    def relations(self) -> set[str]:
        return {field for _, field, _, _ in Formatter().parse(self.sql) if field}


# Fields available to row-level views, grouped by the join that provides them. The employee dimension is as large as
# the fact table, so it is joined first, while rows are still narrow; `lane` is the salt for skewed employee IDs.
_FIELDS_BY_JOIN = {
    "{employee} employee USING (funcionario_id, lane)": {
        "nome_completo": FULL_NAME,
        "prefixo": "employee.name_prefix",
        "email": "employee.email",
        "ssn_completo": "employee.ssn",
        "ssn_mascarado": MASKED_SSN,
    },
    "{location} location USING (localizacao_id) JOIN {state} state USING (estado_id)": {
        "cidade": "location.city",
        "regiao": "location.region",
        "estado": "state.state",
    },
    "{country} country USING (pais_id)": {"pais": "country.country"},
    "{calendar} hired ON hired.tempo_id = tempo_id_admissao": {
        "data_admissao": "hired.data_completa",
        "ano_admissao": "hired.ano",
        "trimestre_admissao": "hired.trimestre",
        "mes_admissao": "hired.nome_mes",
    },
    "{calendar} born ON born.tempo_id = tempo_id_nascimento": {
        "data_nascimento": "born.data_completa",
        "ano_nascimento": "born.ano",
    },
    "{gender} gender USING (genero_id)": {"genero": "gender.descricao"},
    "{age_band} age_band USING (faixa_etaria_id)": {"faixa_etaria": "age_band.faixa"},
    "{salary_band} salary_band USING (faixa_salarial_id)": {
        "faixa_salarial": "salary_band.faixa"
    },
}
_RENAMED_FACT_FIELDS = {"cod_funcionario": "fact.emp_id", "idade": "fact.idade_anos"}


def _build_row_view(name: str, field_names: str) -> View:
    """Build a view of the whitespace-separated `field_names` with one row per fact, joining only needed dimensions."""
    fields = field_names.split()
    expressions = {field: f"fact.{field}" for field in fields} | _RENAMED_FACT_FIELDS
    from_clause = "{fact} fact"
    for join_clause, join_fields in _FIELDS_BY_JOIN.items():
        if join_fields.keys() & fields:
            expressions |= join_fields
            from_clause += f" JOIN {join_clause}"
    select_list = ", ".join(f"{expressions[field]} AS {field}" for field in fields)
    return View(
        name,
        f"SELECT {select_list} FROM {from_clause}",
        payroll_column="salario" if "salario" in fields else None,
    )


FLAT = _build_row_view(
    "datamart.vw_fato_rh",
    """fato_id cod_funcionario nome_completo prefixo genero faixa_etaria faixa_salarial cidade estado regiao pais
    data_admissao ano_admissao trimestre_admissao mes_admissao data_nascimento ano_nascimento
    salario peso_kg idade_anos tempo_empresa_anos percentual_ultimo_aumento""",
)
DIRECTORY = _build_row_view(
    "security.vw_funcionario",
    "fato_id nome_completo genero cidade estado data_admissao",
)
HR = _build_row_view(
    "security.vw_rh",
    "fato_id nome_completo genero idade email salario percentual_ultimo_aumento cidade estado ssn_mascarado",
)
DIRECTOR = _build_row_view(
    "security.vw_diretor",
    """fato_id emp_id nome_completo genero idade email ssn_completo salario percentual_ultimo_aumento
    data_admissao data_nascimento cidade estado pais""",
)


def _payroll_by_keys_sql(keys: str) -> str:
    """Build a subquery that pre-aggregates facts by `keys`, so a skewed key (the head office) joins as one row."""
    return f"""(
        SELECT {keys}, count(*) AS facts, sum(salario) AS payroll, min(salario) AS lowest, max(salario) AS highest
        FROM {{fact}} fact GROUP BY {keys}
    ) pay"""


_MEAN_SALARY_SQL = mean_sql("sum(payroll)", "sum(facts)")

SALARY_BY_STATE = View(
    "datamart.vw_salario_por_estado",
    f"""
    SELECT state AS estado, region AS regiao, sum(facts) AS qtd_funcionarios, {_MEAN_SALARY_SQL} AS salario_medio,
           min(lowest) AS salario_minimo, max(highest) AS salario_maximo, CAST(sum(payroll) AS {TOTAL_TYPE}) AS folha_total
    FROM {_payroll_by_keys_sql("localizacao_id")} JOIN {{place}} place USING (localizacao_id)
    GROUP BY state, region
    """,
    count_column="qtd_funcionarios",
    payroll_column="folha_total",
)
HIRES_BY_QUARTER = View(
    "datamart.vw_admissoes_por_ano",
    f"""
    SELECT ano AS ano_admissao, trimestre, sum(facts) AS qtd_admissoes, {_MEAN_SALARY_SQL} AS salario_medio_admissao
    FROM {_payroll_by_keys_sql("tempo_id_admissao")} JOIN {{calendar}} hired ON hired.tempo_id = tempo_id_admissao
    GROUP BY ano, trimestre
    """,
    count_column="qtd_admissoes",
)
BAND_BY_GENDER = View(
    "datamart.vw_faixa_genero",
    f"""
    SELECT faixa AS faixa_salarial, descricao AS genero, facts AS qtd_funcionarios,
           {mean_sql("payroll", "facts")} AS salario_medio
    FROM {_payroll_by_keys_sql("faixa_salarial_id, genero_id")}
    JOIN {{salary_band}} salary_band USING (faixa_salarial_id) JOIN {{gender}} gender USING (genero_id)
    """,
    count_column="qtd_funcionarios",
)

SUMMARY_MARTS = (SALARY_BY_STATE, HIRES_BY_QUARTER, BAND_BY_GENDER)
MARTS = (FLAT, *SUMMARY_MARTS)
VIEWS = (*MARTS, DIRECTORY, HR, DIRECTOR)

# Row-level views share the fact table's grain, so a narrow view can be derived from a wider one that has its fields.
SUPERSET_VIEWS = {DIRECTORY.name: FLAT.name, HR.name: DIRECTOR.name}
