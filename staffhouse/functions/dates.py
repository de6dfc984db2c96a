"""Calendar attributes that do not depend on the machine's locale or time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names (January first) and weekday names (Monday first), keyed by language.
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "pt": "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro",
}
WEEKDAY_NAMES = {
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
    "pt": "Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado Domingo",
}


def calendar_attributes(date_col: str, language: str = "en") -> dict[str, Column]:
    """Return the nine calendar dimension attributes of `date_col`, keyed by column name."""
    attributes = {
        "ano": f"year({date_col})",
        "semestre": f"CAST((month({date_col}) + 5) DIV 6 AS int)",
        "trimestre": f"quarter({date_col})",
        "mes": f"month({date_col})",
        "nome_mes": f"split('{MONTH_NAMES[language]}', ' ')[month({date_col}) - 1]",
        "dia": f"day({date_col})",
        "dia_semana_num": f"weekday({date_col}) + 1",
        "nome_dia_semana": f"split('{WEEKDAY_NAMES[language]}', ' ')[weekday({date_col})]",
        "eh_fim_semana": f"weekday({date_col}) >= 5",
    }
    return {name: F.expr(sql) for name, sql in attributes.items()}


def month_start(column: Column | str) -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return F.trunc(F.to_date(column), "month")
