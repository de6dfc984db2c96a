"""Name formatting, masking and predicates for cleaned string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kept as SQL so that the catalog's views and the DataFrame jobs share one definition. Both propagate nulls.
FULL_NAME = "concat(first_name, ' ', last_name)"
MASKED_SSN = "concat(left(ssn, 3), '***')"

# Accented Latin letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinooooouuuuyy"


def is_non_empty(column: str) -> Column:
    """Return true where the column is neither null nor empty. The result is never null."""
    return F.expr(f"({column} IS NOT NULL AND {column} != '')")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name and strip accents and non-letter characters. Return null if no letters remain."""
    letters = F.regexp_replace(
        F.translate(F.lower(text), _ACCENTED_CHARS, _UNACCENTED_CHARS), r"\P{L}+", ""
    )
    return F.nullif(letters, F.lit(""))
