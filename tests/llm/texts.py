"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "Ünïcödé ΣΊΣΥΦΟΣ 漢字 😀 é no break  wide \x1cfield\x85next \x00nul",
    "it's <|endoftext|> and <|ENDOFTEXT|>, isn't it?  \n\n  12,345.6 ",
    "line\nline\n\n\nline \n \n ",
]
# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    block bucket class_key copies count cuts cut_id doc_key draws fingerprint group kept key lot n n_tokens number
    offset others packet pass places position predicted row score segment shard size slot terms text_hash token_ids
    toxic weight
""".split()


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text), (doc_id, text, lang) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    dtypes = {
        "doc_id": "int64",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "int64",
    }
    table = pa.table(
        {
            name: pa.array([row[i] for row in full_rows], dtype)
            for i, (name, dtype) in enumerate(dtypes.items())
        }
    )
    return spark.createDataFrame(table, DOCUMENTS_SCHEMA).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and very long texts, nulls in every column, duplicate rows and IDs, and extreme IDs."""
    return [
        *[(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        (20, prose(1, 60_000), "en", "books"),
        (21, prose(2, 80), None, None),
        (22, prose(3, 80), "de", "web"),
        (22, prose(3, 80), "de", "web"),
        (22, prose(4, 80), "de", "web"),
        (None, prose(2, 80), "en", "web"),
        (None, None, None, None),
        (-(2**63), prose(5, 70), "en", "web"),
        (2**62, prose(5, 70), "en", "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_NAMES, "odd name.with a dot"]}
    )
