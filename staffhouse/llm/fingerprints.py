"""Weighted MinHash fingerprints by consistent weighted sampling, using only native Spark expressions.

A text is a set of lower-cased words, each weighted by its count. Two fingerprints match in a sample with a probability
equal to the generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.

Following Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010, every sample draws r and c
from Gamma(2, 1) and β from U(0, 1) for each term, and picks the term and step t that minimise

    ln a = ln c - r * (t - β + 1),  where t = floor(ln weight / r + β).

The minimum depends only on the term and the step, so its hash can represent both.
"""

import json
from collections.abc import Sequence
from functools import cache
from math import log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.llm.corpus import WORD_PATTERN, text_or_empty

NUM_SAMPLES = 64
_HEX_DIGITS = 8
_NUM_QUANTILES = 4096


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return `keys` and a `fingerprint` (eight hex digits per sample) for each distinct key and `text`.

    Texts are not truncated. All texts without words, including nulls, share one fingerprint distinct from all others.
    Null keys are kept, duplicate rows are deduplicated, other columns are ignored, and empty input gives empty output.
    Only one row per text is shuffled, and none if `docs` is already partitioned by one of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    terms = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    texts = docs.select(*keys, F.xxhash64(text_or_empty()), terms).toDF(
        *key_aliases, "text_hash", "terms"
    )
    # A term's weight is its run length in the sorted array, which avoids shuffling every word.
    run_bounds_sql = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i - 1) <=> get(terms, i))"
    )
    term_counts_sql = "transform(slice(ends, 2, size(ends)), (e, i) -> struct(terms[e - 1] AS term, e - ends[i] AS weight))"
    weighted = texts.withColumn("ends", F.expr(run_bounds_sql)).select(
        *key_aliases, "text_hash", F.expr(term_counts_sql).alias("weighted")
    )
    # Use a generator to add the lookup tables as columns. Literals would be copied into every sample's expression.
    with_tables = weighted.select(
        "*", F.inline(F.from_json(F.lit(_build_gamma_tables()), _GAMMA_TABLES_SCHEMA))
    )
    exploded = with_tables.select(
        *key_aliases, "text_hash", "gamma", "ln_gamma", F.inline_outer("weighted")
    )
    exploded = exploded.withColumns(
        {"term": F.expr("nvl(term, 0)"), "ln_weight": F.expr("nvl(ln(weight), 0)")}
    )
    min_exprs = [
        F.expr(f"min({_ln_a_sql(sample)}) AS sample_{sample}")
        for sample in range(samples)
    ]
    sampled = exploded.groupBy(*key_aliases, "text_hash").agg(*min_exprs)
    to_hex_sql = f"value -> right(lpad(hex(xxhash64(value)), 16, '0'), {_HEX_DIGITS})"
    sample_columns = ", ".join(f"sample_{sample}" for sample in range(samples))
    fingerprint_sql = (
        f"lower(array_join(transform(array({sample_columns}), {to_hex_sql}), ''))"
    )
    return sampled.selectExpr(*key_aliases, fingerprint_sql).toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples in which two fingerprints match."""

    def split_samples(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)

    matches = F.zip_with(
        split_samples(left), split_samples(right), lambda a, b: F.when(a == b, True)
    )
    return F.array_size(F.array_compact(matches)) * _HEX_DIGITS / F.length(left)


_GAMMA_TABLES_SCHEMA = "array<struct<gamma: array<double>, ln_gamma: array<double>>>"


@cache
def _build_gamma_tables() -> str:
    """Build JSON lookup tables of descending Gamma(2, 1) quantiles and ascending log quantiles.

    A lookup is much cheaper than the three logarithms needed to sample directly. Entry i covers the probabilities
    from i² to (i + 1)² in 2²⁴, so resolution is highest in the tails, which determine the samples of long texts.
    """

    def inverse_survival(probability: float) -> float:
        x = 20.0
        for _ in range(60):
            x += (log1p(x) - x - log(probability)) * (1 + x) / x
        return x

    midpoints = [(i * i + i + 0.5) / _NUM_QUANTILES**2 for i in range(_NUM_QUANTILES)]
    gamma = [round(inverse_survival(p), 6) for p in midpoints]
    return json.dumps(
        [
            {
                "gamma": gamma,
                "ln_gamma": [round(log(inverse_survival(1 - p)), 6) for p in midpoints],
            }
        ]
    )


def _ln_a_sql(sample: int) -> str:
    """Build the SQL for a term's ln a in one sample. One hash supplies 24 bits each for r and c, and 16 for β."""
    bits = f"xxhash64(term ^ {(sample + 1) * 0x9E3779B97F4A7C15 % 2**63}L)"
    r = f"gamma[int(sqrt({bits} & 16777215))]"
    ln_c = f"ln_gamma[int(sqrt(shiftrightunsigned({bits}, 40)))]"
    beta = f"((shiftrightunsigned({bits}, 24) & 65535) * {2.0**-16}D)"
    return f"{ln_c} - {r} * (floor(ln_weight / {r} + {beta}) - {beta} + 1)"
