import hashlib
import random
import re
from itertools import accumulate, groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staffhouse.llm.corpus import NULL_ID_SENTINEL, read_documents
from staffhouse.llm.exchange import Exchange
from staffhouse.llm.loser_tree import merge_runs
from staffhouse.llm.suffix_dedup import (
    remove_repeats,
    repeated_passage_report,
    without_repeats,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, prose, with_clashing_columns


def brute_force(rows: list[tuple], window: int = 50) -> list[tuple]:
    def sort_key(row: tuple) -> int:
        return NULL_ID_SENTINEL if row[0] is None else row[0]

    seen_windows, results = set(), []
    for _, group in groupby(sorted(rows, key=sort_key), key=sort_key):
        group_windows = set()
        for doc_id, text, *_ in group:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window + 1):
                group_windows.add(substring := data[start : start + window])
                if substring in seen_windows:
                    duplicate_mask[start : start + window] = b"\1" * window
            span_offsets = [
                offset
                for match in re.finditer(b"\1+", duplicate_mask)
                for offset in match.span()
            ]
            results.append(
                (
                    doc_id,
                    len(data),
                    span_offsets,
                    bytes(
                        byte for byte, masked in zip(data, duplicate_mask) if not masked
                    ),
                )
            )
        seen_windows |= group_windows
    return results


def common_prefix_lengths(strings: list[bytes]) -> list[int]:
    return [
        len(commonprefix([previous, current]))
        for previous, current in zip([b"", *strings], strings)
    ]


@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=4, max_size=4).map(str.encode)).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_returns_sort_order_and_lcp_array(runs):
    strings = [string for run in runs for string in run]
    run_lcps = [length for run in runs for length in common_prefix_lengths(run)]
    order, merged_lcps = merge_runs(
        b"".join(strings), 4, run_lcps, list(accumulate(map(len, runs), initial=0))
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_lcps == common_prefix_lengths(sorted(strings))


def test_loser_tree_does_not_read_known_prefixes():
    # Only the first string of each run has its real prefix; in the others it is deliberately overwritten.
    strings = [b"aaa1", b"zzz4", b"aaa2", b"!!!3"]
    assert merge_runs(b"".join(strings), 4, [0, 3, 0, 3], [0, 2, 4]) == (
        [0, 2, 3, 1],
        [0, 3, 3, 3],
    )


@pytest.mark.parametrize(
    ("window", "exchange"),
    [(2, Exchange(3)), (13, Exchange(7, fan_out=2)), (50, Exchange(5))],
)
def test_small_alphabet_texts_match_brute_force(spark, window, exchange):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("abé\0", k=rng.randrange(1, window + 9))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)]
    rows = list(zip(rng.sample(range(-500, 500), 200), texts))
    assert_same_rows(
        remove_repeats(documents(spark, rows, 5), window, exchange),
        brute_force(rows, window),
    )


def test_frequent_passage_and_highly_repetitive_text_match_brute_force(
    spark, as_on_a_cluster
):
    passage = prose(0, 30)
    rows = [
        (n, f"{prose(n + 1, n % 7, 10**9)} {passage} {prose(n + 999, n % 5, 10**9)}")
        for n in range(600)
    ]
    rows += [
        (700, "=" * 300_000),
        (701, "x" + "=" * 49),
        (702, "ab" * 500 + "=" * 50),
        (703, "ba" * 40),
    ]
    assert_same_rows(remove_repeats(documents(spark, rows)), brute_force(rows))


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (30, "a" * 30),
        (31, "b" * 30),
        (32, "a" * 30 + "b" * 30),
        (33, prose(1, 60_000)[-70:]),
    ]
    assert_same_rows(
        remove_repeats(with_clashing_columns(documents(spark, rows, 1))),
        brute_force(rows),
    )


def test_short_and_long_texts_with_duplicate_doc_id(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    rows = [(1, prose(1, 500)), (2, prose(1, 500)), (2, "short"), (2, None)]
    assert_same_rows(remove_repeats(documents(spark, rows)), brute_force(rows))


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    passage = "0123456789" * 6
    rows = [
        (1, f"é{passage}é"),
        (2, f"<©{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = without_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, rows[0][1], 62), (2, "<>", 2), (4, None, 0), (5, "", 0)]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus(spark, sample_tables):
    rows = read_documents(spark, sample_tables).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(span_offsets) // 2,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, span_offsets, retained_bytes in brute_force(rows)
    ]
    assert_same_rows(repeated_passage_report(spark, sample_tables), expected)
