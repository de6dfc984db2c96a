"""Test the DataFrame operators against brute-force results on multi-partition inputs."""

from collections import Counter
from decimal import Decimal
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffhouse.operators.constraints import Table, find_constraint_violations
from staffhouse.operators.distribution import (
    compute_exact_percentiles,
    compute_value_ranks,
)
from staffhouse.operators.edit_distance import (
    find_min_rank_within_one_edit,
    find_pairs_one_edit_apart,
)
from staffhouse.operators.graph import connected_components, find_small_groups
from staffhouse.operators.lookup import skew_join, split_by_group_size
from staffhouse.operators.ordering import (
    PARTITION_ID,
    as_of_join,
    add_row_numbers,
    sort_into_partitions,
    with_adjacent_value,
)
from staffhouse.operators.sampling import stratified_sample
from tests.comparison import assert_same_rows
from tests.records import make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_ordered_and_consecutive(spark, partitions):
    rng = Random(1)
    values = [rng.choice([None, 7, rng.randrange(500)]) for _ in range(2000)]
    df = make_df(spark, [(value,) for value in values], "value int").repartition(
        partitions
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert_same_rows(
        add_row_numbers(df, ["value"], "key", after=10),
        list(enumerate(sorted_values, 11)),
    )


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 60_000, 1, 24).selectExpr("if(id % 2 = 0, 0, id) AS value")
    assert (
        sort_into_partitions(df, ["value"])
        .groupBy(PARTITION_ID)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 12_000
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_adjacent_value_skips_partitions_emptied_by_filter(spark, step):
    events = sorted((0 if time % 4 else time % 37, time) for time in range(1200))
    filtered_events = [
        (key, time) for key, time in events if not 200 < time < 900 or time == 500
    ]
    expected = []
    for key, group in groupby(filtered_events, key=lambda event: event[0]):
        times = [None, *(time for _, time in group), None]
        expected += [(key, times[i], times[i + step]) for i in range(1, len(times) - 1)]
    partitioned_df = sort_into_partitions(
        make_df(spark, events, "key int, time int"), ["key", "time"]
    )
    filtered_df = partitioned_df.filter("time <= 200 OR time >= 900 OR time = 500")
    result_df = with_adjacent_value(filtered_df, ["key"], F.col("time"), "near", step)
    assert_same_rows(result_df.select("key", "time", "near"), expected)


def test_as_of_join_forward_fills_across_partitions_without_state_rows(spark):
    rng = Random(8)
    states = sorted(
        {
            (0, 3),
            (0, 4),
            (0, 950),
            *((rng.randrange(1, 9), rng.randrange(1000)) for _ in range(30)),
        }
    )
    rows = [
        (rng.choice([0, 0, rng.randrange(12)]), time) for time in range(1000)
    ] + states
    expected = [
        (
            k,
            t,
            max(
                (since for key, since in states if key == k and since <= t),
                default=None,
            ),
        )
        for k, t in rows
    ]
    input_dfs = make_df(spark, rows, "key int, at int"), make_df(
        spark, states, "key int, since int"
    )
    assert_same_rows(
        as_of_join(*input_dfs, ["key"], "at", "since", "state").select(
            "key", "at", "state.since"
        ),
        expected,
    )


def test_ranks_and_percentiles_are_exact(spark):
    rng = Random(2)
    group_keys = ["a", "a", "b", None]
    rows = [
        (rng.choice(group_keys), Decimal(rng.randrange(-300, 900) * 1234) / 100)
        for _ in range(900)
    ]
    rows.append(("alone", Decimal("5.00")))
    groups = {
        group: [value for key, value in rows if key == group] for group, _ in rows
    }
    amounts_df = make_df(spark, rows, "grp string, value decimal(12,2)")
    ranks = [
        (g, v, n, len(groups[g]), sum(other < v for other in groups[g]))
        for (g, v), n in Counter(rows).items()
    ]
    assert_same_rows(
        compute_value_ranks(amounts_df, ["grp"], "value").select(
            "grp", "value", "n", "n_total", "n_below"
        ),
        ranks,
    )

    percentiles = {"least": 0, "third": 33, "median": 50, "most": 100}
    expected = []
    for group, values in groups.items():
        values = np.array(values, dtype=float)
        expected.append(
            (
                group,
                len(values),
                values.mean(),
                *np.percentile(values, list(percentiles.values())),
            )
        )
    assert_same_rows(
        compute_exact_percentiles(amounts_df, ["grp"], "value", percentiles), expected
    )


def test_connected_components_handles_chain_star_cycle_and_self_loop(spark):
    chain = Random(3).sample(range(1000, 1600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(100)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (777, 777),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, range(100), [-1, -2, -3])
        for node in nodes
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "x bigint, y bigint")), expected
    )


def test_small_groups_count_distinct_members(spark):
    rows = [("one", 1)] * 5 + [("two", 1), ("two", 2)] * 3
    rows += [(size, n) for size in ("3", "4") for n in range(int(size))]
    groups_df = find_small_groups(
        make_df(spark, rows, "key string, member int"), ["key"], "member", max_size=3
    )
    assert {key: sorted(members) for key, members in groups_df.collect()} == {
        "two": [1, 2],
        "3": [0, 1, 2],
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@pytest.fixture
def words() -> list[tuple[int, str]]:
    """Return a block of similar short words and a block of unrelated long words, each paired with a one-edit variant."""
    rng = Random(4)
    rows = {(0, "".join(rng.choices("ab😀", k=rng.randrange(6)))) for _ in range(150)}
    for length in (11, 12):
        for position in range(length + 1):
            for inserted, num_deleted in (("é", 0), ("é", 1), ("", 1)):
                word = "".join(rng.choices("cdefghijklmnopqrstuvwxyz", k=length))
                rows |= {
                    (1, word),
                    (1, word[:position] + inserted + word[position + num_deleted :]),
                }
    return sorted(rows | {(1, "ab"), (1, "ba"), (2, "ab")})


def test_pairs_one_edit_apart(spark, words):
    pairs_df = find_pairs_one_edit_apart(
        make_df(spark, words, "block int, word string"), ["block"], "word"
    )
    expected = [
        (a, b)
        for a, b in combinations(words, 2)
        if a[0] == b[0] and edit_distance(a[1], b[1]) == 1
    ]
    assert (
        sorted(tuple(sorted(map(tuple, pair))) for pair in pairs_df.collect())
        == expected
    )


def test_min_rank_within_one_edit(spark, words):
    ranked = [
        (rank, *word) for rank, word in enumerate(Random(9).sample(words, len(words)))
    ]
    df = make_df(spark, ranked, "rank int, block int, word string")
    result_df = find_min_rank_within_one_edit(df, ["block"], "word", "rank", "least")
    expected = [
        (r, min(s for s, c, v in ranked if c == b and edit_distance(v, w) <= 1))
        for r, b, w in ranked
    ]
    assert_same_rows(result_df, expected)


def test_stratified_sample_is_independent_of_row_order_and_margin(spark):
    df = spark.range(26_000).selectExpr(
        "if(id < 25000, NULL, id % 40) AS stratum", "if(id < 24000, 0, id) AS value"
    )
    sample = stratified_sample(df, ["stratum"], one_in=10).collect()
    assert Counter(row.stratum for row in sample) == {None: 2500} | dict.fromkeys(
        range(40), 3
    )
    assert 2350 < sum(row.value == 0 for row in sample) < 2450
    assert_same_rows(
        stratified_sample(df.repartition(5), ["stratum"], one_in=10, margin=0), sample
    )
    assert set(stratified_sample(df, ["stratum"], one_in=10, seed=1).collect()) != set(
        sample
    )


def test_skew_join_is_null_safe(spark):
    df = make_df(spark, [(1,), (None,), (3,)], "key int")
    lookup_df = make_df(spark, [(1, "one"), (None, "none")], "key int, label string")
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], "left"),
        [(1, "one"), (None, "none"), (3, None)],
    )


def test_split_by_group_size_preserves_all_rows(spark):
    small_df, large_df = split_by_group_size(
        make_df(spark, [(n,) for n in range(5) for _ in range(n)], "key int"), "key", 2
    )
    assert_same_rows(small_df, [(1,), (2,), (2,)])
    assert_same_rows(large_df, [(3,)] * 3 + [(4,)] * 4)


def test_reports_each_violated_constraint(spark):
    parent = Table(
        "dw.parent", {"id": "bigint", "a": "string", "b": "string"}, unique=("a", "b")
    )
    columns = {"id": "bigint", "parent_id": "bigint", "note": "string"}
    child = Table(
        "dw.child", columns, optional=("note",), parents={"parent_id": parent}
    )
    parent_rows = [(1, "x", "yz"), (2, "xy", "z"), (3, "k", ""), (4, "k", "")]
    child_rows = [(1, 1, None), (1, 9, ""), (2, 9, ""), (3, None, "")]
    tables = {
        parent: make_df(spark, parent_rows, "id bigint, a string, b string"),
        child: make_df(spark, child_rows, "id bigint, parent_id bigint, note string"),
    }
    assert_same_rows(
        find_constraint_violations(tables),
        [
            ("unique", "dw.parent(a, b)", 2),
            ("unique", "dw.child(id)", 2),
            ("foreign_key", "dw.parent(id)", 2),
            ("not_null", "dw.child(parent_id)", 1),
        ],
    )
