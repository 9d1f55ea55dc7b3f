"""Test the generic operators against brute-force implementations on uniform and skewed input."""

from __future__ import annotations

import random
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import count, spark_partition_id

from einklang.operators import edit_join, similar_texts
from einklang.operators.blocking import Blocking
from einklang.operators.components import NotConvergedError, connected_components
from einklang.operators.frames import constant_table
from einklang.operators.numbering import assign_batches, number_rows
from einklang.operators.profiling import TextColumns, value_overlap
from einklang.operators.skew import hot_key_condition, join_many_to_many, join_dimension
from einklang.operators.versions import build_version_history
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture
def separate_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles are not merged into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(spark, as_if_large, how):
    fact_df = spark.range(3000, numPartitions=9).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k", "id % 2 AS v"
    )
    dimension_df = spark.range(1000).selectExpr("id % 900 AS k", "id AS w")
    assert_same_rows(
        join_dimension(fact_df, dimension_df, ["k"], how),
        fact_df.join(dimension_df, "k", how),
    )


def test_hot_key_condition_returns_none_for_empty_input(spark, as_if_large):
    assert hot_key_condition(spark.range(100).filter("id * id < 0"), ["id"]) is None


def test_dimension_join_distributes_identical_hot_key_rows_across_partitions(
    spark, as_if_large, separate_tasks
):
    fact_df = spark.range(32_000, numPartitions=32).selectExpr(
        "if(id % 10 > 0, 0, id) AS k"
    )
    joined_df = join_dimension(
        fact_df, spark.range(32_000).selectExpr("id AS k", "id AS w"), ["k"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(count("w"))
    assert max(size for _, size in partition_sizes_df.collect()) < 32_000 / 3


def test_version_history_is_correct_when_hot_key_timelines_are_split(
    spark, as_if_large
):
    rng = random.Random(3)
    timelines = {
        "restless": [rng.choice([None, 1, 2]) for _ in range(300)],
        "steady": [1] * 150 + [None] * 150 + [1],
        "rare": [None, None, 2],
    }
    states = [
        (key, timestamp, state)
        for key, timeline in timelines.items()
        for timestamp, state in enumerate(timeline)
    ]
    expected = []
    for key, timeline in timelines.items():
        changes = [
            next(run) for _, run in groupby(enumerate(timeline), lambda entry: entry[1])
        ]
        for version, ((valid_from, state), (valid_to, _)) in enumerate(
            pairwise([*changes, (None, None)]), 1
        ):
            expected.append((key, valid_from, state, version, valid_to))
    states_df = constant_table(spark, states, "key STRING, at INT, state INT")
    assert_same_rows(build_version_history(states_df, "key", "at"), expected)


def test_row_numbers_are_contiguous_across_partitions(spark, separate_tasks):
    keys_df = spark.range(5000, numPartitions=5).selectExpr("string(id) AS k")
    numbered = number_rows(keys_df, ["k"])
    assert numbered.total == 5000
    assert_same_rows(
        numbered.rows, [(k, i) for i, k in enumerate(sorted(map(str, range(5000))))]
    )


def test_run_ids_follow_row_order_and_each_run_is_in_one_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    session.conf.set("parquet.block.size", "2048")
    keys_df = session.range(20_000).selectExpr("xxhash64(id) AS k")
    numbered_df = number_rows(keys_df, ["k"], run="run").rows
    assignments = sorted(
        numbered_df.selectExpr("ordinal", "run", "spark_partition_id()").collect()
    )
    run_ids = [run_id for _, run_id, _ in assignments]
    assert run_ids == sorted(run_ids)
    assert (
        len({(run_id, partition_id) for _, run_id, partition_id in assignments})
        == len(set(run_ids))
        > len(numbered_df.inputFiles())
        > 1
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(700, [38] * 17 + [54]), (5, [1] * 5), (0, [])]
)
def test_assign_batches_puts_remainder_in_last_batch(spark, n_rows, sizes):
    positions = [
        (batch_no, row_no)
        for batch_no, size in enumerate(sizes, 1)
        for row_no in range(1, size + 1)
    ]
    batched_df = assign_batches(spark.range(n_rows), ["id"], 18)
    assert_same_rows(
        batched_df, [(row_id, *position) for row_id, position in enumerate(positions)]
    )


def test_blocking_pairs_blocks_within_limit_and_reports_oversize_blocks(spark):
    block_sizes = {"one": 1, "two": 2, "full": 4, "over": 5, "huge": 3000, None: 3}
    records = [
        (f"{key}-{i}", key) for key, size in block_sizes.items() for i in range(size)
    ]
    records_df = constant_table(
        spark, records, "record_id STRING, k STRING"
    ).repartition(7)
    blocking = Blocking({"by_k": ["k"]}, max_block=4)
    expected = [
        (f"{key}-{i}", f"{key}-{j}", ["by_k"])
        for key in ("two", "full")
        for i, j in combinations(range(block_sizes[key]), 2)
    ]
    assert_same_rows(blocking.pairs(records_df), expected)
    assert_same_rows(
        blocking.oversize(records_df), [("by_k", ["over"], 5), ("by_k", ["huge"], 3000)]
    )


def expected_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1500), 500)
    edges = [
        *pairwise(range(500)),
        *pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(3000, 3800), rng.randrange(3000, 3800)) for _ in range(500)),
        (4000, 4000),
    ]
    edges = [(f"{src:04d}ü", f"{dst:04d}ü") for src, dst in edges]
    edges_df = constant_table(spark, edges, "a STRING, b STRING").repartition(8)
    components_df = connected_components(edges_df, edges_per_task=100, max_passes=15)
    assert_same_rows(components_df, expected_connected_components(edges))


def test_connected_components_raises_when_not_converged(spark):
    chain_df = spark.range(200).selectExpr("id", "id + 1").repartition(8)
    with pytest.raises(NotConvergedError):
        connected_components(chain_df, edges_per_task=10, max_passes=2)


def add_typos(rng, text, n_edits, alphabet="abü😀 "):
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("segments", [2, 3, 5, 12])
def test_edit_join_matches_brute_force_for_any_segment_count(
    spark, monkeypatch, segments
):
    monkeypatch.setattr(edit_join, "SEGMENTS_FROM_SIZE", {0: segments})
    rng = random.Random(segments)
    base_texts = [
        "".join(rng.choices("abü😀 ", k=length))
        for length in (0, 1, 2, 3, 5, 8, 13, 30)
    ]

    def build_join_input():
        texts = [
            add_typos(rng, base_text, rng.randrange(3)) for base_text in base_texts * 25
        ] + [None]
        rows = [
            (n, text, rng.choice([1, 1, 1, 2, None])) for n, text in enumerate(texts)
        ]
        return constant_table(spark, rows, "id INT, text STRING, g INT")

    left_df = build_join_input()
    right_df = build_join_input()
    all_pairs_df = left_df.alias("l").join(right_df.alias("r"), "g")
    distances_df = all_pairs_df.selectExpr(
        "l.id", "r.id", "levenshtein(l.text, r.text) AS distance"
    )
    expected = to_sorted_rows(distances_df.filter("distance <= 2").toDF("a", "b", "c"))
    assert len(expected) > 1000
    assert_same_rows(
        edit_join.join_within_two_edits(left_df, right_df, ["g"]), expected
    )


@pytest.mark.parametrize("swapped", [False, True])
def test_many_to_many_join_distributes_hot_key_on_either_side(
    spark, as_if_large, separate_tasks, swapped
):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "'same' AS text", "id AS one"
    )
    uniform_df = spark.range(30_000).selectExpr("id AS k", "id AS other")
    joined_df = join_many_to_many(
        *((uniform_df, skewed_df) if swapped else (skewed_df, uniform_df)), ["k"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_many_to_many_join_matches_plain_join_with_hot_key_on_both_sides(
    spark, as_if_large
):
    left_df, right_df = (
        spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS k", f"id AS {n}")
        for n in "ab"
    )
    assert_same_rows(
        join_many_to_many(left_df, right_df, ["k"]), left_df.join(right_df, "k")
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_find_similar_pairs_has_exact_scores_and_high_recall(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(similar_texts, "TILE_SIDE", 3)
    rng = random.Random(5)
    base_texts = [
        "".join(rng.choices("abcdefghü😀 ", k=rng.choice([40, 60, 400])))
        for _ in range(40)
    ]
    texts = [
        add_typos(rng, base_text, rng.randrange(3)) for base_text in base_texts * 8
    ]
    texts += ["abab", "ababab", "abab", "ab", "ab", None, None]
    trigram_sets = [
        {t[i : i + 3] for i in range(len(t) - 2)} if t else set() for t in texts
    ]
    expected = {
        (i, j, len(left & right) / len(left | right))
        for (i, left), (j, right) in combinations(enumerate(trigram_sets), 2)
        if left and len(left & right) / len(left | right) >= 0.8
    }
    texts_df = constant_table(spark, enumerate(texts), "id INT, text STRING")
    actual = to_sorted_rows(
        similar_texts.find_similar_pairs(texts_df, 0.8, band_length=4 if crowded else 8)
    )
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 500
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def test_value_overlap_handles_more_columns_than_fit_in_one_bitmask_word(spark):
    wide_df = spark.range(2).selectExpr(
        *(f"string(id + {2 * i}) AS c{i}" for i in range(70))
    )
    narrow_df = spark.range(137, 141).selectExpr("string(id) AS x")
    overlap_df = value_overlap(TextColumns({"wide": wide_df, "narrow": narrow_df}))
    assert_same_rows(
        overlap_df.filter("left_table = 'narrow'").select(
            "right_column", "n_shared", "jaccard"
        ),
        [("c68", 1, 0.2), ("c69", 2, 0.5)],
    )
