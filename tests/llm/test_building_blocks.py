"""Correctness and partitioning tests for word splitting, repeated keys, components and tiling."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnwatch.llm import components, tiles
from tarnwatch.llm.arrays import mix64, slice_by_size
from tarnwatch.llm.repeats import find_repeated_rows
from tarnwatch.llm.samples import bottom_k_sample
from tarnwatch.llm.texts import NON_SPACE, Words
from tests.llm.support import connected_components, table
from tests.support import rows_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB \n\t\x00é", max_size=40).map(str.encode), max_size=5))
def test_words_match_regex_and_are_equal_iff_hashes_are_equal(texts):
    words = Words.find(texts, NON_SPACE)
    word_bytes = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    by_text = [word_bytes[a:b] for a, b in pairwise(words.bounds)]
    assert by_text == [re.findall(rb"\S+", text.lower()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(word_bytes, hashes))) == len(set(word_bytes)) == len(set(hashes))


def test_mix64_is_consistent_for_scalars_and_arrays():
    numbers = [0, 1, 2**63, 2**64 - 1]
    assert mix64(np.array(numbers, np.uint64)).tolist() == [
        mix64(number) for number in numbers
    ]


def test_slices_cover_input_and_split_after_oversized_entry():
    assert slice_by_size(np.array([4, 4, 4, 99, 1, 0]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == []


def test_bottom_k_sample_returns_distinct_rows_with_smallest_hashes(spark):
    df = spark.range(6000).selectExpr("xxhash64(id % 2000) AS draw")
    assert rows_of(bottom_k_sample(df, 50)) == sorted(set(rows_of(df)))[:50]


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("min_owners", [1, 4])
def test_finds_repeated_keys_across_batches_and_partitions(spark, min_owners):
    rng = random.Random(1)
    keys = [0] * 200 + [rng.randrange(1, 90) for _ in range(300)]
    rows = [(key, rng.randrange(12), rng.randrange(3)) for key in keys] + [
        (99, 1, 1)
    ] * 30
    occurrences = defaultdict(set)
    for key, *occurrence in rows:
        occurrences[key].add(tuple(occurrence))
    expected = [
        (
            key,
            owner,
            pos,
            owner == min(occurrences[key])[0],
            (owner, pos) == min(occurrences[key]),
        )
        for key, owner, pos in rows
        if len({key_owner for key_owner, _ in occurrences[key]}) >= min_owners
    ]
    df = table(spark, rows, "k bigint, o bigint, p int")
    assert rows_of(find_repeated_rows(df, ["k"], ["o"], ["p"], min_owners)) == sorted(
        expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_union_find_returns_smallest_node_in_component(edges):
    nodes, roots = components.union_find(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == connected_components(nodes, edges)


def test_contraction_finds_chain_star_and_small_components(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 30)
    edges = [
        *pairwise(range(100)),
        *((-1, n) for n in range(200, 400)),
        (500, 501),
        (501, 500),
    ]
    result = components.connected_components(
        table(spark, [*edges, (7, 7)], "a bigint, b bigint")
    )
    labels = dict(rows_of(result, "node", "component"))
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3


def test_tiles_are_bounded_and_cover_all_pairs_unless_both_are_done(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 10)
    rows = [(1, node, node >= 25) for node in range(150)] + [
        (2, 0, False),
        (2, 200, False),
    ]

    def list_members(tile: pa.Table) -> pa.Table:
        return pa.table({"nodes": [sorted(tile["node"].to_pylist())]})

    members = table(spark, rows, "bucket bigint, node bigint, done boolean")
    result = rows_of(
        tiles.compare_in_tiles(members, list_members, "nodes array<bigint>", "done")
    )
    pair_counts = Counter(
        pair for (nodes,) in result for pair in combinations(nodes, 2)
    )
    assert {(a, b) for a, b in combinations(range(150), 2) if a < 25} | {
        (0, 200)
    } <= set(pair_counts)
    assert max(len(nodes) for (nodes,) in result) < 35
    assert len(result) == 1 + 6 + 3 * 13
