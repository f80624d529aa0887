"""SimHash fingerprints and near-duplicate groups match a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tarnwatch.errors import InputError
from tarnwatch.llm import jobs, simhash
from tests.llm.support import EDGE_CASE_ROWS, connected_components, table, read_texts
from tests.support import rows_of


def fingerprint(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.usefixtures("no_broadcasts")
def test_job_matches_brute_force_without_broadcasts(spark, tiny_data):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(tiny_data).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert edges and rows_of(jobs.simhash_dedup(spark, tiny_data)) == expected


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_handle_short_texts_ties_repeats_and_case(spark, width):
    texts = [
        "one",
        "One\x0b\tTWO",
        "a b c d",
        "a b c a b c a b",
        "ÉTÉ été",
        "x\u00a0y \x00",
        " ",
    ]
    fingerprints_df = simhash.compute_fingerprints(
        table(spark, enumerate(texts)), width
    )
    assert [
        value % 2**64 for _, value in rows_of(fingerprints_df, "doc_id", "fingerprint")
    ] == [fingerprint(text, width) for text in texts]


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(1, 256), (2, 6), (3, 40), (5, 256)]
)
def test_finds_all_hamming_neighbours_in_skewed_buckets(
    spark, monkeypatch, max_distance, cell_rows
):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(max_distance)
    values = set()
    for variable_bits in (range(64), range(14), range(50, 64), range(24, 40)):
        centre = rng.getrandbits(64)
        for _ in range(100):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 4))
            values.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    nodes_df = table(spark, [(value,) for value in values], "node bigint")
    rows = rows_of(simhash.find_hamming_neighbours(nodes_df, max_distance))
    actual = {
        frozenset((node, neighbour))
        for node, neighbours in rows
        for neighbour in neighbours
    }
    assert actual == {
        frozenset(p)
        for p in combinations(values, 2)
        if hamming_distance(*p) <= max_distance
    }


def test_groups_edge_case_rows_and_keeps_one_doc_id_per_group(odd_docs):
    groups = rows_of(
        simhash.simhash_groups(odd_docs), "doc_id", "component_id", "fingerprint"
    )
    assert [row[:2] for row in groups] == [
        *[(None, None), (None, 1), (1, 1), (2, 1), (3, 1), (4, 4)],
        *[(5, 5)] * 3,
    ]
    assert {row[2] % 2**64 for row in groups} == {
        fingerprint(text) for _, text in EDGE_CASE_ROWS
    }
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert rows_of(deduped_df, "doc_id") == [(None,), (1,), (4,), (5,), (5,)]


def test_handles_empty_input_and_rejects_negative_distance(no_docs):
    assert simhash.simhash_groups(no_docs).isEmpty()
    with pytest.raises(InputError):
        simhash.simhash_groups(no_docs, max_distance=-1)
