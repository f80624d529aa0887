"""Suffix ranking and substring deduplication match brute-force substring counting."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from tarnwatch.errors import InputError
from tarnwatch.llm import doubling, jobs, suffix_dedup
from tarnwatch.llm.suffix_dedup import remove_repeated_spans
from tests.llm.support import EDGE_CASE_ROWS, random_sentence, table, read_texts
from tests.support import rows_of


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    documents = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def get_substrings(text: bytes) -> list[bytes]:
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    counts = Counter(
        hash(substring)
        for _, text in set(documents)
        for substring in get_substrings(text)
    )
    results = []
    for doc_id, text in documents:
        is_removed = bytearray(len(text))
        for start, substring in enumerate(get_substrings(text)):
            if counts[hash(substring)] > 1:
                is_removed[start : start + length] = b"\1" * length
        runs = (
            list(run)
            for removed, run in groupby(range(len(text)), is_removed.__getitem__)
            if removed
        )
        retained = bytes(byte for byte, removed in zip(text, is_removed) if not removed)
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained)
        )
    return results


def assert_matches_brute_force(docs_df, rows: list[tuple], length: int) -> None:
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_repeated_spans(docs_df, length).collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


def make_overlapping_texts(length: int, seed: int) -> list[tuple]:
    """Generate texts with excerpts near the length threshold, duplicates and periodic patterns."""
    rng = random.Random(seed)
    sources = [random_sentence(length, seed + i) for i in range(6)]

    def make_segment() -> str:
        size = rng.choice([length - 1, length, length + 1, rng.randrange(3 * length)])
        start = rng.randrange(3 * length)
        periodic = "".join(rng.choices("ab", k=rng.randint(1, 9))) * size
        noise = "".join(rng.choices("abé", k=rng.randrange(length)))
        return rng.choice(
            [rng.choice(sources)[start : start + size], periodic[:size], noise]
        )

    texts = [
        "".join(make_segment() for _ in range(rng.randrange(7))) for _ in range(60)
    ]
    return list(enumerate(texts + rng.sample(texts, 5)))


def test_job_matches_brute_force(spark, tiny_data):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force_dedup(
            list(read_texts(tiny_data).items()), 400
        )
    ]
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
    assert rows_of(jobs.suffix_array_dedup(spark, tiny_data)) == sorted(expected)


@pytest.mark.parametrize("length", [16, 400])
def test_duplicate_spans_are_byte_exact_across_block_boundaries(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3 * length)
    rows = make_overlapping_texts(length, seed=length)
    assert_matches_brute_force(table(spark, rows), rows, length)


@pytest.mark.usefixtures("no_broadcasts", "tiny_batches")
def test_deduplicates_frequent_passage_sorted_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(doubling, "SORT_ROWS", 600)
    passage = "a made-up notice on all pages"
    rows = [
        (n, f"{random_sentence(3, n)}{passage[n % 3 :]}{random_sentence(3, -n)}")
        for n in range(1, 150)
    ]
    assert_matches_brute_force(table(spark, rows), rows, 28)


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    shared = "0123456789abcdefghij"
    other = "klmnopqrstuvwxyzABCD"
    rows = [
        (1, f"<{shared}>{other[:19]}-"),
        (2, f"[{shared}]{other[:19]}+"),
        (3, "EFGHIJKLMN"),
        (4, "OPQRSTUVWX"),
        (5, "EFGHIJKLMNOPQRSTUVWX"),
        (6, "=" * 20),
        (7, "~" * 21),
    ]
    actual = rows_of(remove_repeated_spans(table(spark, rows), 20), "doc_id", "kept")
    expected_changes = {1: f"<>{other[:19]}-", 2: f"[]{other[:19]}+", 7: ""}
    assert actual == [(n, expected_changes.get(n, text).encode()) for n, text in rows]


def test_prefix_doubling_ranks_only_repeated_prefixes_in_lexicographic_order(spark):
    sequences = [b"mississippi", b"missing", b"sip"]
    symbols = [
        (n, pos, s[pos : pos + 1])
        for n, s in enumerate(sequences)
        for pos in range(len(s))
    ]
    symbols_df = table(spark, symbols, "sequence bigint, place int, symbol binary")
    ranks = doubling.doubled_ranks(symbols_df, len(symbols), min_bytes=4).collect()
    assert {row.level for row in ranks} == {0, 1, 2}
    for level, size in enumerate((1, 2, 4)):
        prefixes = {(n, pos): sequences[n][pos : pos + size] for n, pos, _ in symbols}
        counts = Counter(prefix for prefix in prefixes.values() if len(prefix) == size)
        actual = {
            (row.sequence, row.place): row.rank for row in ranks if row.level == level
        }
        assert set(actual) == {
            key for key, prefix in prefixes.items() if counts[prefix] > 1
        }
        ranked = sorted({(rank, prefixes[key]) for key, rank in actual.items()})
        assert [prefix for _, prefix in ranked] == sorted(
            {prefixes[key] for key in actual}
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_ROWS, 100)
    assert remove_repeated_spans(no_docs).count() == 0
    with pytest.raises(InputError):
        remove_repeated_spans(no_docs, 15)
