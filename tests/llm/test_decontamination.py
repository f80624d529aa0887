"""Tests for the positional index's exact and proximity matches, against a brute-force scan."""

import random
from collections import defaultdict

import pytest

from tarnwatch.llm import jobs, phrase_index
from tarnwatch.llm.decontamination import contamination_report, drop_contaminated
from tarnwatch.llm.phrase_index import build_index, find_matches, open_index
from tests.llm.support import (
    LONG_TEXT,
    REPEATED_TEXT,
    assert_matches_reference_sql,
    table,
)
from tests.support import rows_of

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_matched_words(
    docs: list[list], items: list[list], window_size: int, slop: int
) -> dict:
    """Return the word positions covered by matches, keyed by (doc_id, item_id, is_exact)."""
    covered = defaultdict(set)
    for item_id, item in enumerate(items):
        windows = [
            item[i : i + window_size]
            for i in range(max(len(item) - window_size + 1, bool(item)))
        ]
        for doc_id, words in enumerate(docs):
            for window in windows:
                for start in (
                    pos for pos, word in enumerate(words) if word == window[0]
                ):
                    candidates = enumerate(
                        words[start : start + len(window) + slop], start + 1
                    )
                    ends = [
                        next((end for end, w in candidates if w == word), None)
                        for word in window
                    ]
                    if None not in ends:
                        is_exact = ends[-1] - start == len(window)
                        covered[doc_id, str(item_id), is_exact] |= set(
                            range(start, ends[-1])
                        )
    return covered


def test_job_matches_reference_sql(spark, small_data):
    report = jobs.benchmark_contamination(spark, small_data)
    assert_matches_reference_sql(report, "benchmark_contamination", small_data)
    assert not report.filter("contaminated").isEmpty()


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_all_matches_for_frequent_words(
    spark, monkeypatch, tmp_path, slop
):
    monkeypatch.setattr(phrase_index, "SHARD_BYTES", 400)
    monkeypatch.setattr(phrase_index, "ITEM_BLOCK_BYTES", 300)
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 50)
    rng = random.Random(slop)
    docs = [rng.choices("aaabbcde", k=rng.randrange(60)) for _ in range(40)] + [
        ["a"] * 50
    ]
    items = [rng.choices("aabcdef", k=length) for length in range(12)] + [["a"] * 8] * 2
    path = str(tmp_path / "index")
    build_index(table(spark, enumerate(map(" ".join, docs))).coalesce(2), path)

    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    covered = defaultdict(set)
    for row in find_matches(
        open_index(spark, path), benchmark, window=5, slop=slop
    ).collect():
        covered[row.doc_id, row.item_id, row.exact] |= set(range(row.start, row.end))
    assert covered == brute_force_matched_words(docs, items, 5, slop)


def test_matching_ignores_punctuation_and_ascii_case(spark):
    rows = [
        (1, "So: WHAT_is the\ncafé's name?"),
        (2, "what is"),
        (3, "the CAFÉ s name"),
    ]
    items = [
        (10, "What is the café"),
        (9, "café-s name"),
        (9, "café-s name"),
        (8, "?!"),
        (7, None),
    ]
    index = build_index(table(spark, rows).coalesce(1))
    assert rows_of(contamination_report(index, table(spark, items, ITEM_SCHEMA))) == [
        (1, 7, 6, True, ["10", "9"], [{"start": 1, "end": 7}]),
        (2, 2, 0, False, [], []),
        (3, 4, 0, False, [], []),
    ]


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark, odd_docs):
    benchmark = table(
        spark,
        [(1, " ".join(LONG_TEXT.split()[-12:])), (None, REPEATED_TEXT)],
        ITEM_SCHEMA,
    )
    report = contamination_report(build_index(odd_docs), benchmark)
    assert rows_of(report, "doc_id", "n_words", "n_hit", "item_ids") == [
        *[
            (None, 0, 0, []),
            (None, 40, 0, []),
            (1, 0, 0, []),
            (2, 0, 0, []),
            (3, 0, 0, []),
        ],
        *[
            (4, 160_000, 12, ["1"]),
            (5, 30, 0, []),
            (5, 60, 60, [None]),
            (5, 60, 60, [None]),
        ],
    ]
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert rows_of(clean_docs, "doc_id") == [(None,), (None,), (1,), (2,), (3,), (5,)]


def test_handles_empty_corpus_and_empty_benchmark(spark, no_docs):
    assert contamination_report(
        build_index(no_docs), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            table(spark, [(1, "a")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
