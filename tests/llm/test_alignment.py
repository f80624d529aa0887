"""Tests for tokenizer alignment, checked against full-text encoding, and for the perfect hash."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarnwatch.errors import InputError
from tarnwatch.llm import jobs, perfect_hash
from tarnwatch.llm.alignment import align_documents, count_links, parse_groups
from tarnwatch.llm.perfect_hash import PerfectHash
from tarnwatch.llm.tables import tokenizer_path
from tarnwatch.llm.tokenizer_pair import TokenizerPair
from tests.llm.support import EDGE_CASE_ROWS, table, read_texts
from tests.support import rows_of

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
BYTE_BY_CHAR = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(NON_PRINTABLE_BYTES)
}


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.load(
        *map(tokenizer_path, (jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER))
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_TOKENIZER)
    )


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and return the aligned token groups."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    a_ids = encoding.ids
    a_bytes = [bytes(map(BYTE_BY_CHAR.get, token)) for token in encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, token_bytes), initial=0))}
        for token_bytes in (a_bytes, b_bytes)
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def brute_force_alignment(rows: list[tuple]) -> list[tuple]:
    aligned = [(doc_id, get_alignment_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            [counts[a[-1], b[-1]] for a, b in groups],
            [counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups],
        )
        for doc_id, groups in aligned
    ]


def assert_matches_brute_force(docs, rows: list[tuple], pair: TokenizerPair) -> None:
    actual = rows_of(align_documents(docs, pair))
    assert sorted(actual, key=repr) == sorted(brute_force_alignment(rows), key=repr)


def test_job_matches_brute_force(spark, small_data):
    expected = [
        (
            *leading_fields,
            len(counts),
            len(counts),
            sum(is_best),
            sum(counts),
            sha256(text.encode()).hexdigest(),
        )
        for *leading_fields, text, counts, is_best in brute_force_alignment(
            list(read_texts(small_data).items())
        )
    ]
    assert rows_of(jobs.tokenizer_alignment(spark, small_data)) == sorted(expected)


def test_word_splitting_preserves_tokens_of_edge_case_texts(spark, pair):
    rng = random.Random(0)
    spaces = [*" " * 12, "  ", " " * 17, *"\n\t\r\x0b\x1c\x85\xa0᠎  　​"]
    fragments = [
        "the",
        "é",
        "à",
        "'s",
        "'",
        "12",
        ".",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "日本",
        "🙂",
        "\0",
    ]
    texts = [
        "".join(rng.choices(spaces + fragments, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    rows = list(enumerate([*texts, "a lost ▁ mark", "a lost mark", "▁", "�"]))
    assert_matches_brute_force(table(spark, rows), rows, pair)


def test_text_that_fails_round_trip_adds_no_tokens_or_counts(spark, pair):
    # The second text is deliberately invalid UTF-8.
    docs = spark.sql("VALUES (1, 'rare ▁'), (2, string(X'7261726520FF')), (3, 'a a')")
    docs = docs.toDF("doc_id", "text")
    [(a_ids, b_ids)] = get_alignment_groups("a")
    assert rows_of(count_links(docs, pair).table(spark)) == [(*a_ids, *b_ids, 2, True)]
    parsed = align_documents(docs, pair).selectExpr(
        "doc_id", "n_a", "n_b", parse_groups()
    )
    group = {"a": a_ids, "b": b_ids}
    assert rows_of(parsed) == [(1, 0, 0, []), (2, 0, 0, []), (3, 2, 2, [group, group])]


def test_counts_from_another_corpus_are_zero_for_unseen_pairs(spark, pair):
    counts = count_links(table(spark, [(1, "one two one")]), pair)
    aligned = align_documents(table(spark, [(1, "two three one")]), pair, counts)
    assert rows_of(aligned, "link_counts", "link_is_best") == [
        ([1, 0, 2], [True, False, True])
    ]


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300), st.sets(st.integers(-9, 9))
)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, other_keys):
    key_array = np.array(list(keys), np.int64)
    slots = PerfectHash(key_array).slots(
        np.array([*key_array, *(other_keys - keys)], np.int64)
    )
    assert sorted(slots[: len(keys)]) == list(range(len(keys)))
    assert set(slots[len(keys) :]) <= {-1}


def test_sum_by_slot_aggregates_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(perfect_hash, "FAN_IN", 3)
    key_hash = PerfectHash(np.arange(5) * 7)
    counts = spark.range(0, 600, numPartitions=11).selectExpr(
        "id % 6 * 7 AS key", "id AS n"
    )
    totals = perfect_hash.sum_by_slot(counts, key_hash)
    assert list(totals) == [sum(range(key // 7, 600, 6)) for key in key_hash.keys]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, pair):
    assert_matches_brute_force(odd_docs, EDGE_CASE_ROWS, pair)
    assert align_documents(no_docs, pair).count() == 0


@pytest.mark.parametrize(
    "names",
    [
        ("word_bpe_49k.json", jobs.PIECE_TOKENIZER),
        (jobs.PIECE_TOKENIZER, jobs.PIECE_TOKENIZER),
        (jobs.BYTE_TOKENIZER, jobs.BYTE_TOKENIZER),
    ],
)
def test_rejects_unsupported_tokenizer_types(names):
    with pytest.raises(InputError):
        TokenizerPair.load(
            *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names)
        )
