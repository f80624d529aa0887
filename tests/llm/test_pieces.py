"""Encoding matches SentencePiece without dropout and is lossless at any dropout rate."""

import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tarnwatch.errors import InputError
from tarnwatch.llm import jobs, pieces
from tarnwatch.llm.arrays import GOLDEN_GAMMA, UINT64_MASK, mix64
from tarnwatch.llm.pieces import PieceModel, decode_ids, encode_documents
from tarnwatch.llm.tables import tokenizer_path
from tests.llm.support import random_sentence, table, read_texts
from tests.support import rows_of

TOKENIZER_PATH = tokenizer_path(jobs.PIECE_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)
MODEL = PieceModel(TOKENIZER_PATH)

FRAGMENTS = (
    " ",
    " " * 37,
    "\n",
    "the",
    "ing",
    "ab" * 40,
    "<s>",
    "-" * 70,
    "é",
    "日本語",
    "😀",
    "\x00",
)
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.text(max_size=4)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=8).map("".join), max_size=4
)


def encode(texts: list[str], dropout: float) -> list[list[int]]:
    return MODEL.encode(
        [t.encode() for t in texts], np.arange(len(texts)), dropout
    ).to_pylist()


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY.filter(lambda texts: "▁" not in "".join(texts)))
def test_token_ids_match_sentencepiece_without_dropout(texts):
    assert encode(texts, 0) == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from([0.1, 0.6, 1.0]))
@example(["▁a▁ ▁", " ", ""], 0.0)
def test_round_trips_through_both_decoders_at_any_dropout(texts, dropout):
    ids = MODEL.encode(
        [text.encode() for text in texts], np.arange(len(texts)), dropout
    )
    assert [text.decode() for text in MODEL.decode(ids).to_pylist()] == texts
    assert [
        REFERENCE_TOKENIZER.decode(token_ids) for token_ids in ids.to_pylist()
    ] == texts


def test_vectorized_merging_matches_heap_based_merging(monkeypatch):
    texts = [
        random_sentence(300, seed) + "  internationalization   " + "=" * 50
        for seed in range(3)
    ]
    vectorized_ids = encode(texts, 0.3)
    monkeypatch.setattr(pieces, "_RUN_LENGTHS", (1,))
    assert encode(texts, 0.3) == vectorized_ids


def reference_bpe_dropout(text: str, key: int, dropout: float) -> list[int]:
    """Encode by repeatedly applying the top-scoring merge not skipped by hash-based dropout."""
    vocab_size = REFERENCE_TOKENIZER.get_piece_size()
    piece_to_id = REFERENCE_TOKENIZER.piece_to_id
    vocabulary = {
        REFERENCE_TOKENIZER.id_to_piece(i)
        for i in range(3, vocab_size)
        if not REFERENCE_TOKENIZER.is_byte(i)
    }
    bigrams = {pair for piece in vocabulary for pair in pairwise(piece)}
    normalized = f" {text}".replace(" ", "▁")
    boundaries = [
        0,
        *(
            pos
            for pos, pair in enumerate(pairwise(normalized), 1)
            if pair not in bigrams
        ),
    ]

    def is_merge_kept(pos: int, left: str, right: str) -> bool:
        run_start = max(boundary for boundary in boundaries if boundary <= pos)
        pair_index = MODEL._pairs.get_loc(
            piece_to_id(left) * vocab_size + piece_to_id(right)
        )
        run_key = mix64(key + run_start * GOLDEN_GAMMA & UINT64_MASK)
        return not pieces._is_merge_dropped(
            run_key, pos - run_start + 1, pair_index, dropout
        )

    symbols = dict(enumerate(normalized))
    while merges := [
        (-REFERENCE_TOKENIZER.get_score(piece_to_id(left + right)), pos, next_pos)
        for (pos, left), (next_pos, right) in pairwise(symbols.items())
        if left + right in vocabulary and is_merge_kept(pos, left, right)
    ]:
        _, pos, next_pos = min(merges)
        symbols[pos] += symbols.pop(next_pos)
    return [piece_to_id(symbol) for symbol in symbols.values()]


def test_dropout_matches_reference_implementation():
    texts = [
        f"{random_sentence(12, seed)} the unbelievable   internationalization"
        for seed in range(4)
    ]
    assert encode(texts, 0.3) == [
        reference_bpe_dropout(text, key, 0.3) for key, text in enumerate(texts)
    ]


def test_chunking_does_not_change_token_ids(monkeypatch):
    texts = [
        random_sentence(400, 1),
        "",
        "short",
        "日本語😀 " * 90 + "=" * 3000 + " the end",
    ]
    unchunked_ids = encode(texts, 0.2)
    monkeypatch.setattr(pieces, "PORTION_BYTES", 101)
    assert encode(texts, 0.2) == unchunked_ids


def test_peak_memory_is_bounded_for_long_text(monkeypatch):
    monkeypatch.setattr(pieces, "PORTION_BYTES", 2**15)
    text = (random_sentence(1000, 2) * 400).encode()
    tracemalloc.start()
    MODEL.encode([text], dropout=0.1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * len(text)


def test_each_merge_occurrence_is_skipped_with_dropout_probability():
    [ids] = encode(["a" + " a" * 19_999], 0.25)
    assert len(ids) - 20_000 == pytest.approx(5000, rel=0.05)
    assert [len(ids) for ids in encode(["unbelievable"], 1)] == [len(" unbelievable")]
    assert len({tuple(ids) for ids in encode(["unbelievable"] * 200, 0.1)}) > 5


def test_job_is_lossless_and_depends_on_seed_but_not_partitioning(spark, tiny_data):
    texts = read_texts(tiny_data)
    rows = rows_of(jobs.piece_encoding(spark, tiny_data))
    assert {i: REFERENCE_TOKENIZER.decode(ids) for i, ids, _, _ in rows} == texts
    assert all(len(ids) == count and round_trip for _, ids, count, round_trip in rows)
    shuffled_df = table(spark, reversed(texts.items())).repartition(3)
    assert rows_of(encode_documents(shuffled_df, TOKENIZER_PATH)) == rows
    reseeded_rows = rows_of(encode_documents(shuffled_df, TOKENIZER_PATH, seed=1))
    assert sum(a != b for a, b in zip(rows, reseeded_rows)) > 0.9 * len(rows)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    encoded_df = encode_documents(odd_docs, TOKENIZER_PATH)
    decoded = rows_of(
        encoded_df.select(
            "doc_id", decode_ids(col("ids"), TOKENIZER_PATH), "round_trip", "ids"
        )
    )
    original = rows_of(odd_docs.selectExpr("doc_id", "coalesce(text, '')", "true"))
    assert [row[:3] for row in decoded] == original
    assert len({(i, tuple(ids)) for i, _, _, ids in decoded}) == len(set(original))
    assert encode_documents(no_docs, TOKENIZER_PATH).isEmpty()


def test_handles_edge_case_token_ids_and_invalid_utf8(spark):
    [word_id], lead_byte_id = REFERENCE_TOKENIZER.encode(
        "the"
    ), REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [REFERENCE_TOKENIZER.bos_id(), word_id, REFERENCE_TOKENIZER.eos_id()],
        [word_id, None, 10**6],
        [lead_byte_id],
    ]
    ids_df = table(spark, enumerate(id_lists), "n int, ids array<int>")
    texts = [
        text
        for _, text in rows_of(
            ids_df.select("n", decode_ids(col("ids"), TOKENIZER_PATH))
        )
    ]
    assert texts == [None, "", "the", "the ⁇  ⁇ ", "\ufffd"]
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert rows_of(encode_documents(invalid_df, TOKENIZER_PATH), "round_trip") == [
        (False,)
    ]


def test_rejects_non_sentencepiece_model_file():
    with pytest.raises(InputError):
        PieceModel(tokenizer_path(jobs.BYTE_TOKENIZER))
