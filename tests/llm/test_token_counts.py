"""Precomputed prefix token counts match tokenizing each prefix from scratch."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit
from tokenizers import Tokenizer

from tarnwatch.errors import InputError
from tarnwatch.llm import jobs
from tarnwatch.llm.tables import tokenizer_path
from tarnwatch.llm.token_counts import (
    PrefixCounter,
    max_prefix_length,
    compute_prefix_token_counts,
    count_prefix_tokens,
)
from tests.llm.support import EDGE_CASE_ROWS, table, read_texts
from tests.support import rows_of

TOKENIZER_PATH = tokenizer_path(jobs.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = PrefixCounter.from_file(TOKENIZER_PATH)

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\x1c",
        "\x85",
        "'",
        "'ll",
        "'re",
        "'ve",
        "'s",
        "l",
    ),
    *(
        "the",
        "aaaaaaa",
        "Unbeliev",
        "000",
        "12",
        "...",
        "-----",
        "é",
        "日本語",
        "😀",
        "\u088f",
    ),
    *("<|endoftext|>", "<|endoftext", "<|", "|>"),
]


def n_tokens(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map("".join)
)
@example("a\n\n\n\nb \n\n<|endoftext|><|endoftext|>\n\n'll" + "=" * 150)
def test_prefix_counts_match_reference_tokenizer(text):
    counts = np.frombuffer(COUNTER.steps(text), np.int8).cumsum()
    assert counts.tolist() == [n_tokens(text[: end + 1]) for end in range(len(text))]


def test_job_matches_reference_tokenizer(spark, tiny_data):
    counts = {
        i: (len(text.encode()), n_tokens(text))
        for i, text in read_texts(tiny_data).items()
    }
    expected = [(i, n_bytes, n, n > 512) for i, (n_bytes, n) in sorted(counts.items())]
    assert rows_of(jobs.token_counts(spark, tiny_data)) == expected


def test_stored_counts_support_token_budget_and_truncation_queries(spark, tmp_path):
    text = "Internationalization, naïvely 😀 counted."
    compute_prefix_token_counts(
        table(spark, [(1, text)]), TOKENIZER_PATH
    ).write.parquet(str(tmp_path / "counts"))
    limits = [None, -1, *range(len(text) + 2)]
    queries_df = spark.read.parquet(str(tmp_path / "counts")).withColumn(
        "n", explode(lit(limits))
    )
    steps, n = col("token_steps"), col("n")
    result_df = queries_df.select(
        n, count_prefix_tokens(steps, n), max_prefix_length(steps, n)
    )
    null_row, *rows = rows_of(result_df)
    assert null_row == (None, None, None)
    for limit, count, length in rows:
        assert count == n_tokens(text[: max(limit, 0)])
        valid_lengths = (
            end for end in range(len(text) + 1) if n_tokens(text[:end]) <= limit
        )
        assert length == max(valid_lengths, default=0)


def test_handles_edge_case_rows_very_long_word_and_empty_input(
    spark, odd_docs, no_docs
):
    actual = rows_of(
        compute_prefix_token_counts(odd_docs, TOKENIZER_PATH, keep=["text"]),
        "text",
        "n_tokens",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        count == n_tokens(text) for text, count in actual
    )
    word = "ab" * 50_000
    assert np.frombuffer(COUNTER.steps(word), np.int8).sum() == n_tokens(word)
    assert compute_prefix_token_counts(no_docs, TOKENIZER_PATH).isEmpty()


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "piece_bpe_32k.model", "absent.json"]
)
def test_rejects_unsupported_or_missing_tokenizers(name):
    with pytest.raises(InputError):
        PrefixCounter.from_file(tokenizer_path(name))
