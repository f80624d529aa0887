"""Exact token counts for every prefix of a text, using a byte-level BPE tokenizer.

A token sequence is the BPE encoding of its bytes if and only if no two adjacent tokens would have
been merged across their boundary (Berglund and van der Merwe, 2023). So among the tokens ending at
a given byte, exactly one is compatible with the last token of the preceding prefix, and the count
at that byte is that prefix's count plus one. The counts are computed in one pass and delta-encoded
as one signed byte per character, so truncation and token budget queries need neither the text nor
the tokenizer.
"""

import json
import math
import unicodedata
from array import array
from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate
from operator import sub
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct
from tokenizers.pre_tokenizers import ByteLevel

from tarnwatch.errors import InputError
from tarnwatch.llm.arrays import prefix_sums
from tarnwatch.llm.texts import map_texts
from tarnwatch.operators.columns import select_columns

# Byte-level BPE pre-tokenization: splits text into chunks that are encoded independently.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_WHITESPACE_RUN_PATTERN = regex.compile(r"\s\s+")

_MAX_CACHE_SIZE = 400_000
_MAX_CACHE_KEY_LENGTH = 64


class _BoundedCache(dict):
    """Size-bounded memoization cache that stores short keys only and is cleared when full."""

    def __init__(self, function: Callable[[Any], Any]):
        self.function = function

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        result = self.function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class PrefixCounter:
    """Computes prefix token counts. Tokens are stored as strings with one character per byte."""

    def __init__(
        self, merges: Sequence[tuple[str, str]], special_tokens: Sequence[str] = ()
    ):
        self._merges = merges
        self._specials = special_tokens
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._births = {chr(byte): -1 for byte in range(256)}
        self._births |= {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        self._tokens = ahocorasick.Automaton()
        for token in self._births:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")
        self._apart, self._chunks = _BoundedCache(self._stay_apart), _BoundedCache(
            self._chunk_steps
        )

    def __reduce__(self) -> tuple:
        return PrefixCounter, (self._merges, self._specials)

    @classmethod
    def from_file(cls, path: str) -> "PrefixCounter":
        """Load a plain byte-level BPE tokenizer from a ``tokenizers`` JSON file."""
        try:
            with open(path, encoding="utf-8") as file:
                config = json.load(file)
        except ValueError as error:
            raise InputError(f"{path} is not a tokenizer in JSON form.") from error
        if not _is_plain_byte_level(config):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer.")
        # The file represents non-printable bytes as code points starting at 256.
        alphabet = set(ByteLevel.alphabet())
        byte_decoder = dict(
            enumerate((b for b in range(256) if chr(b) not in alphabet), 256)
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (left.translate(byte_decoder), right.translate(byte_decoder))
            for left, right in pairs
        ]
        if len({left + right for left, right in merges}) < len(merges):
            raise InputError(f"{path} makes the same token by several merges.")
        return cls(merges, [token["content"] for token in config["added_tokens"]])

    def steps(self, text: str) -> bytes:
        """Return the change in prefix token count at each character, as signed bytes."""
        *parts, tail = self._special.split(text) if self._specials else [text]
        deltas = array("b")
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            # A special token counts as plain text until its last character makes it a single token.
            partial_deltas = self._plain_steps(plain_text + special_token[:-1])
            deltas += partial_deltas
            deltas.append(1 - sum(partial_deltas[len(plain_text) :]))
        return (deltas + self._plain_steps(tail)).tobytes()

    def _plain_steps(self, text: str) -> array:
        deltas = array("b", b"".join(map(self._chunks.__getitem__, _pretokenize(text))))
        # A whitespace run's last character belongs to the next chunk, unless the prefix ends there.
        for match in _WHITESPACE_RUN_PATTERN.finditer(text):
            if (end := match.end()) < len(text):
                trailing_delta = array("b", self._chunks[match[0]])[-1]
                deltas[end] += deltas[end - 1] - trailing_delta
                deltas[end - 1] = trailing_delta
        return deltas

    def _chunk_steps(self, chunk: str) -> bytes:
        if chunk.isascii():
            counts = self._counts(chunk)
        else:
            counts_by_byte = self._counts(chunk.encode().decode("latin-1"))
            counts = [
                0,
                *(
                    counts_by_byte[end]
                    for end in accumulate(map(len, map(str.encode, chunk)))
                ),
            ]
        if chunk in _LONG_CONTRACTIONS:
            # A truncated contraction is pre-tokenized as two separate chunks.
            counts[2] = 2
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _counts(self, data: str) -> list[int]:
        """Return the token count of every byte prefix of a chunk."""
        is_compatible = self._apart
        last_tokens = [""]
        counts = [0]
        position = 0
        for end, token in self._tokens.iter(data):
            if end == position:
                start = end + 1 - len(token)
                if not start or is_compatible[last_tokens[start], token]:
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    position += 1
        return counts

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Undoes the merges that produced them in reverse rank order. The two subtokens at the
        boundary must not have a merge that takes priority over the one that consumed either of them.
        """
        left, right = pair
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._births[left]
            right_rank = self._births[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._merges[left_rank][1]
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins this tie.
                rank_limit = right_rank + 1
                right = self._merges[right_rank][0]
            else:
                return True
        return False


def _is_plain_byte_level(config: dict) -> bool:
    model = config.get("model") or {}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported_options))
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _pretokenize(text: str) -> list[str]:
    # Libraries disagree on whether new Unicode characters are letters, so defer to the tokenizer.
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return _PRETOKENIZE_PATTERN.findall(text)
    chunks = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in chunks]


def compute_prefix_token_counts(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the token count of every prefix of each ``text``.

    Returns ``doc_id``, the ``keep`` columns, ``n_bytes``, ``n_tokens`` and the delta-encoded counts
    as ``token_steps``. No special tokens are added, and a special token within a text counts as
    one token. Null text is treated as empty and has no tokens. Rows are processed independently and
    without truncation, including duplicates and rows with a null ID. Other columns are not read,
    and empty input produces no rows.
    """
    counter = PrefixCounter.from_file(tokenizer_path)

    def count_tokens(texts: Sequence[bytes]) -> list:
        token_steps = [counter.steps(text.decode(errors="replace")) for text in texts]
        n_tokens = [np.frombuffer(deltas, np.int8).sum() for deltas in token_steps]
        n_bytes = np.array([len(text) for text in texts], np.int64)
        return [
            n_bytes,
            np.array(n_tokens, np.int64),
            pa.array(token_steps, pa.binary()),
        ]

    input_df = docs.select(struct("doc_id", *keep).alias("kept"), "text")
    counts_df = map_texts(
        input_df, count_tokens, "n_bytes bigint, n_tokens bigint, token_steps binary"
    )
    return select_columns(counts_df, "kept.*", "n_bytes", "n_tokens", "token_steps")


def count_prefix_tokens(token_steps: Column, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to ``n_chars`` characters."""
    return _query_token_steps(
        lambda counts, n: counts[np.clip(n, 0, len(counts) - 1)], token_steps, n_chars
    )


def max_prefix_length(token_steps: Column, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens.

    Token counts are not monotonic in prefix length, so the result may extend past the first prefix
    that exceeds the limit. A limit of zero or less returns 0.
    """
    return _query_token_steps(
        lambda counts, n: np.flatnonzero(counts <= max(n, 0))[-1],
        token_steps,
        max_tokens,
    )


def _query_token_steps(
    query_func: Callable[[np.ndarray, int], int],
    token_steps: Column,
    query_arg: Column | int,
) -> Column:
    """Apply ``query_func`` to the decoded prefix counts, returning null if either input is null."""

    @arrow_udf("int")
    def query_counts(delta_buffers: pa.Array, query_args: pa.Array) -> pa.Array:
        results = [
            (
                None
                if None in (deltas, n)
                else query_func(prefix_sums(np.frombuffer(deltas, np.int8)), n)
            )
            for deltas, n in zip(delta_buffers.to_pylist(), query_args.to_pylist())
        ]
        return pa.array(results, pa.int32())

    return query_counts(token_steps, lit(query_arg))
