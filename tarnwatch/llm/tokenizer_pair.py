"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B).

In neither tokenizer can a token span a word and the space that follows it, which is validated at
load time. Texts are therefore split at those boundaries, and each distinct word is encoded once.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tarnwatch.errors import InputError
from tarnwatch.llm.arrays import to_list_array, prefix_sums
from tarnwatch.llm.portions import split_at_offsets

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = "  Two  words \n".encode()

# Approximate batch size, in bytes, of each tokenizer call.
_BYTES_PER_CALL = 2**14

# Byte-level BPE pre-tokenization: splits text into chunks that are encoded independently.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters whose category may differ between the libraries' Unicode versions.
_VERSION_DEPENDENT_CHARS = re.compile("[\u0800-\u1fff\u2c00-\U0010ffff]")


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of byte pairs that may end a whitespace character in either tokenizer."""
    table = np.zeros((256, 256), bool)
    spaces = (
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    )
    for space in (*spaces, "\N{MONGOLIAN VOWEL SEPARATOR}", _SPACE_MARKER):
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


def split_space_prefixed_words(
    texts: Sequence[bytes],
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Prefix each text with a space and split it, returning the words and each text's word bounds.

    A word starts at a space that is not preceded by whitespace. Empty texts have no words.
    """
    data = b"".join([b"\n\n", *(b" " + text for text in texts if text)])
    starts = (
        prefix_sums(np.array([len(text) + bool(text) for text in texts], np.int64)) + 2
    )
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.append(byte_values == ord(" "), True)
    spaces = np.flatnonzero(is_boundary)
    is_boundary[spaces] = ~_IS_WHITESPACE_SUFFIX[
        byte_values[spaces - 2], byte_values[spaces - 1]
    ]
    is_boundary[starts] = True
    word_offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(data, word_offsets), np.searchsorted(word_offsets, starts)


@dataclass(frozen=True)
class AlignedTokenGroups:
    """Two encodings of a batch of words, split into groups at their shared token boundaries.

    Group ``g`` spans ``a_ids[a_bounds[g] : a_bounds[g + 1]]``, and likewise for B. Word ``w`` spans
    groups ``word_bounds[w]`` to ``word_bounds[w + 1]``. A word has no groups if either tokenizer
    fails to round-trip its bytes.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    word_bounds: np.ndarray

    def links(self) -> np.ndarray:
        """Pack each group's last A and B token IDs into 64 bits, with A's in the upper half."""
        return (
            self.a_ids[self.a_bounds[1:] - 1] << 32 | self.b_ids[self.b_bounds[1:] - 1]
        )

    def written(self) -> pa.StringArray:
        """Serialize each word's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        id_strings = (
            pc.binary_join(to_list_array(bounds, pa.array(ids).cast(pa.string())), ",")
            for ids, bounds in (
                (self.a_ids, self.a_bounds),
                (self.b_ids, self.b_bounds),
            )
        )
        groups = pc.binary_join_element_wise(*id_strings, "|")
        return pc.binary_join(to_list_array(self.word_bounds, groups), ";")


class TokenizerPair:
    """Both tokenizers with special tokens disabled, pickled for executors as their file contents."""

    def __init__(self, byte_config: str, piece_model: bytes):
        self._files = byte_config, piece_model
        self._a = Tokenizer.from_str(byte_config)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        vocab = _byte_level_token_bytes(self._a)
        special_tokens = self._a.get_added_tokens_decoder()
        self._surfaces = pa.array(vocab), pa.array(_sentencepiece_token_bytes(self._b))
        # With token IDs as merge ranks, tiktoken produces the same tokens several times faster.
        ranks = {
            token: token_id
            for token_id, token in enumerate(vocab)
            if token_id not in special_tokens
        }
        self._ranked = tiktoken.Encoding(
            "ranked",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def __reduce__(self) -> tuple:
        return _get_cached_pair, self._files

    @classmethod
    def load(cls, bpe_path: str, sentencepiece_path: str) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model.

        Validates that neither tokenizer merges across word boundaries.
        """
        try:
            config = Path(bpe_path).read_text(encoding="utf-8")
            if not _is_plain_byte_level(json.loads(config)):
                raise InputError(f"{bpe_path} is not a plain byte-level BPE tokenizer.")
            pair = _get_cached_pair(config, Path(sentencepiece_path).read_bytes())
        except (OSError, ValueError, LookupError, TypeError, RuntimeError) as error:
            raise InputError(
                f"Cannot read {bpe_path} and {sentencepiece_path}: {error!r}"
            ) from error
        crosses_word_boundary = any(
            re.search(rb"[^ ] ", piece) for piece in pair._surfaces[1].to_pylist()
        )
        if crosses_word_boundary or not pair._lossless_ids(_PROBE_TEXT):
            raise InputError(
                f"{sentencepiece_path} must keep words apart and white space as it is."
            )
        return pair

    @property
    def most_pairs(self) -> int:
        """Upper bound on the number of distinct token ID pairs that can end a group.

        In any such pair, one token must be a suffix of the other.
        """
        total_bytes = (
            pc.sum(pc.binary_length(vocab)).as_py() for vocab in self._surfaces
        )
        max_duplicates = (
            pc.max(vocab.value_counts().field("counts")).as_py()
            for vocab in self._surfaces
        )
        return sum(
            size * n for size, n in zip(total_bytes, reversed(list(max_duplicates)))
        )

    def align(self, words: pa.LargeBinaryArray) -> AlignedTokenGroups:
        """Encode words from :func:`split_space_prefixed_words` with both tokenizers and align them."""
        sizes = pc.binary_length(words).to_numpy().copy()
        data = b"\n\n" + _concat_bytes(words.cast(pa.binary()))
        offsets = prefix_sums(sizes) + 2
        byte_values = np.frombuffer(data, np.uint8)
        # End the batch at a text's trailing whitespace, or it would merge with the next word's space.
        is_batch_end = _IS_WHITESPACE_SUFFIX[
            byte_values[offsets - 2], byte_values[offsets - 1]
        ]
        is_batch_end |= np.diff(offsets // _BYTES_PER_CALL, append=-1) != 0

        def encode_range(start: int, stop: int) -> Iterator[list[np.ndarray]]:
            if ids := self._lossless_ids(data[offsets[start] : offsets[stop]]):
                yield ids
            elif stop - start == 1:
                sizes[start] = 0
            else:
                yield from encode_range(start, (start + stop) // 2)
                yield from encode_range((start + stop) // 2, stop)

        encodings = [
            ids
            for bounds in pairwise(np.flatnonzero(is_batch_end))
            for ids in encode_range(*bounds)
        ]
        a_ids, b_ids = map(np.concatenate, zip([np.zeros(0, np.int64)] * 2, *encodings))
        a_ends, b_ends = (
            prefix_sums(pc.binary_length(vocab).to_numpy()[ids])
            for vocab, ids in zip(self._surfaces, (a_ids, b_ids))
        )
        a_bounds = np.flatnonzero(np.isin(a_ends, b_ends, kind="table"))
        b_bounds = np.flatnonzero(np.isin(b_ends, a_ends, kind="table"))
        word_bounds = np.searchsorted(a_ends[a_bounds], prefix_sums(sizes))
        return AlignedTokenGroups(a_ids, b_ids, a_bounds, b_bounds, word_bounds)

    def _lossless_ids(self, text_bytes: bytes) -> list[np.ndarray]:
        """Return both encodings of a space-prefixed text, or ``[]`` unless both round-trip."""
        text = text_bytes.decode(errors="replace")
        # tiktoken is faster, but its regex engine overflows the stack on very long words.
        if len(text_bytes) > 4 * _BYTES_PER_CALL or _VERSION_DEPENDENT_CHARS.search(
            text
        ):
            bpe_ids = self._a.encode(text, add_special_tokens=False).ids
        else:
            bpe_ids = self._ranked.encode_to_numpy(text, disallowed_special=())
        encodings = [
            np.array(ids, np.int64) for ids in (bpe_ids, self._b.encode(text[1:]))
        ]
        decoded_texts = (
            _concat_bytes(vocab.take(ids))
            for vocab, ids in zip(self._surfaces, encodings)
        )
        return (
            encodings if all(decoded == text_bytes for decoded in decoded_texts) else []
        )


@lru_cache(maxsize=1)
def _get_cached_pair(byte_config: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_config, piece_model)


def _concat_bytes(parts: pa.BinaryArray) -> bytes:
    return pc.binary_join(to_list_array([0, len(parts)], parts), b"")[0].as_py()


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer is standard byte-level BPE with merges in token ID order."""
    pre_tokenizer = config["pre_tokenizer"]
    model = config["model"]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or model.get("dropout"))
        and all(token["special"] for token in config["added_tokens"])
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
    )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by ID.

    The vocabulary stores printable bytes as themselves and the rest as code points from U+0100.
    """
    alphabet = {ord(char) for char in ByteLevel.alphabet()}
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), 256)
    )
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SPACE_MARKER, " ").encode()

    return [decode_token(token_id) for token_id in range(model.get_piece_size())]
